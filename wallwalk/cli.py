"""Command-line interface: ``python -m wallwalk JOB DATA_DIR [options]``. Job parameters are exposed as options."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence

from wallwalk.plans.catalog import get_all_jobs
from wallwalk.session import build_session

_MAX_DISPLAY_ROWS = 50
_OPTION_HELP = {
    "out": "the root of the job's output; by default a new folder under spark.checkpoint.dir",
    "feed": "a folder of arriving Parquet files; without it, the recorded table is replayed",
    "batch_mb": "the most input that a batch takes; by default 64 MB for each task, up to 256 MB",
}


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _expand_options(name: str, default: object) -> dict[str, object]:
    """Expand a config dataclass into one option per field. Any other parameter maps to a single option."""
    return (
        dataclasses.asdict(default)
        if dataclasses.is_dataclass(default)
        else {name: default}
    )


def build_parser(
    jobs: Mapping[str, Callable] | None = None,
    program: str = "wallwalk",
    description: str = "Spark analytics for wall-following robots.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or get_all_jobs()).items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing its top",
        )
        for parameter, default in _get_parameter_defaults(job).items():
            for option, value in _expand_options(parameter, default).items():
                option_type = str if value is None else type(value)
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=option_type,
                    default=value,
                    help=_OPTION_HELP.get(option, f"default: {value}"),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = vars((parser or build_parser()).parse_args(argv))
    job_kwargs = {}
    for parameter, default in _get_parameter_defaults(args["job"]).items():
        options = {
            option: args[option] for option in _expand_options(parameter, default)
        }
        job_kwargs[parameter] = (
            type(default)(**options)
            if dataclasses.is_dataclass(default)
            else options[parameter]
        )
    result_df = args["job"](
        build_session(args["master"]), args["data_dir"], **job_kwargs
    )
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
