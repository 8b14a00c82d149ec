"""Command-line interface for the corpus jobs: ``python -m wallwalk.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from wallwalk import cli
from wallwalk.llm import jobs
from wallwalk.plans.catalog import discover_jobs

JOBS = discover_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(
        argv,
        cli.build_parser(
            JOBS, "wallwalk.llm", "Prepare a text corpus for training language models."
        ),
    )


if __name__ == "__main__":
    main()
