import pytest

from tests.helpers import ir, run, collect_seconds, write_tables
from wallwalk.cli import build_parser, main
from wallwalk.plans.catalog import get_all_jobs
from wallwalk.sources.versions import read_published


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_passes_options_to_job(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, {"readings": run([ir(0, 0), ir(1, 6), ir(3, 12)])}
    )
    save_path = str(tmp_path / "saved")
    main(
        [
            "detect_doors",
            data_dir,
            "--out",
            out,
            "--jump-threshold",
            "5",
            "--cooldown-s",
            "1.5",
            "--save",
            save_path,
        ]
    )
    assert (
        collect_seconds(read_published(spark, out, "doors"))
        == collect_seconds(spark.read.parquet(save_path))
        == [1, 3]
    )


def test_rejects_option_of_another_job():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run_legs", "data", "--kp", "1"])
