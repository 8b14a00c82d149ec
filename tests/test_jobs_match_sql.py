"""Check that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from wallwalk.plans import sql
from wallwalk.plans.catalog import get_all_jobs

JOBS = get_all_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & sql.names())
FIXED_ROW_JOBS = [
    "learn_cpts",
    "belief_reliability",
    "detector_accuracy",
    "door_ir_profile",
    "stream_learn_cpts",
]
READ_BACK_JOBS = [
    "belief_from_tuned_cpts",
    "consolidate_fleet_telemetry",
    "export_telemetry_logs",
    "stream_detect_doors",
]
CASES = [
    *((name, folder) for folder in ("small_dir", "odd_dir") for name in JOBS_WITH_SQL),
    *((name, "empty_dir") for name in FIXED_ROW_JOBS + READ_BACK_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected case. Cases run concurrently because a job on small tables uses only one core."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["folder"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, folder): pool.submit(compare, name, request.getfixturevalue(folder))
            for name, folder in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_job_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()
