"""Test each job against its SQL definition, including on an empty dataset."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from kerbline.plans.catalog import JOBS
from kerbline.plans.definitions import load_sql_statements
from tests.cities import write_edge_case_city, write_city
from tests.support import assert_same_tables, run_sql_definition

JOBS_WITH_SQL = [name for name in JOBS if name in load_sql_statements()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def cities(spark, data_root, sample_city, tmp_path_factory):
    return {
        "sample": sample_city,
        "odd": str(data_root / "odd"),
        "awkward": write_edge_case_city(tmp_path_factory.mktemp("awkward")),
        "empty": write_city(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, cities, request):
    """Yield futures for the selected tests' jobs, run concurrently because one small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job: str, city: str):
        return JOBS[job](spark, cities[city]).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["city"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("city", ["sample", "odd", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_definition(results, cities, job, city):
    if city == "odd" and not Path(cities[city]).exists():
        pytest.skip("TEST_DATA_DIR has no folder of odd tables")
    assert_same_tables(
        results[job, city].result(), run_sql_definition(cities[city], job)
    )
