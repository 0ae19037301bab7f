"""Validate every job against its equivalent SQL, brute-force reference or accuracy bounds on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from airlattice.catalog import all_jobs, equivalent_sql
from tests import accuracy, brute_force, samples
from tests.comparing import assert_matches_sql, assert_rows

JOBS = all_jobs()


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory):
    empty_dir = samples.write_tables(tmp_path_factory.mktemp("empty"), {})
    return {"typical": data_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""

    def run_job(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_result"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_job_result(name, tables, folders, results):
    result = results[name, tables].result()
    folder = folders[tables]
    if sql := equivalent_sql(JOBS[name]):
        assert_matches_sql(result, sql, folder)
    elif name in brute_force.EXPECTED_ROWS:
        assert_rows(result, brute_force.EXPECTED_ROWS[name](folder))
    elif tables == "empty":
        assert len(result) == 0
    else:
        accuracy.CHECKS[name](
            result.to_pandas(), pd.read_parquet(f"{folder}/market_data.parquet")
        )
    assert len(result) > 0 or tables == "empty"
