"""Tests that every plan runs on sample, edge-case and empty data and matches its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logwake.plans.catalog import all_plans, expected_sql
from tests.awkward import write_edge_case_dataset
from tests.comparing import assert_matches_sql
from tests.samples import write_data_folder


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": data_dir,
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield result futures for the selected plans, run concurrently because each is mostly idle on small data."""

    def run_plan(name, data):
        return all_plans()[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_plan"
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_reference_query_has_matching_plan():
    assert set(expected_sql()) <= set(all_plans())


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", all_plans())
def test_plan(results, folders, name, data):
    result = results[name, data].result()
    assert result.num_rows > 0 or data == "empty"
    if name in expected_sql():
        assert_matches_sql(result, name, folders[data])
