"""Compare each job that has an exact result with an independent reference on sample, edge-case and empty tables."""

import pytest

from quarterbook.catalog import jobs
from quarterbook.errors import MissingInputError
from tests.support.expected import assert_expected_result, has_exact_result
from tests.support.tables import write_tables

JOBS = jobs()
EXACT_JOBS = [name for name in JOBS if has_exact_result(name)]
JOBS_REQUIRING_REGISTRY = ("enrich_and_validate", "all_stages")


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_only_approximate_and_ml_jobs_lack_an_exact_result():
    modules = {
        JOBS[name].__module__ if not name.startswith("approx_") else ""
        for name in set(JOBS) - set(EXACT_JOBS)
    }
    assert all(module.startswith("quarterbook.learning.") for module in modules - {""})


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_expected_result(name, JOBS[name](spark, data_dir), data_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_on_edge_case_tables_without_broadcasts(spark, large_scale, awkward_dir, name):
    assert_expected_result(name, JOBS[name](spark, awkward_dir), awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(spark, empty_dir, name):
    if name in JOBS_REQUIRING_REGISTRY:
        with pytest.raises(MissingInputError, match="registry of insurers is empty"):
            JOBS[name](spark, empty_dir)
    elif name in EXACT_JOBS:
        assert_expected_result(name, JOBS[name](spark, empty_dir), empty_dir)
    else:
        assert JOBS[name](spark, empty_dir).collect() == []
