"""Check that each job with a reference SQL statement returns the same result as that statement."""

from inspect import signature

import pytest

from gridseries.jobs import get_all_jobs
from gridseries.statements import has_statement
from tests.helpers import assert_tables_equal, run_statement

JOBS = {name: job for name, job in get_all_jobs().items() if has_statement(name)}


@pytest.fixture(scope="module")
def shared_output(tmp_path_factory):
    return tmp_path_factory.mktemp("datasets")


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, awkward_dir, shared_output, name):
    job = JOBS[name]
    expected = run_statement(awkward_dir, name)
    # Jobs that read the prepared feeds share an output directory so the feeds are prepared only once.
    uses_shared_output = (
        job.__module__.split(".")[2] in ("datasets", "models")
        and "output_dir" in signature(job).parameters
    )
    assert expected.num_rows > 0
    assert_tables_equal(
        (
            job(spark, awkward_dir, shared_output)
            if uses_shared_output
            else job(spark, awkward_dir)
        ),
        expected,
    )
