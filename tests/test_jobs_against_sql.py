"""Every deterministic job must match its reference SQL on sample, edge-case and empty input."""

import pytest

from tests.support import assert_matches_sql
from wavetally.plans import sql
from wavetally.plans.registry import get_jobs

pytestmark = pytest.mark.parametrize("name", sql.build_statements())


def assert_job_matches_sql(spark, name, folder):
    assert_matches_sql(
        get_jobs()[name](spark, folder), folder, sql.build_statement(name)
    )


def test_on_sample_data(spark, name, data_dir):
    assert_job_matches_sql(spark, name, data_dir)


def test_on_skewed_edge_case_data_treated_as_large(
    spark, name, awkward_dir, as_if_large
):
    assert_job_matches_sql(spark, name, awkward_dir)


def test_on_empty_tables(spark, name, empty_dir):
    assert_job_matches_sql(spark, name, empty_dir)
