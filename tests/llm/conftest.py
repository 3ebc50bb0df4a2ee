"""Test data fixtures for the corpus tests."""

import os

import pytest

from meterwatch.runtime import create_local_df


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a sample dataset large enough to measure accuracy and recall."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
