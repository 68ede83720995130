"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrame

from tests.llm import made_up


@pytest.fixture(scope="session")
def awkward_rows() -> list[tuple]:
    return made_up.edge_case_documents()


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows) -> DataFrame:
    return made_up.make_documents(spark, awkward_rows)


@pytest.fixture(scope="session")
def awkward_at_scale(large_data_spark, awkward_rows) -> DataFrame:
    """Return the edge-case documents in a session with broadcast joins disabled."""
    return made_up.make_documents(large_data_spark, awkward_rows)
