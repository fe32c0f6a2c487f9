"""Spark configuration for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_tasks(request: pytest.FixtureRequest) -> None:
    """Use three shuffle partitions to reduce job overhead while still splitting small corpora."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")("spark.sql.shuffle.partitions", 3)
