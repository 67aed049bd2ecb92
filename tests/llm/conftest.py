"""Settings shared by the tests of the training-text operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def many_parts(spark):
    """Keep small shuffles in many parts, so that keys and words span them."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)
