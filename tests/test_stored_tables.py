"""Reading tables that may not exist yet, and ids with stray characters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geodemand.functions.expressions import DIGITS_PATTERN
from geodemand.plans.store import Store
from geodemand.sources.tables import read_if_written


def test_missing_table_is_not_an_unreadable_one(spark, tmp_path):
    assert read_if_written(spark, f"{tmp_path}/none") is None
    assert not Store(spark, str(tmp_path)).exists("none")
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_if_written(spark, str(broken))


def test_id_with_final_newline_is_no_number(spark):
    rows = spark.createDataFrame([("17",), ("17\n",), ("017",), ("",)], "id string")
    assert [r[0] for r in rows.select(F.col("id").rlike(DIGITS_PATTERN)).collect()] == [True, False, True, False]
