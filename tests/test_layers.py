"""Layer tables: declared, read and streamed by name, with columns added while a stream feeds them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geodemand.plans import jobs
from geodemand.plans.layers import LAYER_TABLES, Layers


@pytest.fixture
def layers(spark, tmp_path):
    return Layers(spark, f"{tmp_path}/layers")


def test_unfilled_tables_read_as_empty(layers):
    assert len(layers.declare()) == 15 and layers.declare() == []
    for table, ddl in LAYER_TABLES.items():
        rows = layers.read(table)
        assert rows.count() == 0
        assert [f"{f.name} {f.dataType.simpleString().upper()}" for f in rows.schema] == ddl.split(", ")


def test_existing_tables_keep_rows_and_schema(spark, layers):
    layers.declare({"gold_demand_prediction": "neighborhood STRING, old INT"})
    layers.overwrite("gold_demand_prediction", spark.createDataFrame([("a", 1)], "neighborhood STRING, old INT"))
    assert "gold_demand_prediction" not in layers.declare()
    assert [tuple(r) for r in layers.read("gold_demand_prediction").collect()] == [("a", 1)]


def test_new_columns_read_as_null_in_old_rows(spark, layers):
    layers.declare({"t": "id STRING"})
    layers.write_batch("t", spark.createDataFrame([("a",)], "id STRING"), 0)
    layers.write_batch("t", spark.createDataFrame([(2.5, "b")], "pct DOUBLE, id STRING"), 1)
    layers.write_batch("t", spark.createDataFrame([("c",)], "id STRING"), 2)
    layers.write_batch("t", spark.createDataFrame([("c",)], "id STRING"), 2)
    expected = [("a", None), ("b", 2.5), ("c", None)]
    assert [tuple(r) for r in layers.read("t").orderBy("id").collect()] == expected
    spark.sql(f"DROP TABLE {layers.name('t')}")  # as if a new session had an empty catalog
    layers.declare({"t": "id STRING"})
    assert [tuple(r) for r in layers.read("t").orderBy("id").collect()] == expected


def test_rows_of_another_shape_are_refused(spark, layers):
    layers.declare({"t": "id STRING"})
    with pytest.raises(TypeError):
        layers.overwrite("t", spark.range(1))
    with pytest.raises(ValueError):
        layers.overwrite("t", spark.createDataFrame([("a", 1)], "id STRING, more INT"))


def test_table_streams_by_name(spark, layers, tmp_path):
    layers.declare({"t": "id BIGINT"})
    seen = []

    def run():
        layers.stream("t").writeStream.foreachBatch(lambda b, _: seen.extend(r.id for r in b.collect())).option(
            "checkpointLocation", f"{tmp_path}/c"
        ).trigger(availableNow=True).start().awaitTermination()

    for batch in range(3):
        layers.write_batch("t", spark.range(batch, batch + 1), batch)
        run()
    run()
    assert seen == [0, 1, 2]


def test_set_up_store_twice(spark, data_root):
    tables = f"{data_root}/odd"
    first = {r.table_name: tuple(r) for r in jobs.set_up_layer_tables(spark, tables).collect()}
    ids = spark.read.parquet(f"{tables}/order_feed.parquet").select(F.coalesce("order_id", F.lit("null"))).distinct().count()
    zones = spark.read.parquet(f"{tables}/zones.parquet").count()
    assert len(first) == 15
    assert first["bronze_orders"] == ("bronze_orders", 7, ids)
    assert first["bronze_geodata"] == ("bronze_geodata", 10, zones)
    assert first["silver_orders"] == ("silver_orders", 16, 0)
    assert {r.table_name: tuple(r) for r in jobs.set_up_layer_tables(spark, tables).collect()} == first
