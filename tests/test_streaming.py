"""Streams equal their batch counterparts, across restarts and replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from geodemand.operators.dedup import kept_orders
from geodemand.plans import jobs, reports
from geodemand.plans.orders import timed_orders
from geodemand.plans.store import Store, store_for
from geodemand.streaming import jobs as streams
from geodemand.streaming import pipelines as P
from geodemand.streaming.dedup import BatchTable
from geodemand.streaming.expiring import first_within
from geodemand.streaming.sources import stream_parquet_table

from helpers import as_bag

TABLES = "sf0.001"


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/{TABLES}"


def test_live_table_gains_columns_when_files_have_them(spark, tmp_path):
    columns = "file_name STRING, arrived_at STRING, body STRING"

    def land(number, *bodies):  # made-up orders
        files = [(f"{number}-{i}.json", f"2025-06-{10 + number} 00:00:00", b) for i, b in enumerate(bodies)]
        rows = spark.createDataFrame(files, columns).withColumn("arrived_at", F.to_timestamp("arrived_at"))
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/order_files.parquet")
        return {r.order_id: (r.channel, r.discount_pct) for r in streams.ingest_landing_orders_evolving(spark, str(tmp_path)).collect()}

    files = f"{store_for(spark, str(tmp_path)).path('bronze_orders_evolving')}/batch_id=0"
    assert land(0, '{"order_id": "a"}', '{"order_id": "b", "channel": null}') == {"a": (None, None), "b": (None, None)}
    assert len(spark.read.parquet(files).columns) == 7
    expected = {"a": (None, None), "b": (None, None), "c": ("app", None)}
    assert land(1, '{"order_id": "a", "channel": "web"}', '{"order_id": "c", "channel": "app"}') == expected
    assert land(2, '{"order_id": "d", "discount_pct": 5}') == expected | {"d": (None, 5.0)}


def test_enrich_incremental_equals_batch(spark, tables_dir):
    got = streams.enrich_orders_incremental(spark, tables_dir)
    expected = jobs.enriched_orders(spark, tables_dir)
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_running_reports_equal_batch(spark, tables_dir):
    assert as_bag(streams.stream_daily_operations(spark, tables_dir).collect()) == as_bag(
        jobs.daily_operations(spark, tables_dir).collect())
    assert as_bag(streams.stream_inconsistency_counts(spark, tables_dir).collect()) == as_bag(
        jobs.daily_inconsistencies(spark, tables_dir).collect())
    zoned = jobs._zoned(spark, tables_dir, ["order_id", "quantity_products"])
    zone_batch = zoned.groupBy("district", "neighborhood").agg(
        F.count("order_id").alias("orders"), F.sum("quantity_products").cast("bigint").alias("units"))
    assert as_bag(streams.stream_zone_totals(spark, tables_dir).collect()) == as_bag(zone_batch.collect())
    kept = kept_orders(spark.read.parquet(f"{tables_dir}/order_feed.parquet"),
                       ["order_id", "employee_id", "quantity_products"], keep_arrival=True)
    emp_batch = kept.groupBy("employee_id").agg(
        F.count("order_id").alias("orders"), F.sum("quantity_products").cast("bigint").alias("units"),
        F.max("arrived_at").alias("last_order_at"))
    assert as_bag(streams.stream_employee_totals(spark, tables_dir).collect()) == as_bag(emp_batch.collect())


def test_restarts_over_arrival_chunks_equal_one_batch(spark, tables_dir):
    """The order log lands in three arrival-ordered parts; each part is one run."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet")
    bounds = feed.agg(F.percentile_approx(F.unix_seconds("arrived_at"), [0.33, 0.66]).alias("b")).first()["b"]
    secs = F.unix_seconds("arrived_at")
    parts = [secs < bounds[0], (secs >= bounds[0]) & (secs < bounds[1]), secs >= bounds[1]]
    deltas = BatchTable(spark, f"{work}/deltas")
    ckpt = f"{work}/checkpoint"
    for i, cond in enumerate(parts):
        feed.where(cond).write.parquet(f"{work}/log/part={i}")
        stream = stream_parquet_table(spark, f"{work}/log", feed.schema)
        P.running_report(spark, stream.drop("part"), deltas, ckpt,
                         ["quantity_products", "date"], P.daily_delta)
    # A run with nothing new adds nothing.
    stream = stream_parquet_table(spark, f"{work}/log", feed.schema)
    P.running_report(spark, stream.drop("part"), deltas, ckpt, ["quantity_products", "date"], P.daily_delta)
    got = P.daily_operations_view(deltas.read())
    expected = reports.daily_operations(timed_orders(feed, ["order_id", "quantity_products"]))
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_a_stream_continues_from_state_with_counted_rows(spark, tables_dir, tmp_path, monkeypatch):
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet")
    early = F.col("arrived_at") < F.lit("2025-04-01").cast("timestamp")
    deltas = BatchTable(spark, f"{tmp_path}/deltas")

    def run(rows):
        rows.write.mode("append").parquet(f"{tmp_path}/log")
        stream = stream_parquet_table(spark, f"{tmp_path}/log", feed.schema)
        P.running_report(spark, stream, deltas, f"{tmp_path}/checkpoint", ["quantity_products", "date"], P.daily_delta)

    def counted(session):
        session.conf.set("spark.sql.streaming.stateStore.providerClass", P.ROCKSDB_PROVIDER)
        session.conf.set(P.COUNT_STATE_ROWS, "true")

    with monkeypatch.context() as patch:
        patch.setattr(P, "use_rocksdb_state", counted)
        run(feed.where(early))
    run(feed.where(~early))
    assert spark.conf.get(P.COUNT_STATE_ROWS) == "false"
    expected = reports.daily_operations(timed_orders(feed, ["order_id", "quantity_products"]))
    assert as_bag(P.daily_operations_view(deltas.read()).collect()) == as_bag(expected.collect())


def test_replayed_batch_overwrites_its_own_output(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = BatchTable(spark, f"{work}/t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    table.write(df, 0)
    table.write(df, 0)
    table.write(df.where("k = 2"), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b"), (2, "b")]


def test_bounded_dedup_keeps_every_id_when_later_arrivals_come_first(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet")
    late = F.col("arrived_at") >= F.lit("2025-05-01").cast("timestamp")
    out = BatchTable(spark, f"{work}/out")
    for part in (late, ~late):
        feed.where(part).write.mode("append").parquet(f"{work}/log")
        P.dedup_bounded(stream_parquet_table(spark, f"{work}/log", feed.schema), out, f"{work}/checkpoint")
    got = out.read()
    assert as_bag(got.select("order_id").distinct().collect()) == as_bag(feed.select("order_id").distinct().collect())
    one, two = got.alias("one"), got.alias("two")
    apart = F.abs(F.unix_seconds("one.arrived_at") - F.unix_seconds("two.arrived_at"))
    copies = one.join(two, F.col("one.order_id").eqNullSafe(F.col("two.order_id")) & (F.col("one.file_name") < F.col("two.file_name")))
    assert copies.where(apart <= 7 * 86400).isEmpty()


def test_bounded_dedup_does_not_depend_on_batches(spark, tables_dir):
    """One batch, one file a batch and a plain loop over all orders give the same rows."""
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed.repartitionByRange(5, "arrived_at").write.parquet(f"{work}/all")
    found = []
    for files in (100, 1):
        out = BatchTable(spark, f"{work}/out{files}")
        if files > 1:
            P.dedup_bounded(stream_parquet_table(spark, f"{work}/all", feed.schema), out, f"{work}/checkpoint{files}")
        else:  # files land one by one, in order of arrival
            for part in sorted(spark.read.parquet(f"{work}/all").select("_metadata.file_path").distinct().toPandas()["file_path"]):
                spark.read.parquet(part).write.mode("append").parquet(f"{work}/landed")
                P.dedup_bounded(stream_parquet_table(spark, f"{work}/landed", feed.schema), out, f"{work}/checkpoint{files}")
        found.append(as_bag(out.read().select("order_id", "file_name", "latitude", "quantity_products").collect()))
    last, expected = {}, []
    for r in sorted(feed.collect(), key=lambda r: (r.arrived_at, r.file_name)):
        if r.order_id not in last or (r.arrived_at - last[r.order_id]).total_seconds() > 7 * 86400:
            last[r.order_id] = r.arrived_at
            expected.append((r.order_id, r.file_name, r.latitude, r.quantity_products))
    assert found[0] == found[1] == as_bag(expected)


def test_ids_leave_the_state_after_the_delay():
    passed, known = first_within([("a", 0), ("a", 5), (None, 6), (None, 7), ("b", 8)], {}, 10)
    assert passed == [True, False, True, False, True] and set(known) == {"a", None, "b"}
    passed, known = first_within([("a", 11), ("c", 100)], known, 10)
    assert passed == [True, True] and known == {"c": 100}


def test_an_emptied_running_report_is_filled_anew(spark, tables_dir):
    """Two runs over a growing log, then the table is emptied and the stream runs again."""
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = F.col("arrived_at") < F.lit("2025-04-01").cast("timestamp")
    store = Store(spark, f"{root}/store")
    deltas = BatchTable(spark, store.path("deltas"))

    def run():
        stream = stream_parquet_table(spark, f"{root}/log", feed.schema)
        P.running_report(spark, stream, deltas, store.checkpoint("deltas"), ["quantity_products", "date"], P.daily_delta)

    for part in (early, ~early):
        feed.where(part).write.mode("append").parquet(f"{root}/log")
        run()
    columns = deltas.read().columns
    deltas.compact()
    store.empty("deltas")
    assert deltas.read().columns == columns and deltas.read().count() == 0
    run()
    expected = reports.daily_operations(timed_orders(feed, ["order_id", "quantity_products"]))
    assert as_bag(P.daily_operations_view(deltas.read()).collect()) == as_bag(expected.collect())


def test_raw_json_landing_folder_ingests_once(spark):
    """Landing files as a folder of JSON files; a second run with one more file adds only its new id."""
    import os

    from geodemand.streaming.sources import stream_landing_json

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing_dir = f"{work}/landing"
    os.makedirs(landing_dir)
    # Order lines made up for the test.
    with open(f"{landing_dir}/a.json", "w") as f:
        f.write('{"order_id": "o1", "quantity_products": 5, "date": "01/06/2025 10:00:00"}\n')
    with open(f"{landing_dir}/b.json", "w") as f:
        f.write('{"order_id": "o2", "quantity_products": 7}\n{"order_id": "o1", "quantity_products": 9}\n\n')
    raw = BatchTable(spark, f"{work}/raw")
    ckpt = f"{work}/ckpt"
    P.ingest_landing(spark, stream_landing_json(spark, landing_dir), raw.write, ckpt)
    first = {r["order_id"]: r["quantity_products"] for r in raw.read().collect()}
    assert set(first) == {"o1", "o2"}
    with open(f"{landing_dir}/c.json", "w") as f:
        f.write('{"order_id": "o3", "quantity_products": 1}\n{"order_id": "o2", "quantity_products": 8}\n')
    P.ingest_landing(spark, stream_landing_json(spark, landing_dir), raw.write, ckpt)
    second = {r["order_id"]: r["quantity_products"] for r in raw.read().collect()}
    assert second == {**first, "o3": 1}
    assert raw.read().count() == 3


def test_compaction_keeps_every_row_once(spark, tables_dir, tmp_path):
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet")
    table = BatchTable(spark, f"{tmp_path}/log")
    part = lambda i: feed.where(F.pmod(F.crc32("file_name"), F.lit(6)) == i)
    files = lambda rows: rows.select(F.input_file_name().alias("f")).distinct().count()
    for i in range(4):
        table.write(part(i).repartition(20), i)
    before = files(table.read())
    assert table.compact(last_batch=2) == 3 and table.compact(last_batch=2) == 0
    assert as_bag(table.read().select(feed.columns).collect()) == as_bag(feed.where(F.pmod(F.crc32("file_name"), F.lit(6)) < 4).collect())
    table.write(part(4).withColumn("channel", F.lit("app")), 4)
    part(0).write.parquet(f"{table.path}.compacted/upto=9/arrival_day=2025-01-01")  # a copy that never finished
    table.write(part(5), 5)
    for _ in range(2):
        assert as_bag(table.read().select(feed.columns).collect()) == as_bag(feed.collect())
        assert table.read().where("channel = 'app'").count() == part(4).count()
        table.compact()
    days = feed.select(F.to_date("arrived_at")).distinct().count()
    assert files(table.read()) <= 2 * days and before > 20
