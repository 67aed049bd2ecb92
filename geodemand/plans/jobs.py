"""Runnable batch jobs: each reads a tables folder, writes its result, returns it.

Every job takes the ``SparkSession`` and the folder holding the input tables
(see ``geodemand.sources.tables``). Results go to the store of that folder
under the shared work root (``geodemand.plans.store``); jobs whose result is a
table return the written table.

The reporting clock ``as_of`` is the close of the order export's period; set
``geodemand.as_of`` in the session to run for another day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.operators.dedup import kept_orders
from geodemand.operators.spatial import DEFAULT_CELL, ZoneIndex
from geodemand.plans import areas, arrival_log, features, incremental, insights, landing, layers, models, profiles, quality, reports
from geodemand.plans.enrich import ENRICHED_COLUMNS, enrich, with_zone, zone_index
from geodemand.plans.orders import orders_from_enriched, timed_orders, zoned_orders
from geodemand.plans.store import store_for
from geodemand.session import use_utc
from geodemand.sources import landing as landing_src
from geodemand.sources import tables as src

# Close of the reporting period of the order export (local wall clock).
PERIOD_CLOSE = "2025-06-30 23:59:59"
# Presets of the dashboard's filtered district view.
DASHBOARD_DISTRICTS = ["03", "07", "50", "None", "DESCONOCIDA"]
DASHBOARD_START = "2025-02-01"
DASHBOARD_END = "2025-05-31"

# Grid indexes with the version of the files they were built from.
_INDEXES: dict[tuple, tuple[tuple, ZoneIndex]] = {}


def as_of(spark: SparkSession) -> str:
    return spark.conf.get("geodemand.as_of", None) or PERIOD_CLOSE


def period_end_date(spark: SparkSession) -> str:
    return as_of(spark)[:10]


def _start(spark: SparkSession) -> None:
    use_utc(spark)


def _current_index(
    spark: SparkSession, key: tuple, table: DataFrame, build: Callable[[DataFrame], ZoneIndex]
) -> ZoneIndex:
    """The index of ``table``, built again whenever its files have changed."""
    files = table.select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()
    version = (spark.sparkContext.applicationId, frozenset(files))
    known, index = _INDEXES.get(key, (None, None))
    if known != version:
        if known and known[0] == version[0]:
            index.cells.unpersist()
        index = build(table)
        _INDEXES[key] = (version, index)
    return index


def zones_index(spark: SparkSession, tables_dir: str, side: float | None = DEFAULT_CELL) -> ZoneIndex:
    """Grid index of the zone table."""
    return _current_index(
        spark, ("zones", tables_dir, side), src.read_zones(spark, tables_dir), lambda t: zone_index(t, side)
    )


def area_index(spark: SparkSession, tables_dir: str, side: float | None = DEFAULT_CELL) -> ZoneIndex:
    """Grid index of the service area (union of the city outline pieces)."""
    return _current_index(
        spark, ("area", tables_dir, side), src.read_city_outline(spark, tables_dir), lambda t: areas.service_index(t, side)
    )


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_order_log(spark, tables_dir)


def _zoned(spark: SparkSession, tables_dir: str, columns: list[str], **kw) -> DataFrame:
    return zoned_orders(_feed(spark, tables_dir), zones_index(spark, tables_dir), columns, **kw)


# --- enrichment and spatial -------------------------------------------------


def enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders (not written)."""
    _start(spark)
    kept = kept_orders(_feed(spark, tables_dir))
    return enrich(kept, zones_index(spark, tables_dir)).select(*ENRICHED_COLUMNS)


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched-orders table; a rerun over the same input adds no rows.

    Ids already in the table are dropped before the zone join, so a rerun
    enriches only orders it has not written yet.
    """
    _start(spark)
    store = store_for(spark, tables_dir)
    kept = kept_orders(_feed(spark, tables_dir))
    if store.exists("silver_orders_batch"):
        present = store.read("silver_orders_batch").select("order_id").distinct()
        kept = kept.join(present, kept["order_id"].eqNullSafe(present["order_id"]), "left_anti")
    rows = enrich(kept, zones_index(spark, tables_dir)).select(*ENRICHED_COLUMNS)
    rows.write.mode("append").parquet(store.path("silver_orders_batch"))
    return store.read("silver_orders_batch")


def locate_order_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return areas.locate_order_points(_feed(spark, tables_dir), zones_index(spark, tables_dir))


def zone_geometry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return areas.zone_geometry_summary(src.read_zones(spark, tables_dir))


def zone_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return areas.zone_centroids(src.read_zones(spark, tables_dir))


def orders_within_service_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    kept = kept_orders(_feed(spark, tables_dir), ["order_id", "latitude", "longitude"])
    return areas.within_service_area(kept, area_index(spark, tables_dir)).select(
        "order_id", "latitude", "longitude"
    )


def unresolved_order_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    zoned = zoned_orders(
        _feed(spark, tables_dir), zones_index(spark, tables_dir), ["order_id"]
    )
    return zoned.where(reports.unresolved()).select(
        "order_id", "latitude", "longitude", "district", "neighborhood", "objectid"
    )


def resolve_orders_to_nearest_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A district for each unresolved order inside the city: that of the nearest labelled zone."""
    points = unresolved_order_points(spark, tables_dir).select("order_id", "latitude", "longitude")
    in_city = areas.within_service_area(points, area_index(spark, tables_dir))
    return areas.suggest_zones(in_city, src.read_zones(spark, tables_dir))


# --- quality ----------------------------------------------------------------


def quarantine_bad_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each landed file to the trusted orders or to quarantine.

    The routed rows are computed and written once; the trusted and quarantine
    tables are filtered copies of that table, so each file lands in exactly
    one of them.
    """
    _start(spark)
    feed = _feed(spark, tables_dir)
    store = store_for(spark, tables_dir)
    routed = store.overwrite(
        quality.route_landed_files(feed, area_index(spark, tables_dir)), "order_routing"
    )
    store.overwrite(routed.where(F.col("status") == "clean").select(*feed.columns), "trusted_orders")
    store.overwrite(
        routed.where(F.col("status") == "quarantined").select(*feed.columns, "reason"),
        "quarantined_orders",
    )
    return routed.select("file_name", "order_id", "status", "reason")


def conflicting_order_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return quality.conflicting_order_copies(_feed(spark, tables_dir))


def zone_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return quality.zone_label_audit(src.read_zones(spark, tables_dir))


def order_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    cols = ["order_id", "customer_id", "employee_id", "quantity_products"]
    return quality.order_quality_profile(_zoned(spark, tables_dir, cols))


# --- reports ----------------------------------------------------------------


def zone_demand_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    zones = src.read_zones(spark, tables_dir)
    zoned = _zoned(spark, tables_dir, ["quantity_products"])
    centroids = areas.zone_centroids(zones).withColumnRenamed("objectid", "key")
    result = reports.zone_demand_ranking(zoned, zones, centroids)
    return store_for(spark, tables_dir).overwrite(result, "gold_location_customers").orderBy(
        "ranking", "district", "neighborhood"
    )


def daily_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    timed = timed_orders(_feed(spark, tables_dir), ["order_id", "quantity_products"])
    return store_for(spark, tables_dir).overwrite(
        reports.daily_operations(timed), "gold_performance_operation"
    )


def daily_inconsistencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    zoned = _zoned(spark, tables_dir, ["order_id"])
    return store_for(spark, tables_dir).overwrite(
        reports.daily_inconsistencies(zoned), "gold_inconsistencies_report"
    )


def employee_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    kept = kept_orders(_feed(spark, tables_dir), ["order_id", "employee_id", "quantity_products"])
    totals = reports.employee_totals(kept).cache()
    result = reports.employee_performance(kept, src.read_employees(spark, tables_dir), totals=totals)
    written = store_for(spark, tables_dir).overwrite(result, "gold_performance_employees")
    totals.unpersist()
    return written.orderBy(
        F.col("performance_quartile").asc(),
        F.col("total_products").desc_nulls_last(),
        F.col("employee_id").asc_nulls_first(),
    )


def employee_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    kept = kept_orders(_feed(spark, tables_dir), ["order_id", "employee_id", "quantity_products"])
    q = reports.employee_quartiles_approx(kept)
    return spark.createDataFrame([tuple(q)], "q1 BIGINT, q2 BIGINT, q3 BIGINT")


def employee_last_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    zoned = _zoned(spark, tables_dir, ["order_id", "employee_id"])
    result = reports.employee_last_location(zoned, src.read_employees(spark, tables_dir))
    return store_for(spark, tables_dir).overwrite(result, "gold_location_employees")


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    timed = timed_orders(_feed(spark, tables_dir), ["order_id", "customer_id", "quantity_products"])
    result = profiles.customer_profiles(timed, src.read_customers(spark, tables_dir), as_of(spark))
    return store_for(spark, tables_dir).overwrite(result, "silver_customers")


def employee_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    timed = timed_orders(_feed(spark, tables_dir), ["order_id", "employee_id", "quantity_products"])
    result = profiles.employee_profiles(timed, src.read_employees(spark, tables_dir), as_of(spark))
    return store_for(spark, tables_dir).overwrite(result, "silver_employees")


def unmatched_reference_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    kept = kept_orders(
        _feed(spark, tables_dir), ["order_id", "customer_id", "employee_id", "quantity_products"]
    )
    return profiles.unmatched_reference_ids(
        kept, src.read_customers(spark, tables_dir), src.read_employees(spark, tables_dir)
    )


def top_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return reports.top_neighborhoods(_zoned(spark, tables_dir, ["quantity_products"]), k=10)


def sales_by_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    timed = timed_orders(_feed(spark, tables_dir), ["order_id", "quantity_products"])
    return reports.sales_by_hour_weekday(timed)


def district_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    zoned = _zoned(spark, tables_dir, ["order_id", "quantity_products"])
    return reports.district_metrics(
        zoned, "month", DASHBOARD_START, DASHBOARD_END, DASHBOARD_DISTRICTS
    )


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    timed = timed_orders(_feed(spark, tables_dir), ["order_id"], keep_arrival=True)
    return reports.arrival_lag_profile(timed)


def zone_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return reports.zone_daily_demand(_zoned(spark, tables_dir, ["order_id", "quantity_products"]))


def zone_demand_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and units per km² for each zone polygon and month."""
    _start(spark)
    zones = src.read_zones(spark, tables_dir)
    zoned = _zoned(spark, tables_dir, ["order_id", "quantity_products"])
    centroids = areas.zone_centroids(zones).withColumnRenamed("objectid", "key")
    return reports.zone_demand_density(zoned, zones, centroids)


# --- marketing and field planning ---------------------------------------------


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.customer_segments(customer_profiles(spark, tables_dir), period_end_date(spark))


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    timed = timed_orders(_feed(spark, tables_dir), ["order_id", "customer_id"])
    return insights.repeat_customer_rate(timed, src.read_customers(spark, tables_dir))


def employee_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    zoned = _zoned(spark, tables_dir, ["order_id", "employee_id", "quantity_products"])
    return insights.employee_territory(zoned, src.read_employees(spark, tables_dir))


def employee_daily_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance per rep and day over the stops inside the service area."""
    _start(spark)
    timed = timed_orders(_feed(spark, tables_dir), ["order_id", "employee_id", "latitude", "longitude"])
    stops = areas.within_service_area(timed, area_index(spark, tables_dir))
    return insights.employee_daily_routes(stops, src.read_employees(spark, tables_dir))


def demand_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether demand in the reporting month differs from the months before."""
    end = period_end_date(spark)
    return insights.demand_shift(feature_rows(spark, tables_dir), end[:8] + "01", end)


# --- demand features ---------------------------------------------------------


def feature_rows(spark: SparkSession, tables_dir: str, keep_raw: bool = False) -> DataFrame:
    """The demand feature rows (not written)."""
    _start(spark)
    zoned = _zoned(spark, tables_dir, ["quantity_products"])
    return features.demand_features(zoned, keep_raw=keep_raw)


def demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the training feature table."""
    return store_for(spark, tables_dir).overwrite(
        feature_rows(spark, tables_dir), "gold_train_model_dataset"
    )


def demand_features_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    zoned = _zoned(spark, tables_dir, ["quantity_products"])
    return features.demand_features_calendar(zoned, period_end_date(spark))


def next_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.next_day_features(feature_rows(spark, tables_dir), as_of(spark))


def next_day_features_shifted(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir, keep_raw=True)
    return features.next_day_features(rows, as_of(spark), shift_lags=True)


def category_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.category_indexes(feature_rows(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.holdout_split(feature_rows(spark, tables_dir))


def baseline_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.baseline_forecast_metrics(feature_rows(spark, tables_dir))


def recursive_week_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.recursive_week_forecast(feature_rows(spark, tables_dir), as_of(spark))


# --- landing files -----------------------------------------------------------


def list_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    return landing_src.list_landing_files(src.read_landing_files(spark, tables_dir))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    _start(spark)
    files = src.read_landing_files(spark, tables_dir)
    records = landing_src.landing_records(files)
    return landing.ingest_reconciliation(files, records, _feed(spark, tables_dir))


def order_log(spark: SparkSession, tables_dir: str) -> str:
    """Path of the writable order log, seeded from the folder's order log export."""
    store = store_for(spark, tables_dir)
    if not store.exists("order_log"):
        store.overwrite(_feed(spark, tables_dir), "order_log")
    return store.path("order_log")


def merge_landing_into_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append landing orders whose id the log lacks; return the rows merges added.

    Rows already logged never change, and a second run adds nothing. The
    returned table lists every row the merges have added to this log.
    """
    _start(spark)
    log_path = order_log(spark, tables_dir)
    log = spark.read.parquet(log_path)
    records = landing_src.landing_records(src.read_landing_files(spark, tables_dir))
    store = store_for(spark, tables_dir)
    # The rows to add are recorded first, then appended to the log only where
    # the log still lacks them, so a run that stops half way can be rerun.
    merged = store.append_new(landing.new_log_rows(records, log), "order_log_merged", "order_id")
    missing = merged.join(log.select("order_id"), "order_id", "left_anti")
    pending = store.overwrite(missing, "order_log_pending")
    pending.select(
        *[F.col(c) if c in pending.columns else F.lit(None).cast(log.schema[c].dataType).alias(c)
          for c in log.columns]
    ).write.mode("append").parquet(log_path)
    return store.read("order_log_merged")


def load_dimension_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the four master files into catalog tables; return their row counts."""
    _start(spark)
    store = store_for(spark, tables_dir)
    counts = []
    for name, table in [
        ("customer_master", "bronze_customers"),
        ("employee_master", "bronze_employees"),
        ("zones", "bronze_geodata"),
        ("city_outline", "bronze_city_outline"),
    ]:
        snap = store.save_table(src.read_table(spark, tables_dir, name), table)
        counts.append((name, snap.count()))
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def set_up_layer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up a new store: declare all layer tables and load the raw ones.

    The tables then read by catalog name, so no job fails because another has
    not run yet. Returns each table with its columns and rows.
    """
    _start(spark)
    raw = {
        "bronze_orders": kept_orders(src.read_order_log(spark, tables_dir)).select(*src.ORDER_FIELDS),
        "bronze_customers": src.read_customers(spark, tables_dir),
        "bronze_employees": src.read_employees(spark, tables_dir),
        "bronze_geodata": src.read_zones(spark, tables_dir),
        "bronze_city_outline": src.read_city_outline(spark, tables_dir),
    }
    return layers.set_up(layers.Layers(spark, store_for(spark, tables_dir).path("layers")), raw)


# --- demand models -------------------------------------------------------------


def model_path(spark: SparkSession, tables_dir: str) -> str:
    """The one path where the chosen demand model is saved and loaded."""
    return store_for(spark, tables_dir).path("models/demand_model")


def _feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training feature table, written once per job and read back."""
    return demand_features(spark, tables_dir)


def _train(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    trained = models.train_demand_models(rows)
    models.save_model(trained.model, model_path(spark, tables_dir))
    return store_for(spark, tables_dir).overwrite(trained.metrics, "model_metrics")


def train_demand_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the three regressors, keep all metrics and save the chosen model."""
    return _train(spark, tables_dir, _feature_table(spark, tables_dir))


def _chosen_model(spark: SparkSession, tables_dir: str, rows: DataFrame):
    """The saved model; trained on ``rows`` first when none is saved yet."""
    if not store_for(spark, tables_dir).exists("model_metrics"):  # written right after the model
        _train(spark, tables_dir, rows)
    return models.load_model(model_path(spark, tables_dir))


def _fit_all(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    rows = _feature_table(spark, tables_dir)
    return models.predictions(models.fit(rows, name), rows)


def fit_linear_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_all(spark, tables_dir, "LinearRegression")


def fit_forest_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_all(spark, tables_dir, "RandomForest")


def fit_boosted_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_all(spark, tables_dir, "GradientBoostedTrees")


def scaled_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input of each feature row; fitting its coding reads the rows several times."""
    return models.scaled_feature_vectors(_feature_table(spark, tables_dir))


def model_bias_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias of the chosen model per neighborhood over all history; writes the bias table."""
    rows = _feature_table(spark, tables_dir)
    scored = _chosen_model(spark, tables_dir, rows).transform(rows)
    bias = models.prediction_bias(scored)
    return store_for(spark, tables_dir).overwrite(bias, "model_bias").orderBy("neighborhood")


def forecast_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tomorrow's units per neighborhood from the saved model, with its bias.

    The result is computed once into a folder, and the catalog table is
    created from that folder, so both copies hold the same rows.
    """
    rows = _feature_table(spark, tables_dir)
    model = _chosen_model(spark, tables_dir, rows)
    tomorrow = features.next_day_features(rows, as_of(spark))
    result = models.forecast(model, tomorrow, rows)
    store = store_for(spark, tables_dir)
    published = store.overwrite(result, "gold_demand_prediction")
    store.save_table(published, "gold_demand_prediction_table")
    return published


def score_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the chosen model, then load and score it in a separate session."""
    train_demand_models(spark, tables_dir)
    path = model_path(spark, tables_dir)
    table = store_for(spark, tables_dir).path("gold_train_model_dataset")
    other = spark.newSession()
    use_utc(other)
    return models.predictions(models.load_model(path), other.read.parquet(table))


def time_split_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit before the reporting month, measure on the reporting month."""
    end = period_end_date(spark)
    start = end[:8] + "01"
    return models.time_split_backtest(_feature_table(spark, tables_dir), start, end)


# --- incremental daily merges ---------------------------------------------------

# Arrivals before this UTC day form the initial load of the incremental jobs.
INCREMENTAL_CUTOFF = "2025-06-01"


def _log_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order log partitioned by arrival day, brought up to date with the export."""
    path = store_for(spark, tables_dir).path("order_log_by_day")
    arrival_log.follow(spark, src.read_order_log(spark, tables_dir), path)
    return arrival_log.read_days(spark, path)


def partition_order_log_by_arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the order log by UTC arrival day; returns rows, ids and arrivals of each day."""
    _start(spark)
    return arrival_log.day_summary(_log_by_day(spark, tables_dir))


def upsert_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer profiles kept current by merging each arrival day's new orders."""
    _start(spark)
    customers = src.read_customers(spark, tables_dir)
    return incremental.upsert_profiles(
        spark, _log_by_day(spark, tables_dir), store_for(spark, tables_dir), "silver_customers_merged",
        "customer_id", INCREMENTAL_CUTOFF,
        lambda stats: profiles.customer_rows(stats, customers, as_of(spark)),
    )


def upsert_employee_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee profiles kept current by merging each arrival day's new orders."""
    _start(spark)
    employees = src.read_employees(spark, tables_dir)
    return incremental.upsert_profiles(
        spark, _log_by_day(spark, tables_dir), store_for(spark, tables_dir), "silver_employees_merged",
        "employee_id", INCREMENTAL_CUTOFF,
        lambda stats: profiles.employee_rows(stats, employees, as_of(spark)),
    )


def refresh_daily_reports_for_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily operations and inconsistency figures, rewriting only the order days late files touch."""
    _start(spark)
    index = zones_index(spark, tables_dir)
    return incremental.refresh_daily_reports(
        spark, _log_by_day(spark, tables_dir), store_for(spark, tables_dir), "gold_daily_reports",
        INCREMENTAL_CUTOFF, lambda new: with_zone(new, index),
    )


# --- end to end ----------------------------------------------------------------------

# Every table of the layers, those that streams feed included.
LAYER_TABLES = [
    "bronze_orders", "bronze_orders_evolving", "bronze_orders_bounded", "chain_bronze_orders", "chain_silver_orders",
    "silver_orders", "silver_orders_batch", "silver_orders_stream", "silver_customers", "silver_employees",
    "stream_daily_operations_deltas", "stream_inconsistency_counts_deltas", "stream_zone_totals_deltas",
    "stream_employee_totals_deltas", "gold_location_customers", "gold_performance_employees",
    "gold_location_employees", "gold_performance_operation", "gold_inconsistencies_report",
    "gold_train_model_dataset", "gold_demand_prediction",
]


def scheduled_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scheduled job end to end, in dependency order.

    Landing files are ingested and merged into the writable order log, and
    the log is enriched incrementally. Every report then reads that enriched table, so
    the order log is deduplicated and zoned once per run, not once per report.
    Returns one row per step with the rows of the table it wrote.
    """
    from geodemand.streaming import jobs as streams

    _start(spark)
    store = store_for(spark, tables_dir)
    done: list[tuple[int, str, int]] = []

    def step(name: str, table: DataFrame) -> DataFrame:
        done.append((len(done) + 1, name, table.count()))
        return table

    step("ingest_landing_orders", streams.ingest_landing_orders(spark, tables_dir))
    step("merge_landing_into_order_log", merge_landing_into_order_log(spark, tables_dir))
    log = order_log(spark, tables_dir)
    silver = step("enrich_order_log", streams.enrich_order_log(spark, tables_dir, log))
    orders = orders_from_enriched(silver)
    customers = src.read_customers(spark, tables_dir)
    employees = src.read_employees(spark, tables_dir)
    zones = src.read_zones(spark, tables_dir)
    clock = as_of(spark)
    step("customer_profiles", store.overwrite(
        profiles.customer_profiles(orders, customers, clock), "silver_customers"))
    step("employee_profiles", store.overwrite(
        profiles.employee_profiles(orders, employees, clock), "silver_employees"))
    centroids = areas.zone_centroids(zones).withColumnRenamed("objectid", "key")
    step("zone_demand_ranking", store.overwrite(
        reports.zone_demand_ranking(orders, zones, centroids), "gold_location_customers"))
    totals = reports.employee_totals(orders).cache()
    step("employee_performance", store.overwrite(
        reports.employee_performance(orders, employees, totals=totals), "gold_performance_employees"))
    totals.unpersist()
    step("employee_last_location", store.overwrite(
        reports.employee_last_location(orders, employees), "gold_location_employees"))
    step("daily_operations", store.overwrite(
        reports.daily_operations(orders), "gold_performance_operation"))
    step("daily_inconsistencies", store.overwrite(
        reports.daily_inconsistencies(orders), "gold_inconsistencies_report"))
    rows = step("demand_features", store.overwrite(
        features.demand_features(orders), "gold_train_model_dataset"))
    step("train_demand_models", _train(spark, tables_dir, rows))
    model = models.load_model(model_path(spark, tables_dir))
    result = models.forecast(model, features.next_day_features(rows, clock), rows)
    published = step("forecast_demand", store.overwrite(result, "gold_demand_prediction"))
    store.save_table(published, "gold_demand_prediction_table")
    return spark.createDataFrame(done, "step INT, job STRING, row_count BIGINT")


def empty_tables_keep_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty the layer tables of a store before a rebuild, keeping their schemas.

    A stream that fed an emptied table starts again from a new checkpoint and
    fills it anew. Returns each table with its rows before and after.
    """
    _start(spark)
    store = store_for(spark, tables_dir)
    out = []
    for name in LAYER_TABLES:
        if store.exists(name):
            table = store.read(name)
            before, schema = table.count(), table.schema
            emptied = store.empty(name)
            out.append((name, before, emptied.count(), emptied.schema == schema))
    return spark.createDataFrame(
        out, "table_name STRING, rows_before BIGINT, rows_after BIGINT, schema_kept BOOLEAN"
    )
