"""Incremental updates to the daily sales table, applied per load instead of by full refresh."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, month, unix_date, year

from shelfcast.functions.formulas import coalesce_zero
from shelfcast.operators.cleaning import get_product_sales
from shelfcast.operators.joins import build_key_filter
from shelfcast.plans.shop import ShopTables
from shelfcast.session import checkpoint
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.stores import Folder, Location, open_folder
from shelfcast.sources.warehouse import Warehouse

DAY_KEYS = ["ds", "sku"]
DAILY_SALES_BY_LOAD_SCHEMA = (
    "loaded_at timestamp_ntz, ds date, sku string, y double, lines bigint"
)
PENDING_DELTAS_SCHEMA = "ds date, sku string, y double, lines bigint, last_loaded_at timestamp_ntz, load_month int"

# A batch ID is the run ID followed by the six-digit load month (YYYYMM).
BATCHES_PER_RUN = 1_000_000


def loaded_daily_sales(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `daily_sales_incremental`."""
    schema = "sku string, ds date, y double, lines bigint, last_loaded_at timestamp_ntz"
    return KeyedTable(warehouse, "loaded_daily_sales", schema, DAY_KEYS)


def _aggregate_by_load_and_day(lines: DataFrame) -> DataFrame:
    grouped = get_product_sales(lines).groupBy(
        "loaded_at", col("created_at").cast("date").alias("ds"), "sku"
    )
    return grouped.agg(F.sum("quantity").alias("y"), count("*").alias("lines"))


def _compute_pending_deltas(current: DataFrame, applied: DataFrame) -> DataFrame:
    """Compute the deltas between `current` and already `applied` load totals, per `load_month`, date and SKU."""
    previous = applied.withColumnsRenamed({"y": "y_before", "lines": "lines_before"})
    deltas = {
        name: col(name) - coalesce_zero(f"{name}_before") for name in ("y", "lines")
    }
    return (
        current.join(previous, ["loaded_at", *DAY_KEYS], "left")
        .filter(deltas["lines"] != 0)
        .groupBy(
            (year("loaded_at") * 100 + month("loaded_at")).alias("load_month"),
            *DAY_KEYS,
        )
        .agg(
            *(F.sum(delta).alias(name) for name, delta in deltas.items()),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def _merge_deltas(
    table: KeyedTable, deltas: DataFrame, stored_dates: Collection[int]
) -> DataFrame:
    """Add `deltas` to the stored totals and return the rows to upsert. Only keys on `stored_dates` can already exist."""
    if not stored_dates:
        return deltas
    is_late = unix_date("ds").isin(*stored_dates)
    late_deltas = deltas.filter(is_late)
    grouped = late_deltas.unionByName(table.read(late_deltas.select(DAY_KEYS))).groupBy(
        DAY_KEYS
    )
    sums = (F.sum(name).alias(name) for name in ("y", "lines"))
    return grouped.agg(
        *sums, F.max("last_loaded_at").alias("last_loaded_at")
    ).unionByName(deltas.filter(~is_late))


def _apply_run(table: KeyedTable, pending: DataFrame, run_id: int) -> None:
    """Upsert a run's monthly batches in order, skipping any at or before the table's last batch."""
    base_batch_id = run_id * BATCHES_PER_RUN
    distinct_dates = collect_set(unix_date("ds"))
    unapplied = pending.filter(
        col("load_month") > (table.last_batch() or 0) - base_batch_id
    )
    if monthly_batches := sorted(
        unapplied.groupBy("load_month").agg(distinct_dates).collect()
    ):
        stored_dates = set(table.written_keys().agg(distinct_dates).first()[0])
        for load_month, batch_dates in monthly_batches:
            deltas = pending.filter(col("load_month") == load_month).drop("load_month")
            table.apply(
                base_batch_id + load_month,
                _merge_deltas(table, deltas, stored_dates.intersection(batch_dates)),
            )
            stored_dates.update(batch_dates)


def daily_sales_incremental(
    spark: SparkSession, data: Location, out: Folder | None = None
) -> DataFrame:
    """Merge new loads into `loaded_daily_sales` one month at a time. Late-arriving lines update earlier days.

    The job tracks each load's line count and applied totals. A run processes every load whose count has
    changed, so loads may arrive in parts and out of order. Change detection reads only `loaded_at`.
    Deltas are staged before they are merged, so an interrupted run is completed before a new one starts.
    """
    output_store = open_folder(spark, out)
    table = loaded_daily_sales(output_store)
    state_store = Warehouse(spark, output_store.path(table.name, "loads"))
    load_counts = KeyedTable(
        state_store, "sizes", "loaded_at timestamp_ntz, count bigint", ["loaded_at"]
    )
    applied_totals = KeyedTable(
        state_store, "additions", DAILY_SALES_BY_LOAD_SCHEMA, "loaded_at"
    )

    def complete_run(run_id: int) -> None:
        applied_totals.apply(
            run_id, state_store.read(f"current_{run_id}", DAILY_SALES_BY_LOAD_SCHEMA)
        )
        _apply_run(
            table, state_store.read(f"pending_{run_id}", PENDING_DELTAS_SCHEMA), run_id
        )

    if last_run_id := load_counts.last_batch() or 0:
        complete_run(last_run_id)
    lines = ShopTables(spark, data).lines.dropna(subset="loaded_at")
    run_id = last_run_id + 1
    changed_loads = checkpoint(
        lines.groupBy("loaded_at").count().exceptAll(load_counts.read())
    )
    if not changed_loads.isEmpty():
        load_keys = build_key_filter(changed_loads.select("loaded_at"))
        recent_lines = lines.filter(
            col("loaded_at") >= changed_loads.agg(F.min("loaded_at")).scalar()
        )
        current_totals = state_store.replace(
            f"current_{run_id}",
            _aggregate_by_load_and_day(
                recent_lines.join(load_keys, "loaded_at", "left_semi")
            ),
        )
        state_store.replace(
            f"pending_{run_id}",
            _compute_pending_deltas(current_totals, applied_totals.read(load_keys)),
            ["load_month"],
        )
        load_counts.apply(run_id, changed_loads)
        complete_run(run_id)
    return table.read()
