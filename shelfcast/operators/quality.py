"""Data quality checks for records that loads and reports would otherwise silently drop, zero-fill or duplicate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_remove,
    array_size,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from shelfcast.functions.formulas import coalesce_false, coalesce_zero
from shelfcast.functions.parsing import prevent_inlining, fold_sku, to_number
from shelfcast.operators.cleaning import money, to_double, order_time, union_sources
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.orders import with_load_history
from shelfcast.session import checkpoint
from shelfcast.sources import list_files, order_pages

LINE_QUALITY_CHECKS = (
    "no_order_id",
    "bad_time",
    "no_sku",
    "bad_quantity",
    "negative_quantity",
    "bad_price",
    "reloaded",
)


def check_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return each parsed page's state, order and item counts, and whether any page in the same fetch failed."""
    item_count = aggregate(
        "orders",
        lit(0).cast("bigint"),
        lambda acc, order: acc + order_pages.item_count(order),
    )
    pages = checkpoint(
        parsed_pages.select(
            "page_id",
            "fetch_id",
            "state",
            coalesce_zero(array_size("orders")).cast("bigint").alias("order_count"),
            coalesce_zero(item_count).alias("item_count"),
        )
    )
    failed_fetches = (
        pages.filter(order_pages.has_failed())
        .select("fetch_id", lit(True).alias("fetch_failed"))
        .distinct()
    )
    return lookup_join(pages, failed_fetches, "fetch_id").select(
        *pages.columns, coalesce_false(col("fetch_failed")).alias("fetch_failed")
    )


def check_dropped_files(files: DataFrame) -> DataFrame:
    """Return the state of each file in the drop folder and its counts of rows, ragged rows, null SKUs and bad numbers."""
    state = (
        when(col("header").isNull(), "empty")
        .when(list_files.has_required_headers(), "ok")
        .otherwise("missing_columns")
    )
    invalid_flags = [
        col(name).isNotNull() & to_number(col(name)).isNull()
        for name in list_files.NUMBER_COLUMNS
    ]
    file_stats = (
        list_files.with_required_cells(list_files.list_records(files))
        .groupBy("file_path", state.alias("state"))
        .agg(
            count("cells").alias("data_rows"),
            count_if(array_size("cells") != array_size("header")).alias("ragged_rows"),
            count_if(list_files.is_data_row() & col("sku").isNull()).alias("null_skus"),
            F.sum(sum(flag.cast("int") for flag in invalid_flags)).alias("bad_numbers"),
        )
    )
    ignored_files = files.filter(~list_files.is_list(col("file_path"))).select(
        "file_path", lit("ignored").alias("state")
    )
    return union_sources([file_stats, ignored_files]).fillna(0)


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the original order lines that fail any of `LINE_QUALITY_CHECKS`, with the failed checks in `faults`."""
    quantity = to_double(lines, "quantity")
    conditions = {
        "no_order_id": col("order_id").isNull(),
        "bad_time": order_time(lines).isNull(),
        "no_sku": ~coalesce_false(col("sku") != ""),
        "bad_quantity": quantity.isNull(),
        "negative_quantity": quantity < 0,
        "bad_price": money(lines, "price").isNull(),
        "reloaded": col("loaded_at") > col("first_load"),
    }
    failed_checks = array_remove(
        array(
            *(
                when(conditions[check], check).otherwise("")
                for check in LINE_QUALITY_CHECKS
            )
        ),
        "",
    )
    checked = with_load_history(lines).select(
        *lines.columns, prevent_inlining(failed_checks).alias("faults")
    )
    return checked.filter(array_size("faults") > 0)


def count_failures_per_load(lines: DataFrame, invalid_lines: DataFrame) -> DataFrame:
    """Count the total lines and the failures of each quality check per load date."""
    load_date = col("loaded_at").cast("date").alias("load_date")
    counts = invalid_lines.groupBy(load_date).agg(
        *(
            count_if(array_contains("faults", check)).alias(check)
            for check in LINE_QUALITY_CHECKS
        )
    )
    return (
        lines.groupBy(load_date)
        .agg(count("*").alias("lines"))
        .join(counts, "load_date", "left")
        .fillna(0)
    )


def count_rows_per_sku(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per SKU in each table, with one count column for each key of `tables`."""
    tagged = [
        table.select("sku", lit(index).alias("table"))
        for index, table in enumerate(tables.values())
    ]
    counts = [
        count_if(col("table") == index).alias(name) for index, name in enumerate(tables)
    ]
    return (
        union_sources(tagged).filter(col("sku").isNotNull()).groupBy("sku").agg(*counts)
    )


def compute_sku_coverage(
    lines: DataFrame, offers: DataFrame, stock: DataFrame, trends: DataFrame
) -> DataFrame:
    """Return each SKU's row count per table and its join fan-out in the training table and the plan."""
    counts = count_rows_per_sku(
        {"lines": lines, "offers": offers, "stock_rows": stock, "trend_rows": trends}
    )
    has_offers = col("offers") > 0
    trend_rows = greatest("trend_rows", lit(1))
    stock_rows = greatest("stock_rows", lit(1))
    return counts.withColumns(
        {
            "training_fanout": when(has_offers, col("offers") * trend_rows).otherwise(
                1
            ),
            "plan_fanout": when(has_offers, stock_rows * trend_rows).otherwise(0),
        }
    )


def find_sku_variants(*tables: DataFrame) -> DataFrame:
    """Find SKUs that differ only in case, padding or leading zeros, along with their most frequent variant."""
    counts = count_rows_per_sku(
        {"row_count": union_sources([table.select("sku") for table in tables])}
    )
    variants = checkpoint(counts.withColumn("folded", fold_sku(col("sku")))).filter(
        col("folded") != ""
    )
    canonical_skus = (
        variants.groupBy("folded")
        .agg(
            F.min(struct(-col("row_count"), "sku"))["sku"].alias("usual_sku"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return lookup_join(variants, canonical_skus, "folded", "inner").select(
        "sku", "folded", "row_count", "usual_sku"
    )
