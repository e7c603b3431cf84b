"""Batch jobs for comparing suppliers and merging their offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.functions.formulas import coalesce_false
from shelfcast.operators import offers
from shelfcast.operators.cleaning import to_double, column_or_null
from shelfcast.operators.joins import lookup_join
from shelfcast.plans.shop import ShopTables
from shelfcast.session import checkpoint
from shelfcast.sources import list_files
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.list_files import OFFERS
from shelfcast.sources.stores import Folder, Location, open_folder
from shelfcast.sources.warehouse import Warehouse


def cheapest_offer(spark: SparkSession, data: Location) -> DataFrame:
    """Return the lowest-cost offer for each product, even if that supplier is out of stock."""
    return offers.get_cheapest_offers(ShopTables(spark, data).offers).drop("offers")


def supplier_scorecard(spark: SparkSession, data: Location) -> DataFrame:
    """Compare suppliers by product range, availability and price relative to each product's cheapest offer."""
    return offers.build_supplier_scorecard(ShopTables(spark, data).offers)


def _read_supplier_records(spark: SparkSession, data: Folder) -> DataFrame:
    return list_files.list_records(
        list_files.dropped_files(open_folder(spark, data)), [OFFERS]
    )


def _distinct_suppliers(records_df: DataFrame) -> DataFrame:
    return records_df.select(col("origin").alias("supplier_name")).distinct()


def offer_changes(spark: SparkSession, data: Folder) -> DataFrame:
    """Diff valid new supplier lists against stored offers to find added, withdrawn, repriced or restocked offers."""
    valid_df = _read_supplier_records(spark, data).filter(
        list_files.has_required_headers()
    )
    stored_df = lookup_join(
        offers.get_product_offers(ShopTables(spark, data).offers),
        _distinct_suppliers(valid_df),
        "supplier_name",
        "inner",
    )
    return offers.diff_offers(stored_df, list_files.list_rows(valid_df, OFFERS))


def current_offers(warehouse: Warehouse) -> KeyedTable:
    """Return the offers table maintained by `merge_supplier_lists`."""
    schema = (
        "supplier_name string, sku string, product_name string, availablequantity double, unitcost double, "
        "refreshed boolean, notes string, other_cells string"
    )
    return KeyedTable(warehouse, "current_offers", schema, "supplier_name")


def merge_supplier_lists(
    spark: SparkSession, data: Folder, out: Folder | None = None
) -> DataFrame:
    """Replace the offers of suppliers that sent a valid new list, leaving other suppliers unchanged.

    `current_offers` is initialized from the stored offers. An empty list deletes all of a supplier's
    offers, so a list missing a required header is skipped and recorded in `rejected_supplier_lists`.
    """
    target = open_folder(spark, out)
    table = current_offers(target)
    if table.last_batch() is None:
        stored_df = ShopTables(spark, data).offers
        numeric_cols = [
            to_double(stored_df, name).alias(name) for name in OFFERS.numbers.values()
        ]
        string_cols = [
            column_or_null(stored_df, name, "string")
            for name in (*OFFERS.optional_texts, "other_cells")
        ]
        table.apply(
            0,
            stored_df.select(
                "supplier_name",
                "sku",
                *numeric_cols,
                *string_cols,
                lit(False).alias("refreshed")
            ),
        )

    records_df = checkpoint(_read_supplier_records(spark, data))
    is_valid = coalesce_false(list_files.has_required_headers())
    target.replace(
        "rejected_supplier_lists",
        records_df.filter(~is_valid).select("file_path", "header").distinct(),
    )
    valid_df = records_df.filter(is_valid)
    updates_df = list_files.list_rows(valid_df, OFFERS).withColumn(
        "refreshed", lit(True)
    )
    table.apply(
        table.last_batch() + 1, updates_df, cleared=_distinct_suppliers(valid_df)
    )
    return table.read().drop("notes", "other_cells")
