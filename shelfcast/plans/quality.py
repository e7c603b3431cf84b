"""Jobs that run data quality checks on incoming and stored data."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import orders, quality
from shelfcast.plans.orders import FAILED_PAGES_TABLE
from shelfcast.plans.shop import ShopTables
from shelfcast.session import cached
from shelfcast.sources import list_files, order_pages
from shelfcast.sources.stores import Folder, Location, open_folder


def validate_order_pages(
    spark: SparkSession, data: Folder, out: Folder | None = None
) -> DataFrame:
    """Report the status of each landed page and whether its fetch must be retried.

    Overwrites `quarantined_pages` with the status and body of failed and corrupt pages.
    """
    with cached(order_pages.landed_pages(open_folder(spark, data))) as parsed_pages:
        open_folder(spark, out).replace(
            FAILED_PAGES_TABLE, order_pages.failed_pages(parsed_pages)
        )
        return quality.check_pages(parsed_pages)


def validate_list_files(spark: SparkSession, data: Folder) -> DataFrame:
    """Check whether each incoming file is a usable list and count its invalid rows."""
    return quality.check_dropped_files(
        list_files.dropped_files(open_folder(spark, data))
    )


def validate_order_lines(
    spark: SparkSession, data: Location, out: Folder | None = None
) -> DataFrame:
    """Count, per load date, the order lines that reports would drop, treat as zero or double-count.

    Overwrites `quarantined_lines` with those lines and their failed checks.
    """
    lines = ShopTables(spark, data).lines
    invalid_lines = open_folder(spark, out).replace(
        "quarantined_lines", quality.find_invalid_lines(lines)
    )
    return quality.count_failures_per_load(lines, invalid_lines)


def reconcile_order_totals(spark: SparkSession, data: Location) -> DataFrame:
    """Reconcile each loaded order's stated total against the sum of its line values."""
    return orders.reconcile_totals(ShopTables(spark, data).lines)


def sku_coverage(spark: SparkSession, data: Location) -> DataFrame:
    """Report which tables contain each SKU, along with its join fan-out."""
    shop = ShopTables(spark, data)
    return quality.compute_sku_coverage(
        shop.lines, shop.offers, shop.stock, shop.trends
    )


def sku_spelling_variants(spark: SparkSession, data: Location) -> DataFrame:
    """Find SKUs that fail to join only because of case, padding or missing leading zeros."""
    shop = ShopTables(spark, data)
    return quality.find_sku_variants(shop.lines, shop.offers, shop.stock, shop.trends)
