"""Jobs that produce restock, sourcing and overstock reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import actions, demand, replay, sourcing, stock, transfers
from shelfcast.operators.cleaning import to_double, column_or_null
from shelfcast.plans.shop import ShopTables
from shelfcast.policy import DEFAULT_POLICY, Policy
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources import csv_files, list_files
from shelfcast.sources.stores import Folder, Location, open_folder, open_store

RESTOCK_TABLE = "restock_recommendations"
SOURCING_TABLE = "sourcing_recommendations"
ACTIONS_TABLE = "final_inventory_actions"

LEAD_TIME_HEADER = "lead time (days)"
COVERAGE_COLUMNS = (
    "my_stock_qty",
    "avg_daily_sales",
    "days_sold",
    "days_coverage",
    "restock_needed",
)


def stock_coverage(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute days of coverage and a restock flag for each stock row."""
    shop = ShopTables(spark, data)
    return stock.compute_stock_coverage(shop.stock, shop.summary, policy).select(
        "sku", "stock_source", *COVERAGE_COLUMNS
    )


def restock_report(
    spark: SparkSession,
    data: Location,
    out: Location | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report stock with under 15 days of coverage, joined to all of its supplier offers.

    Overwrites `restock_recommendations` with all stock and offer columns, and returns the main columns.
    """
    shop = ShopTables(spark, data)
    report = stock.restock_report(shop.stock, shop.summary, shop.offers, policy)
    saved_report = open_store(spark, out).replace(RESTOCK_TABLE, report)
    return saved_report.select(
        "sku",
        "stock_source",
        column_or_null(saved_report, "available_stock", "double"),
        *COVERAGE_COLUMNS,
        "supplier_name",
        column_or_null(saved_report, "product_name", "string"),
        "unitcost",
        "supplier_stock_qty",
    )


def sourcing_report(
    spark: SparkSession,
    data: Location,
    out: Location | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report high-margin offers for trending products, highest margin first.

    Overwrites `sourcing_recommendations` with all trend and offer columns, and returns the main columns.
    """
    shop = ShopTables(spark, data)
    # Row order is not preserved on read, so sort both the written table and the returned result.
    report = sourcing.rank_sourcing(
        sourcing.build_sourcing_report(shop.trends, shop.offers, policy)
    )
    saved_report = open_store(spark, out).replace(SOURCING_TABLE, report)
    return sourcing.rank_sourcing(saved_report).select(
        "sku",
        "trendscore",
        "avg_market_price",
        "trend_source",
        "supplier_name",
        column_or_null(saved_report, "product_name", "string"),
        "availablequantity",
        "unitcost",
        "potential_margin",
    )


def inventory_actions(
    spark: SparkSession,
    data: Location,
    out: Location | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Combine the restock and sourcing recommendations into one table, labelled by action.

    Writes both reports, then reads them back to overwrite `final_inventory_actions`.
    """
    output_store = open_store(spark, out)
    run_concurrently(
        spark,
        lambda: restock_report(spark, data, output_store, policy),
        lambda: sourcing_report(spark, data, output_store, policy),
    )
    combined = actions.inventory_actions(
        output_store.read(RESTOCK_TABLE), output_store.read(SOURCING_TABLE)
    )
    return output_store.replace(ACTIONS_TABLE, combined)


def export_restock_csv(
    spark: SparkSession,
    data: Location,
    out: Folder | None = None,
    policy: Policy = DEFAULT_POLICY,
    single_file: bool = False,
) -> DataFrame:
    """Export the restock recommendations as CSV for spreadsheet users, preserving codes and free text.

    Overwrites the `restock_recommendations_csv` folder and returns the data read back from it.
    """
    shop = ShopTables(spark, data)
    report = stock.restock_report(shop.stock, shop.summary, shop.offers, policy)
    export_df = report.select(
        "sku",
        "stock_source",
        "my_stock_qty",
        "days_coverage",
        "supplier_name",
        column_or_null(report, "product_name", "string"),
        "unitcost",
        column_or_null(report, "notes", "string"),
    )
    export_path = csv_files.export_csv(
        export_df, open_folder(spark, out), RESTOCK_TABLE, single_file
    )
    return csv_files.read_csv(spark, export_path, export_df.schema)


def restock_best_offer(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one restock row per SKU, with stock summed across locations and the cheapest deliverable offer."""
    shop = ShopTables(spark, data)
    return stock.get_best_restock_offers(shop.stock, shop.summary, shop.offers, policy)


def new_product_sourcing(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank the trending, high-margin products that the shop does not stock yet."""
    shop = ShopTables(spark, data)
    return sourcing.rank_new_products(shop.trends, shop.offers, shop.stock, policy)


def overstock_report(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report overstock and dead stock, with the value of the excess inventory."""
    shop = ShopTables(spark, data)
    return stock.build_overstock_report(
        shop.stock, demand.sales_velocity(shop.lines, policy), shop.offers, policy
    )


def stockout_dates(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Project stockout dates for SKUs with recent sales that will run out within 30 days."""
    shop = ShopTables(spark, data)
    as_of_date = demand.latest_order_time(shop.lines).cast("date")
    return stock.project_stockout_dates(
        shop.stock, demand.sales_velocity(shop.lines, policy), as_of_date, policy
    )


def stock_transfers(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Plan transfers of surplus stock to locations with under 15 days of coverage, ahead of any purchasing."""
    shop = ShopTables(spark, data)
    return transfers.plan_stock_transfers(shop.stock, shop.daily, policy)


def _read_offers_with_lead_times(spark: SparkSession, data: Folder) -> DataFrame:
    records = list_files.list_records(
        list_files.dropped_files(open_folder(spark, data)), [list_files.OFFERS]
    )
    offers = list_files.list_rows(records, list_files.OFFERS, [LEAD_TIME_HEADER])
    return offers.withColumn("lead_days", to_double(offers, LEAD_TIME_HEADER))


def replay_restock_policy(
    spark: SparkSession, data: Folder, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Simulate the restock and purchase rules on historical sales to measure lost sales and stock held.

    Purchases use the shortest lead time in the incoming supplier lists, defaulting to 7 days.
    """
    calendar_sales = ShopTables(spark, data).calendar(policy)
    return replay.replay_policy(
        calendar_sales,
        stock.get_shortest_lead_times(_read_offers_with_lead_times(spark, data)),
        policy,
    )


def reorder_points(
    spark: SparkSession, data: Folder, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute reorder points for SKUs with recent sales, using supplier lead times instead of a fixed 15 days.

    Lead times come from the incoming supplier lists. SKUs without a lead time are excluded.
    """
    shop = ShopTables(spark, data)
    offers = _read_offers_with_lead_times(spark, data)
    return stock.compute_reorder_points(
        shop.stock, demand.get_recent_sales(shop.lines, policy), offers, policy
    )


def action_changes(
    spark: SparkSession, data: Folder, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the recommendations that loading the incoming list files would add or remove."""
    shop = ShopTables(spark, data)
    records = list_files.list_records(
        list_files.dropped_files(open_folder(spark, data))
    )
    summary, incoming_rows = run_concurrently(
        spark,
        lambda: checkpoint(shop.summary),
        lambda: checkpoint(list_files.required_columns(records)),
    )
    new_tables = [
        incoming_rows.filter(col("source") == kind.source) for kind in list_files.KINDS
    ]
    old_counts, new_counts = run_concurrently(
        spark,
        lambda: actions.action_counts(
            summary, shop.offers, shop.stock, shop.trends, policy
        ),
        lambda: actions.action_counts(summary, *new_tables, policy),
    )
    return actions.action_changes(old_counts, new_counts)
