"""Stock coverage, restocking, stockout and overstock calculations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    floor,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.formulas import days_coverage, clip_non_negative, coalesce_zero
from shelfcast.operators.cleaning import to_double, to_quantity
from shelfcast.operators.demand import daily_sales
from shelfcast.operators.joins import lookup_join, many_to_many_join
from shelfcast.operators.offers import (
    OFFER_FIELDS,
    get_cheapest_offers,
    get_deliverable_offers,
)
from shelfcast.policy import DEFAULT_POLICY, Policy


def get_stock_levels(stock: DataFrame) -> DataFrame:
    """Return the `on_hand` quantity of each stock row with a non-null SKU."""
    return stock.filter(col("sku").isNotNull()).select(
        "sku", to_quantity(stock, "on_hand").alias("on_hand")
    )


def aggregate_stock_by_sku(stock: DataFrame) -> DataFrame:
    """Sum `on_hand` per SKU across all locations."""
    return get_stock_levels(stock).groupBy("sku").agg(F.sum("on_hand").alias("on_hand"))


def _with_coverage(df: DataFrame, quantity_col: str, policy: Policy) -> DataFrame:
    sales_rate = coalesce_zero("avg_daily_sales")
    coverage = days_coverage(col(quantity_col), sales_rate, policy.idle_sales_rate)
    return df.withColumns(
        {
            "avg_daily_sales": sales_rate,
            "days_coverage": coverage,
            "restock_needed": coverage < policy.coverage_days,
        }
    )


def compute_stock_coverage(
    stock: DataFrame, summary: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the SKU's sales rate, days of coverage and a restock flag to each stock row.

    Rows with the same SKU are not aggregated.
    """
    typed_stock = stock.withColumn("my_stock_qty", to_quantity(stock, "on_hand"))
    with_sales = lookup_join(
        typed_stock, summary.select("sku", "avg_daily_sales", "days_sold"), "sku"
    )
    return _with_coverage(with_sales, "my_stock_qty", policy)


def filter_restock_needed(coverage: DataFrame) -> DataFrame:
    """Keep the rows flagged as `restock_needed`."""
    return coverage.filter("restock_needed")


def join_offers(
    restock_rows: DataFrame, offers: DataFrame, stock: DataFrame | None = None
) -> DataFrame:
    """Left join the rows to restock with their offers on SKU, keeping the columns of both.

    Optionally pass the source table of `restock_rows` as `stock`, since its join keys are cheaper to count.
    """
    typed_offers = offers.withColumns(
        {
            "unitcost": to_double(offers, "unitcost"),
            "supplier_stock_qty": to_quantity(offers, "availablequantity"),
        }
    )
    return many_to_many_join(restock_rows, typed_offers, "sku", "left", left_keys=stock)


def restock_report(
    stock: DataFrame,
    summary: DataFrame,
    offers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the stock rows that need restocking, joined to their offers regardless of availability."""
    if "available_stock" in stock.columns:
        stock = stock.withColumn("available_stock", to_double(stock, "available_stock"))
    return join_offers(
        filter_restock_needed(compute_stock_coverage(stock, summary, policy)),
        offers,
        stock,
    )


def get_best_restock_offers(
    stock: DataFrame,
    summary: DataFrame,
    offers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per SKU whose total stock is low, with its cheapest deliverable offer."""
    coverage = _with_coverage(
        aggregate_stock_by_sku(stock).join(summary, "sku", "left"), "on_hand", policy
    )
    restock_offers = filter_restock_needed(coverage).join(
        get_cheapest_offers(get_deliverable_offers(offers)), "sku", "left"
    )
    return restock_offers.select(
        "sku", "on_hand", "avg_daily_sales", "days_coverage", *OFFER_FIELDS
    )


def build_overstock_report(
    stock: DataFrame,
    velocity: DataFrame,
    offers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return SKUs whose stock exceeds demand over the horizon plus safety days, valuing the excess at the lowest cost."""
    recent_units = clip_non_negative("recent_units")
    excess_units = (
        col("on_hand")
        - recent_units
        * (policy.horizon_days + policy.safety_days)
        / policy.velocity_days
    )
    return (
        aggregate_stock_by_sku(stock)
        .join(velocity, "sku", "left")
        .filter(excess_units > 0)
        .join(get_cheapest_offers(offers), "sku", "left")
        .select(
            "sku",
            "on_hand",
            recent_units.alias("recent_units"),
            excess_units.alias("excess_units"),
            (recent_units == 0).alias("dead_stock"),
            (excess_units * col("unitcost")).alias("excess_value"),
        )
    )


def project_stockout_dates(
    stock: DataFrame,
    velocity: DataFrame,
    today: Column,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Project stockout dates from `today` at recent sales velocity, for SKUs that run out within the horizon."""
    on_hand = clip_non_negative("on_hand")
    recent_units = col("recent_units")
    days_of_supply = try_divide(on_hand * policy.velocity_days, recent_units)
    days_left = floor(days_of_supply).cast("int")
    return (
        aggregate_stock_by_sku(stock)
        .join(velocity, "sku")
        .filter((recent_units > 0) & (days_of_supply < policy.horizon_days))
        .select(
            "sku",
            "on_hand",
            "recent_units",
            days_left.alias("days_left"),
            date_add(today, days_left).alias("stockout_date"),
            (
                recent_units * (policy.horizon_days / policy.velocity_days) - on_hand
            ).alias("short_units"),
        )
    )


def get_shortest_lead_times(offers: DataFrame) -> DataFrame:
    """Return the minimum `lead_days` per SKU among in-stock offers, with the corresponding supplier."""
    available_offers = offers.filter(
        (col("availablequantity") > 0) & (col("lead_days") >= 0)
    )
    fastest_offers = available_offers.groupBy("sku").agg(
        F.min(struct("lead_days", "supplier_name")).alias("fastest")
    )
    return fastest_offers.select("sku", "fastest.*")


def compute_reorder_points(
    stock: DataFrame,
    recent_sales: DataFrame,
    offers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the reorder point for each SKU with recent demand.

    The reorder point is the expected demand over the shortest `lead_days` among in-stock offers, plus
    safety stock for daily variability. Both are estimated from `recent_sales`, including zero-sales days.
    """
    lead_days = col("lead_days")
    daily_mean = F.sum("y") / policy.velocity_days
    daily_stddev = sqrt(
        clip_non_negative(F.sum(col("y") ** 2) / policy.velocity_days - daily_mean**2)
    )
    demand_stats = (
        daily_sales(recent_sales)
        .groupBy("sku")
        .agg(daily_mean.alias("units_per_day"), daily_stddev.alias("daily_spread"))
    )
    reorder_point = col("units_per_day") * lead_days + policy.service_factor * col(
        "daily_spread"
    ) * sqrt(lead_days)
    return (
        demand_stats.filter(col("units_per_day") > 0)
        .join(get_shortest_lead_times(offers), "sku")
        .join(aggregate_stock_by_sku(stock), "sku", "left")
        .withColumns(
            {
                "on_hand": coalesce_zero("on_hand"),
                "reorder_point": reorder_point,
                "order_now": coalesce_zero("on_hand") <= reorder_point,
            }
        )
    )


def find_candidate_stockout_days(
    daily_totals: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the days on which each SKU's first stockout could have occurred, with opening stock as `left`.

    `daily_totals` holds net `units` and `outflow` before returns per SKU and day. `products` holds the
    initial stock as `stocked`. All quantities are decimals.
    """
    sku_window = Window.partitionBy("sku")
    prior_days_window = sku_window.orderBy("ds").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opening_stock, ds = col("left"), col("ds")
    first_depleted_date = F.min(when(opening_stock <= col("units"), ds)).over(
        sku_window
    )
    # Reduce precision by one digit so the subtraction keeps its full scale.
    initial_stock, cumulative_sold = (
        units.cast("decimal(37,12)")
        for units in (col("stocked"), F.sum("units").over(prior_days_window))
    )
    return (
        daily_totals.join(products.select("sku", "stocked"), "sku")
        .withColumn("left", initial_stock - coalesce_zero(cumulative_sold))
        .withColumn("last_suspect", coalesce(first_depleted_date, ds))
        .filter((opening_stock <= col("outflow")) & (ds <= col("last_suspect")))
        .select("sku", ds, opening_stock)
    )


def find_stockout_times(sales: DataFrame, candidate_days: DataFrame) -> DataFrame:
    """Return the first order timestamp at which each SKU ran out of stock, as `sold_out_at`.

    `sales` holds `units` per SKU and timestamp. The running total is computed only for
    `candidate_days`, the output of `find_candidate_stockout_days`.
    """
    return (
        sales.join(candidate_days, ["sku", "ds"])
        .withColumn(
            "sold",
            F.sum("units").over(Window.partitionBy("sku", "ds").orderBy("created_at")),
        )
        .filter(col("sold") >= col("left"))
        .groupBy("sku")
        .agg(F.min("created_at").alias("sold_out_at"))
    )
