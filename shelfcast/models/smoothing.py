"""Lightweight demand models that need no ML library: exponential smoothing, Croston's method and seasonal factors.

A smoothed value is a weighted sum of its series, so it can be computed as an aggregate. Only the
one-step-ahead error needs an ordered series. It is computed by folding over an array of a product's
sale days, whose size is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.formulas import clip_non_negative
from shelfcast.operators.demand import (
    daily_sku_window,
    latest_sale_date,
    filter_min_history,
)
from shelfcast.policy import DEFAULT_POLICY, Policy
from shelfcast.session import cached, checkpoint


def forecast_exponential_smoothing(
    daily: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast demand by exponential smoothing over every calendar day from a product's first sale to the shop's last.

    Zero-sales days are not materialized: across a gap, the level decay and the accumulated error
    are computed in closed form as a geometric series.
    """
    alpha = policy.smoothing
    decay = 1 - policy.smoothing

    def build_state(ds: Column, level: Column, error: Column) -> Column:
        return struct(ds.alias("ds"), level.alias("level"), error.alias("error"))

    def decay_through(state: Column, ds: Column) -> tuple[Column, Column]:
        decay_factor = F.pow(decay, datediff(ds, state["ds"]))
        return (
            state["level"] * decay_factor,
            state["error"] + state["level"] * (1 - decay_factor) / alpha,
        )

    def update_state(state: Column, day: Column) -> Column:
        level, error = decay_through(state, date_sub(day["ds"], 1))
        return build_state(
            day["ds"], alpha * day["y"] + decay * level, error + F.abs(day["y"] - level)
        )

    sale_days = col("sale_days")
    first_day = col("sale_days")[0]
    initial_state = build_state(first_day["ds"], first_day["y"], lit(0.0))
    sku_states = (
        daily.groupBy("sku")
        .agg(
            sort_array(
                collect_list(struct("ds", clip_non_negative("y").alias("y")))
            ).alias("sale_days")
        )
        .filter(array_size(sale_days) >= policy.min_sale_days)
        .select(
            "sku",
            first_day["ds"].alias("since"),
            aggregate(
                F.slice(sale_days, 2, array_size(sale_days)),
                initial_state,
                update_state,
            ).alias("known"),
            latest_sale_date(daily).alias("until"),
        )
    )
    level, error = decay_through(col("known"), col("until"))
    elapsed_days = datediff("until", "since").cast("bigint")
    return sku_states.select(
        "sku",
        (elapsed_days + 1).alias("days"),
        level.alias("level"),
        (level * policy.horizon_days).alias("forecast_30d"),
        (error / elapsed_days).alias("mae"),
    )


def forecast_croston(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Forecast intermittent demand with Croston's method, smoothing demand sizes and intervals separately."""

    def smooth_column(name: str, first_row: int) -> Column:
        row_no = col("row_no")
        weight = when(row_no == first_row, 1.0).otherwise(policy.smoothing)
        return F.sum(
            col(name) * weight * F.pow(1 - policy.smoothing, col("days_sold") - row_no)
        )

    return (
        filter_min_history(daily.filter(col("y") > 0), policy)
        .withColumn("gap", datediff("ds", lag("ds").over(daily_sku_window())))
        .groupBy("sku")
        .agg(
            count("*").alias("demand_days"),
            smooth_column("y", first_row=1).alias("demand_size"),
            smooth_column("gap", first_row=2).alias("demand_gap"),
        )
        .withColumn(
            "forecast_30d", policy.horizon_days * col("demand_size") / col("demand_gap")
        )
    )


def fit_seasonal_factors(daily: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Decompose positive daily sales into a product `level` times a date `factor` by alternating fits.

    The rows are partitioned by product once and never reshuffled. Only the factors are exchanged
    between iterations; with one row per calendar date they are always small enough to broadcast.
    """

    def with_levels(sales: DataFrame, factors: DataFrame | None) -> DataFrame:
        weighted = (
            sales.withColumn("factor", lit(1.0))
            if factors is None
            else sales.join(broadcast(factors), "ds")
        )
        levels = weighted.groupBy("sku").agg(
            (F.sum("y") / F.sum("factor")).alias("level")
        )
        return sales.join(levels.hint("shuffle_hash"), "sku")

    positive_sales = daily.filter(col("y") > 0).repartition("sku")
    with cached(positive_sales) as sales:
        factors = None
        for _ in range(num_iterations):
            sales_with_levels = with_levels(sales, factors)
            factors = checkpoint(
                sales_with_levels.groupBy("ds").agg(
                    (F.sum("y") / F.sum("level")).alias("factor")
                )
            )
        fitted = checkpoint(sales_with_levels.join(broadcast(factors), "ds"))
    return fitted.select(
        "sku",
        "ds",
        "y",
        "level",
        "factor",
        (col("y") / col("factor")).alias("adjusted"),
    )
