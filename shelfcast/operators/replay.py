"""Backtest the restock and purchase rules against the sales history.

Each product's days are collected into one sorted array, bounded by the calendar length, and reduced in date order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    last,
    least,
    lit,
    rint,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from shelfcast.functions.formulas import days_coverage, clip_non_negative
from shelfcast.operators.demand import daily_sku_window
from shelfcast.policy import DEFAULT_POLICY, Policy

COUNT_METRICS = ("stockout_days", "purchases")
UNIT_METRICS = ("served_units", "lost_units", "bought_units", "stock_days")


def replay_policy(
    calendar: DataFrame, lead_times: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Simulate served and lost sales, purchases and mean stock for each product with enough sales history.

    `calendar` is the output of `calendar_daily_sales`, and `lead_times` has `lead_days` per `sku`. Opening
    stock equals the first day's forecast. Each day, due purchase orders are received and demand is served.
    If the inventory position (on hand plus on order) then covers too few days, the planned quantity is
    ordered. It arrives the next morning at the earliest.
    """
    units_sold = when(col("sale_day"), col("y"))
    forecast = clip_non_negative(
        last(units_sold, ignorenulls=True).over(daily_sku_window())
        * policy.horizon_days
    )
    daily_inputs = calendar.withColumns(
        {"rate": avg(units_sold).over(daily_sku_window()), "forecast": forecast}
    )
    day_struct = struct(
        unix_date("ds").alias("no"), "y", "rate", "forecast", "units_per_day"
    )
    history = sort_array(collect_list(day_struct))
    products = daily_inputs.groupBy("sku").agg(
        history.alias("history"), count(units_sold).alias("days_sold")
    )
    products = products.filter(col("days_sold") >= policy.min_sale_days).join(
        lead_times, "sku", "left"
    )
    lead_days = coalesce("lead_days", lit(float(policy.default_lead_days)))

    def simulate_day(state: Column, day: Column) -> Column:
        on_order = F.filter(state["on_order"], lambda order: order["due"] > day["no"])
        available = state["stock"] + _sum_order_units(
            F.filter(state["on_order"], lambda order: order["due"] <= day["no"])
        )
        demand = clip_non_negative(day["y"])
        served = least(demand, available)
        inventory_position = available - served + _sum_order_units(on_order)
        needs_reorder = (
            days_coverage(inventory_position, day["rate"], policy.idle_sales_rate)
            < policy.coverage_days
        )
        reorder_qty = rint(
            day["forecast"]
            + day["units_per_day"] * policy.safety_days
            - inventory_position
        )
        outcome = array(
            available - served,
            served,
            demand - served,
            clip_non_negative(when(needs_reorder, reorder_qty)),
        )

        def build_next_state(values: Column) -> Column:
            stock, served, lost, bought = (values[i] for i in range(4))
            purchase = struct(
                (day["no"] + lead_days).alias("due"), bought.alias("units")
            )
            increments = (
                (lost > 0).cast("long"),
                (bought > 0).cast("long"),
                served,
                lost,
                bought,
                stock,
            )
            totals = (
                state[name] + increment
                for name, increment in zip(COUNT_METRICS + UNIT_METRICS, increments)
            )
            return _build_state(
                stock,
                when(bought > 0, array_append(on_order, purchase)).otherwise(on_order),
                *totals
            )

        return transform(array(outcome), build_next_state)[0]

    empty_orders = array().cast("array<struct<due: double, units: double>>")
    initial_totals = [lit(0).cast("long")] * len(COUNT_METRICS) + [lit(0.0)] * len(
        UNIT_METRICS
    )
    final_state = aggregate(
        "history",
        _build_state(col("history")[0]["forecast"], empty_orders, *initial_totals),
        simulate_day,
    )
    replayed = products.select(
        "sku", size("history").cast("long").alias("days"), inline(array(final_state))
    )
    mean_stock = (col("stock_days") / col("days")).alias("mean_stock")
    return replayed.select(
        "sku", "days", *COUNT_METRICS, *UNIT_METRICS[:-1], mean_stock
    )


def _build_state(stock: Column, on_order: Column, *totals: Column) -> Column:
    metric_cols = (
        total.alias(name) for total, name in zip(totals, COUNT_METRICS + UNIT_METRICS)
    )
    return struct(stock.alias("stock"), on_order.alias("on_order"), *metric_cols)


def _sum_order_units(orders: Column) -> Column:
    return aggregate(orders, lit(0.0), lambda acc, order: acc + order["units"])
