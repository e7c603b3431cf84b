"""Test jobs against hand-computed results and plain Python reference implementations."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from shelfcast import Policy
from shelfcast.models import next_week, smoothing
from shelfcast.operators import baskets, replay, transfers
from shelfcast.plans import dashboards, demand, forecasts, inventory
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_same_rows,
    measured,
    to_sorted_rows,
    write_input_tables,
)


def day(offset):
    return dt.date(2024, 1, 1) + dt.timedelta(offset)


def daily(spark, **sales_by_sku):
    rows = [
        (sku, day(offset), float(y))
        for sku, sales in sales_by_sku.items()
        for offset, y in sales.items()
    ]
    return spark.createDataFrame(rows, "sku string, ds date, y double")


def test_reorder_point_uses_shortest_in_stock_lead_time(spark, tmp_path):
    header = "sku,AvailableQuantity,UnitCost,Lead Time (days)\n"
    offers = {"slow": "A,5,1,9", "fast": "A,5,2,4", "sold out": "A,0,1,1"}
    data_dir = write_input_tables(
        tmp_path,
        order_lines=[
            {"created_at": f"2024-01-0{number}T12:00:00Z", "quantity": "10"}
            for number in (1, 2, 3)
        ],
        my_stock=[{"on_hand": "6"}, {"on_hand": "7"}],
        list_files=[
            {"file_path": f"supplier_lists/{name}.csv", "body": header + row}
            for name, row in offers.items()
        ],
    )
    # Demand is 1 unit/day with variance 300 / 30 - 1 = 9, so a 4-day lead time gives 4 + 1.65 * 3 * 2.
    assert_same_rows(
        inventory.reorder_points(spark, data_dir),
        [("A", 1.0, 3.0, 4.0, "fast", 13.0, 13.9, True)],
    )


def test_revenue_class_uses_cumulative_share_of_higher_ranked_products(spark, tmp_path):
    revenues = {"P": "70", "Q": "10", "R": "10", "S": "5", "T": "5", "free": "0"}
    data_dir = write_input_tables(
        tmp_path,
        order_lines=[{"sku": sku, "price": price} for sku, price in revenues.items()],
    )
    classes_df = dashboards.revenue_classes(spark, data_dir).select(
        "sku", "cumulative_share", "revenue_class"
    )
    assert_same_rows(classes_df, zip("PQRST", [0.7, 0.8, 0.9, 0.95, 1.0], "AABBC"))


def test_seasonal_fit_recovers_multiplicative_factors_and_levels(spark):
    fitted_df = smoothing.fit_seasonal_factors(
        daily(spark, A={0: 2, 1: 6}, B={0: 10, 1: 30})
    )
    expected = [
        ("A", 4.0, 0.5, 4.0),
        ("A", 4.0, 1.5, 4.0),
        ("B", 20.0, 0.5, 20.0),
        ("B", 20.0, 1.5, 20.0),
    ]
    assert_same_rows(fitted_df.select("sku", "level", "factor", "adjusted"), expected)


def test_smoothing_decays_on_days_without_sales(spark):
    # Sales of 8, 0, 4, 2 give the levels 8, 4, 4, 3 and the errors 8, 0, 2.
    forecast_df = smoothing.forecast_exponential_smoothing(
        daily(spark, A={0: 8, 2: 4, 3: 2}), Policy(smoothing=0.5)
    )
    assert_same_rows(forecast_df, [("A", 4, 3.0, 90.0, 10 / 3)])


def test_croston_smooths_demand_sizes_and_intervals_separately(spark):
    # Sizes 8, 4, 2 smooth to 8, 6, 4, and intervals 2, 6 to 2, 4. The return on day 3 does not count as demand.
    forecast_df = smoothing.forecast_croston(
        daily(spark, A={0: 8, 2: 4, 3: -1, 8: 2}), Policy(smoothing=0.5)
    )
    assert_same_rows(forecast_df, [("A", 3, 4.0, 4.0, 30.0)])


def test_transfers_allocate_surplus_to_deficits_in_order(spark):
    stock_levels = [
        ("empty", "0"),
        ("low", "10.1"),
        ("level", "15"),
        ("full", "20"),
        ("full", "5"),
        ("ample", "22.5"),
    ]
    stock_df = spark.createDataFrame(
        [("A", *row) for row in stock_levels], ["sku", "stock_source", "on_hand"]
    )
    transfers_df = transfers.plan_stock_transfers(
        stock_df, daily(spark, A={0: 1})
    ).select("from_source", "to_source", "units")
    assert to_sorted_rows(transfers_df) == [
        ("ample", "empty", 5),
        ("ample", "low", 2.5),
        ("full", "empty", 10),
    ]


def test_large_basket_is_counted_without_pair_explosion(spark):
    small_baskets_df = spark.createDataFrame(
        [(order, sku) for order in (1, 2) for sku in "12"] + [(3, "1")],
        ["order_id", "sku"],
    )
    with measured(spark) as metrics:
        pairs = to_sorted_rows(
            baskets.bought_together(
                small_baskets_df.union(spark.range(3_000).selectExpr("0", "string(id)"))
            )
        )
    assert pairs == [("1", "2", 3, 4, 3, 0.75, 0.75, 1.0, 1.0)]
    assert metrics["shuffled"] < 20_000


def test_policy_replay_matches_reference_simulation(spark, awkward_shop):
    calendar_df = demand.calendar_daily_sales(spark, awkward_shop)
    histories = defaultdict(list)
    for row in calendar_df.orderBy("ds").collect():
        histories[row.sku].append(row)
    lead_times = dict(zip(histories, [0.0, 2.5, 40.0] * 3))

    def simulate(sku, days):
        stock = max(30 * days[0].y, 0.0)
        sales = []
        on_order = {}
        daily_stats = []
        for day_index, row in enumerate(days):
            sales += [row.y] * row.sale_day
            stock += on_order.pop(day_index, 0)
            fulfilled = min(max(row.y, 0.0), stock)
            stock -= fulfilled
            position = stock + sum(on_order.values())
            order_qty = 0.0
            if position / (sum(sales) / len(sales) or 0.01) < 15:
                order_qty = float(
                    max(
                        round(
                            max(30 * sales[-1], 0) + row.units_per_day * 7 - position
                        ),
                        0,
                    )
                )
                on_order[day_index + max(math.ceil(lead_times.get(sku, 7)), 1)] = (
                    order_qty
                )
            daily_stats.append(
                (
                    row.y > fulfilled,
                    order_qty > 0,
                    fulfilled,
                    max(row.y, 0) - fulfilled,
                    order_qty,
                    stock / len(days),
                )
            )
        return sku, len(days), *map(sum, zip(*daily_stats))

    expected = [
        simulate(sku, days)
        for sku, days in histories.items()
        if sum(row.sale_day for row in days) >= 3
    ]
    lead_times_df = spark.createDataFrame(
        list(lead_times.items()), ["sku", "lead_days"]
    )
    assert_same_rows(replay.replay_policy(calendar_df, lead_times_df), expected)


def test_weekly_forecast_beats_baseline_and_meets_upper_bound_coverage(
    spark, medium_shop
):
    forecast_df = forecasts.next_week_forecast(spark, medium_shop)
    assert_matches_sql(
        forecast_df.drop("predicted_7d", "upper_7d"),
        medium_shop,
        SQL["weekly_examples"],
    )
    metrics = next_week.evaluate_forecast(forecast_df).first()
    forecast_pdf = forecast_df.toPandas()
    assert metrics.mae < metrics.baseline_mae and metrics.upper_held >= 0.85
    assert forecast_pdf.predicted_7d.between(0, forecast_pdf.upper_7d).all()
    assert forecast_pdf.dropna().upper_7d.sum() <= 2 * forecast_pdf.actual_7d.sum()


def test_weekly_forecast_does_not_leak_future_sales(spark):
    rng = random.Random(1)
    sales_df = daily(
        spark, **{sku: {n: rng.randint(0, 9) for n in range(100)} for sku in "ABC"}
    )
    modified_df = sales_df.withColumn(
        "y", when(col("ds") > day(71), 500.0).otherwise(col("y"))
    ).repartition(5)
    before_df, after_df = (
        next_week.forecast_next_week(df).where(col("origin") == day(71))
        for df in (sales_df, modified_df)
    )
    assert_same_rows(before_df.drop("actual_7d"), after_df.drop("actual_7d"))
    assert before_df.count() == 3
    assert next_week.forecast_next_week(daily(spark, new={0: 4})).first()[2:] == (
        4,
        None,
        4,
        10,
    )
