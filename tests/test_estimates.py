"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import exp, floor, rand

from shelfcast.operators.dashboards import approx_top_sellers
from shelfcast.plans import dashboards
from tests.support import SQL, run_sql


@pytest.fixture(params=["medium_shop", "awkward_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_quantile(values, percentile, count, estimate):
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 0.001 * count + 1
    assert count == len(values) and min_rank <= max_rank
    assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_top_sellers(estimates, exact_counts):
    total = exact_counts.sum()
    assert set(exact_counts.index[exact_counts >= 0.005 * total]) <= {
        row["sku"] for row in estimates
    }
    for sku, line_count, all_lines in estimates:
        assert (
            all_lines == total
            and exact_counts[sku] >= 0.004 * total
            and abs(line_count - exact_counts[sku]) <= 0.001 * total
        )


def test_velocity_quantiles(spark, shop):
    rates = run_sql(shop, SQL["sales_velocity"])["units_per_day"].to_pylist()
    estimates = dashboards.approx_velocity_cutoff(spark, shop).collect()
    assert sorted(row["quantile_pct"] for row in estimates) == (
        [50, 60, 75, 90, 99] if rates else []
    )
    for row in estimates:
        assert_quantile(rates, *row)


def test_daily_demand_quantiles(spark, shop):
    sales_by_month = {}
    for day in run_sql(shop, SQL["daily_sales"]).to_pylist():
        sales_by_month.setdefault(day["ds"].replace(day=1), []).append(day["y"])
    estimates = dashboards.approx_daily_demand_quantiles(spark, shop).collect()
    assert sorted(row[:2] for row in estimates) == [
        (month, pct) for month in sorted(sales_by_month) for pct in (50, 90, 99)
    ]
    for month, *estimate in estimates:
        assert_quantile(sales_by_month[month], *estimate)


def test_monthly_reach(spark, shop):
    exact_sql = f"""
        SELECT coalesce(month, 'all') AS period, count(*), count(DISTINCT order_id),
               count(DISTINCT nullif(customer_name, '')), count(DISTINCT sku)
        FROM (SELECT *, strftime(created_at, '%Y-%m') AS month FROM ({SQL["typed_lines"]}) WHERE created_at IS NOT NULL)
        GROUP BY ROLLUP (month) HAVING count(*) > 0
    """
    expected = run_sql(shop, exact_sql).to_pandas().set_index("period")
    estimates = dashboards.approx_monthly_reach(spark, shop).collect()
    assert sorted(row["period"] for row in estimates) == sorted(expected.index)
    for period, line_count, *approx_counts in estimates:
        exact_line_count, *exact_counts = expected.loc[period]
        assert line_count == exact_line_count and approx_counts == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_top_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(400_000).select(
        floor(exp(rand(1) * 20)).cast("string").alias("sku")
    )
    assert_top_sellers(
        approx_top_sellers(lines_df).collect(), lines_df.toPandas().sku.value_counts()
    )
