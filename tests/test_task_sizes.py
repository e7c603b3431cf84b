"""Test that jobs with row fan-out scale by adding tasks while keeping rows per task bounded."""

import pytest

from shelfcast import session
from shelfcast.jobs import JOBS
from tests.support import (
    SQL,
    assert_matches_sql,
    measured,
    to_sorted_rows,
    write_input_tables,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 1_000)


@pytest.fixture(scope="module")
def slow_sellers(tmp_path_factory):
    """Write order lines for 200 SKUs, each with sales on three days in a 100-day range."""
    days = ("2023-01-01", "2023-02-01", "2023-04-10")
    lines = [
        {"sku": f"P{n}", "created_at": f"{day}T12:00:00Z"}
        for n in range(200)
        for day in days
    ]
    return write_input_tables(tmp_path_factory.mktemp("slow"), order_lines=lines)


def max_partition_size(df):
    return df.rdd.glom().map(len).max()


def test_restock_replay_limits_days_per_partition(spark, slow_sellers):
    replay_df = JOBS["replay_restock_policy"](spark, slow_sellers)
    assert to_sorted_rows(replay_df.select("days")) == [(100,)] * 200
    assert max_partition_size(replay_df) * 100 <= 2_000


def test_calendar_limits_days_per_partition(spark, slow_sellers):
    calendar_df = JOBS["calendar_daily_sales"](spark, slow_sellers)
    assert_matches_sql(calendar_df, slow_sellers, SQL["calendar_daily_sales"])
    assert max_partition_size(calendar_df) <= 2_000


def test_calendar_aggregates_daily_sales_once_with_bounded_task_size(spark, tmp_path):
    days = [f"2023-01-{day:02}T12:00:00Z" for day in range(1, 26)]
    lines = [{"sku": f"P{n}", "created_at": day} for n in range(400) for day in days]
    input_dir = write_input_tables(tmp_path, order_lines=lines)
    with measured(spark) as metrics:
        assert_matches_sql(
            JOBS["calendar_daily_sales"](spark, input_dir),
            input_dir,
            SQL["calendar_daily_sales"],
        )
    assert metrics["per_task"] <= 1_000
    assert round(metrics["shuffled"] / len(lines)) == 2


def test_bought_together_limits_pairs_per_partition(spark, tmp_path):
    lines = [
        {"order_id": order_id, "sku": f"P{n}", "quantity": "1"}
        for order_id in range(3)
        for n in range(150)
    ]
    input_dir = write_input_tables(tmp_path, order_lines=lines)
    pairs_df = JOBS["bought_together"](spark, input_dir)
    assert_matches_sql(pairs_df, input_dir, SQL["bought_together"])
    assert max_partition_size(pairs_df) <= 2_000 < pairs_df.count()
    assert session.get_shuffle_partitions(spark) == 4
