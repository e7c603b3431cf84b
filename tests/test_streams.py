"""Test that streaming results match batch results regardless of batching, input order or restarts."""

import datetime as dt
import itertools
import os
import random
import time
from decimal import Decimal
from pathlib import Path

import pytest

from shelfcast.jobs import JOBS
from shelfcast.session import settings
from shelfcast.sources.files import Ledger
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import sales, stock
from shelfcast.streaming.runner import STATE_STORE_SETTINGS, TriggerConfig
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_same_rows,
    append_rows,
    measured,
    to_sorted_rows,
    stop_at,
    write_input_tables,
)

STREAM_SOURCES = {
    "stream_ingest_orders": "order_pages",
    "stream_latest_orders": "order_pages",
    "stream_cheapest_offer": "list_files",
    "stream_daily_sales": "order_lines",
    "stream_sales_velocity": "order_lines",
    "stream_hourly_dashboard": "order_lines",
    "stream_restock_alerts": "order_lines",
    "stream_stock_depletion": "order_lines",
}


def crash_in_batch(job_name, batch_id, after):
    """Simulate a crash just before or just after the first write of a micro-batch is committed."""
    if job_name == "stream_ingest_orders":
        return stop_at(
            Warehouse,
            "append_once",
            lambda table, df, load_id: load_id == f"stream-{batch_id}",
            after,
        )
    return stop_at(
        Ledger, "record", lambda marker: marker == f"changes_{batch_id}", after
    )


def make_sale(day, quantity, hour=12):
    return {
        "created_at": f"2024-01-{day:02}T{hour:02}:00:00Z",
        "quantity": str(quantity),
    }


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_matches_batch_result_after_restarts(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=9)
    rows = tables.pop(STREAM_SOURCES[name])
    random.Random(name).shuffle(rows)
    input_dir = write_input_tables(
        tmp_path / "in", **tables, **{STREAM_SOURCES[name]: rows[0::3]}
    )
    append_rows(input_dir, STREAM_SOURCES[name], rows[1::3])

    def run_stream():
        return JOBS[name](
            spark, input_dir, tmp_path / "out", pace=TriggerConfig(max_files=1)
        )

    with crash_in_batch(name, 1, after=True):
        run_stream()
    append_rows(input_dir, STREAM_SOURCES[name], rows[2::3])
    with crash_in_batch(name, 2, after=False):
        run_stream()
    assert_matches_sql(run_stream(), input_dir, SQL[name])
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_processes_new_file_with_old_modification_time(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "in", order_lines=[make_sale(1, 2)])
    sales.stream_daily_sales(spark, input_dir, tmp_path / "out")
    append_rows(input_dir, "order_lines", [make_sale(1, 3)])
    last_year = time.time() - 365 * 86_400
    os.utime(
        Path(input_dir, "order_lines.parquet", "part-1.parquet"), (last_year, last_year)
    )
    assert to_sorted_rows(
        sales.stream_daily_sales(spark, input_dir, tmp_path / "out")
    ) == [("A", dt.date(2024, 1, 1), 5)]


def test_restock_alert_is_raised_and_cleared(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", my_stock=[{"on_hand": "100"}, {"sku": "unsold"}]
    )
    for lines, expected_skus in [
        ([], ["unsold"]),
        ([make_sale(2, 10)], ["A", "unsold"]),
        ([make_sale(1, 2)], ["unsold"]),
    ]:
        append_rows(input_dir, "order_lines", lines)
        alerts_df = stock.stream_restock_alerts(spark, input_dir, tmp_path / "out")
        assert sorted(row["sku"] for row in alerts_df.collect()) == expected_skus


def test_late_order_lines_update_and_clear_stockout_time(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", my_stock=[{"on_hand": "4"}, {"on_hand": "6"}]
    )
    steps = [
        (
            [make_sale(5, 6), make_sale(9, 4, hour=8), make_sale(9, -3)],
            3,
            dt.datetime(2024, 1, 9, 8),
        ),
        ([make_sale(3, 4)], -1, dt.datetime(2024, 1, 5, 12)),
        ([make_sale(1, -5)], 4, None),
    ]
    for lines, remaining, sold_out_at in steps:
        append_rows(input_dir, "order_lines", lines)
        depletion_df = stock.stream_stock_depletion(spark, input_dir, tmp_path / "out")
        assert to_sorted_rows(depletion_df) == [("A", 10, remaining, sold_out_at)]


@pytest.mark.parametrize("batches", [1, 3])
def test_stockout_times_match_exact_decimal_reference(spark, tmp_path, batches):
    rng = random.Random(batches)
    sales_series = [{1: "14", 10: "1.1", 15: "0.1", 20: "0.1"}]
    sales_series += [
        {
            day: str(rng.randint(-5, 40) / 10)
            for day in sorted(rng.sample(range(1, 29), 8))
        }
        for _ in range(200)
    ]
    lines, stock_rows, expected = [], [], []
    for sku_index, sales_by_day in enumerate(sales_series):
        cumulative_sales = dict(
            zip(sales_by_day, itertools.accumulate(map(Decimal, sales_by_day.values())))
        )
        opening_stock = (
            rng.choice([*cumulative_sales.values(), 99]) if sku_index else 14
        )
        lines += [
            {"sku": str(sku_index), **make_sale(*daily_sale)}
            for daily_sale in sales_by_day.items()
        ]
        stock_rows.append({"sku": str(sku_index), "on_hand": str(opening_stock)})
        stockout_times = [
            dt.datetime(2024, 1, day, 12)
            for day, units in cumulative_sales.items()
            if units >= opening_stock
        ]
        expected.append((str(sku_index), min(stockout_times, default=None)))
    rng.shuffle(lines)
    append_rows(tmp_path, "my_stock", stock_rows)
    for batch_index in range(batches):
        append_rows(tmp_path, "order_lines", lines[batch_index::batches])
    depletion_df = stock.stream_stock_depletion(
        spark, tmp_path, pace=TriggerConfig(max_files=1)
    )
    assert_same_rows(depletion_df.select("sku", "sold_out_at"), expected)


@pytest.mark.parametrize(
    "name",
    ["stream_hourly_dashboard", "stream_restock_alerts", "stream_stock_depletion"],
)
def test_late_order_line_recomputes_only_affected_keys(spark, tmp_path, name):
    history = [
        {"order_id": n, "sku": str(n % 1009), **make_sale(n % 25 + 1, 1, hour=n % 24)}
        for n in range(20_000)
    ]
    stock_rows = [{"sku": str(n), "on_hand": "5"} for n in range(1009)]
    input_dir = write_input_tables(
        tmp_path / "in", order_lines=history, my_stock=stock_rows
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        JOBS[name](spark, input_dir, tmp_path / "out")
    append_rows(
        input_dir,
        "order_lines",
        [{"order_id": -1, "sku": "7", **make_sale(1, 3, hour=0)}],
    )
    with measured(spark) as metrics:
        result_df = JOBS[name](spark, input_dir, tmp_path / "out")
    assert metrics["shuffled"] < 300 and metrics["read"] < len(history) / 3
    assert_matches_sql(result_df, input_dir, SQL[name])


def test_stream_ingest_rejects_existing_table_without_load_ids(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, order_lines=[{}])
    with pytest.raises(FileExistsError):
        JOBS["stream_ingest_orders"](spark, input_dir, input_dir)
