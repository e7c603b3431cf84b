"""Test that interrupted or rerun batch jobs produce the same tables as a single clean run."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest

from shelfcast import Warehouse
from shelfcast.plans import incremental, suppliers
from shelfcast.sources.files import Ledger
from shelfcast.sources.keyed_table import BatchTable, KeyedTable
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    LOADED_AT,
    SQL,
    assert_matches_sql,
    append_rows,
    to_sorted_rows,
    stop_at,
    write_input_tables,
)


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(
        Warehouse(spark, tmp_path), "things", schema, "key", max_changes=2
    )

    def make_df(*rows):
        return spark.createDataFrame(list(rows), schema)

    assert table.read().isEmpty()
    table.apply(0, make_df(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)))
    table.apply(5, make_df(("b", 7), ("b", 8)), cleared=make_df(("b", 0), ("c", 0)))
    assert not table.apply(5, make_df(("a", 99)))
    with stop_at(Ledger, "record", lambda name: True):
        table.apply(6, make_df(("a", 99)))
    assert to_sorted_rows(table.read()) == [
        ("a", 1),
        ("a", 1),
        ("b", 7),
        ("b", 8),
        (None, 4),
    ]

    table.apply(10, make_df(("c", 5)), cleared=make_df(("a", 0)))
    assert to_sorted_rows(table.read()) == [("b", 7), ("b", 8), ("c", 5), (None, 4)]


def test_compacts_only_frequently_updated_buckets(spark, tmp_path):
    table = BatchTable(
        Warehouse(spark, tmp_path),
        "log",
        "id bigint",
        ["id"],
        lambda df: df.distinct(),
        2,
    )
    table.add(0, spark.range(100))
    for batch_id in (1, 2):
        table.add(batch_id, spark.range(1))
    bucket_counts = Counter(
        bucket_dir.parent.name
        for bucket_dir in {Path(file).parent for file in table.read().inputFiles()}
    )
    assert bucket_counts == {"snapshot_0": 3, "snapshot_2": 1}
    assert table.read().count() == 100
    assert to_sorted_rows(table.read(spark.range(7, 8))) == [(7,)]


@pytest.mark.parametrize("job", [suppliers.merge_supplier_lists])
def test_merge_is_resumable_and_idempotent(spark, awkward_shop, tmp_path, job):
    with stop_at(Ledger, "record", lambda name: name.startswith("changes")):
        job(spark, awkward_shop, tmp_path)
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_shop, tmp_path), awkward_shop, SQL[job.__name__]
        )


def test_loads_are_processed_exactly_once(spark, tmp_path):
    lines = generate_edge_case_tables(seed=8)["order_lines"]
    cutoff = dt.datetime(2023, 12, 9, 1)
    data_dir = write_input_tables(
        tmp_path / "in",
        order_lines=[line for line in lines if line["loaded_at"] < cutoff],
    )

    def run_job():
        return incremental.daily_sales_incremental(spark, data_dir, tmp_path / "out")

    with stop_at(Ledger, "record", lambda name: name.startswith("changes")):
        run_job()
    assert_matches_sql(run_job(), data_dir, SQL["daily_sales_incremental"])
    append_rows(
        data_dir, "order_lines", [line for line in lines if line["loaded_at"] >= cutoff]
    )
    for _ in range(2):
        assert_matches_sql(run_job(), data_dir, SQL["daily_sales_incremental"])


def test_handles_partial_and_out_of_order_loads(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "in")
    for days_earlier, quantity, total in [(0, "5", 5), (0, "7", 12), (60, "11", 23)]:
        append_rows(
            data_dir,
            "order_lines",
            [
                {
                    "quantity": quantity,
                    "loaded_at": LOADED_AT - dt.timedelta(days_earlier),
                }
            ],
        )
        daily_df = incremental.daily_sales_incremental(
            spark, data_dir, tmp_path / "out"
        )
        assert to_sorted_rows(daily_df.select("y", "last_loaded_at")) == [
            (total, LOADED_AT)
        ]


def test_only_late_arriving_keys_are_looked_up_in_daily_table(
    spark, tmp_path, monkeypatch
):
    def make_line(sku, sale_month, load_month):
        timestamps = {
            "created_at": f"2023-0{sale_month}-05T12:00:00Z",
            "loaded_at": dt.datetime(2023, load_month, 6),
        }
        return {"sku": sku, **timestamps}

    lines = [
        make_line(f"P{n}", month, month) for n in range(20) for month in (1, 2, 3)
    ] + [make_line("P0", 1, 3)]
    data_dir = write_input_tables(tmp_path, order_lines=lines)
    original_read = KeyedTable.read
    lookup_keys = []

    def spy_read(table, keys=None):
        if keys is not None and table.name == "loaded_daily_sales":
            lookup_keys.extend(to_sorted_rows(keys))
        return original_read(table, keys)

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    assert_matches_sql(
        incremental.daily_sales_incremental(spark, data_dir),
        data_dir,
        SQL["daily_sales_incremental"],
    )
    assert lookup_keys == [(dt.date(2023, 1, 5), "P0")]
