"""Test planning jobs against a small, hand-verifiable dataset with rows on both sides of every threshold."""

import csv
import datetime as dt
from pathlib import Path

import pytest

from shelfcast import Warehouse
from shelfcast.plans import demand, inventory
from tests.support import assert_same_rows, to_sorted_rows, write_input_tables

SALES = [
    ("A", "10", "2024-01-01T09:00:00"),
    ("A", "20", "2024-01-01T15:00:00"),
    ("A", "20", "2024-01-15T12:00:00"),
    ("A", "40", "2024-02-14T12:00:00"),
    ("B", "3", "2024-01-15T11:59:59"),
    ("B", "oops", "2024-02-01T10:00:00"),
    ("B", "15", "2024-02-10T10:00:00"),
    ("C", "30", "2024-02-05T10:00:00"),
    (None, "9", "2024-02-06T10:00:00"),
]
STOCK = [("A", "60"), ("B", "90"), ("C", "30"), ("D", "0"), ("E", "1")]
OFFERS = [
    ("A", "north", "100", 40.0),
    ("A", "south", "5", 45.0),
    ("B", "north", "0", 20.0),
    ("B", "south", "50", 22.0),
    ("C", "north", "10", 30.0),
]
TRENDS = [("A", 0.75, 55.0), ("B", 0.2, None), ("C", 0.9, 50.0), ("F", 0.99, 100.0)]


def rows_to_dicts(columns, rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_daily_sales(**quantities_by_sku):
    return [
        {
            "sku": sku,
            "quantity": str(units),
            "created_at": f"{dt.date(2024, 1, 27) + dt.timedelta(day_offset)}T10:00:00",
        }
        for sku, quantities in quantities_by_sku.items()
        for day_offset, units in enumerate(quantities)
    ]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("worked"),
        order_lines=rows_to_dicts("sku quantity created_at", SALES),
        my_stock=rows_to_dicts("sku on_hand", STOCK),
        supplier_master=rows_to_dicts(
            "sku supplier_name availablequantity unitcost", OFFERS
        ),
        trend_data=rows_to_dicts("sku trendscore avg_market_price", TRENDS),
    )


def test_sales_summary_counts_days_with_only_unparseable_quantities(spark, shop):
    assert to_sorted_rows(demand.sales_summary(spark, shop)) == [
        ("A", 30, 3, True),
        ("B", 6, 3, True),
        ("C", 30, 1, False),
    ]


def test_velocity_window_boundary_has_second_precision(spark, shop):
    assert to_sorted_rows(demand.sales_velocity(spark, shop)) == [
        ("A", 60, 2),
        ("B", 15, 0.5),
        ("C", 30, 1),
    ]
    assert_same_rows(demand.velocity_cutoff(spark, shop), [(3, 1.2)])


def test_restock_report_excludes_coverage_of_exactly_15_days(spark, shop, tmp_path):
    report_df = inventory.restock_report(spark, shop, tmp_path).select(
        "sku", "days_coverage", "supplier_name"
    )
    assert to_sorted_rows(report_df) == [
        ("A", 2, "north"),
        ("A", 2, "south"),
        ("C", 1, "north"),
        ("D", 0, None),
    ]
    stored_df = Warehouse(spark, tmp_path).read(inventory.RESTOCK_TABLE)
    assert {"on_hand", "notes", "source_x", "source_y"} <= set(stored_df.columns)


def test_sourcing_report_excludes_margin_of_exactly_10(spark, shop):
    report_df = inventory.sourcing_report(spark, shop).select(
        "sku", "supplier_name", "potential_margin"
    )
    assert report_df.collect() == [("C", "north", 20), ("A", "north", 15)]


def test_rerun_overwrites_inventory_actions(spark, shop, tmp_path):
    inventory.inventory_actions(spark, shop, tmp_path)
    counts_df = (
        inventory.inventory_actions(spark, shop, tmp_path).groupBy("action").count()
    )
    assert to_sorted_rows(counts_df) == [("Restock", 4), ("Source New", 2)]
