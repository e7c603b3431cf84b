"""Test ingestion and validation of order pages, order lines and CSV lists. All orders and corrupt files are synthetic."""

import csv
import datetime as dt
import json
import random
from pathlib import Path

import pytest

from shelfcast import Warehouse
from shelfcast.plans import quality, suppliers
from shelfcast.session import settings
from shelfcast.streaming.offers import stream_cheapest_offer
from shelfcast.streaming.orders import stream_ingest_orders
from tests.support import to_sorted_rows, write_input_tables

LIST_FILE_CONTENTS = {
    "supplier_lists/acme co.v2.csv": "UnitCost,sku,AvailableQuantity,Lead Time (days),source\n2.5,007,9,4,mail\n",
    "supplier_lists/b+c.csv": "SKU,availablequantity,unitcost,Colour\nA,1,3,red\nB,2,4,\n",
    "my_stock/depot.csv": "sku,Quantity On Hand,Bin No.\n007,3,05.1\n",
    "trend_data/watch.csv": "sku,TrendScore,avg_market_price\nA,0.9,20\n",
}


def make_order_page(*order_times):
    item = {"sku": "A", "quantity": 2, "price": "1.50"}
    return json.dumps(
        {
            "orders": [
                {"id": 9, "created_at": time, "line_items": [item]}
                for time in order_times
            ]
        }
    )


def write_files(root, contents_by_path):
    for path, content in contents_by_path.items():
        Path(root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, path).write_bytes(content.encode())
    return str(root)


def random_text(rng):
    fragments = [
        "a",
        "Z",
        "0",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "\t",
        "#",
        "é",
        "香",
        "\ufeff",
        "\0",
    ]
    return "".join(rng.choices(fragments, k=rng.randint(1, 8)))


@pytest.fixture(params=[False, True])
def split_files(request, spark):
    """Read CSV files whole, or in splits small enough for boundaries to fall inside quoted fields."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        yield request.param


def test_json_injection_in_page_body_is_flagged_as_corrupt(spark, tmp_path):
    valid_body = '{"orders":[{"id":1}]}'
    suffixes = ['],"x":[1', '],"replies":[{},{}', ',{"mark":""}]}', "]}", ",{}", " 1"]
    pages = [
        {"page_id": page_id, "body": valid_body + suffix}
        for page_id, suffix in enumerate(suffixes)
    ]
    checks_df = quality.validate_order_pages(
        spark, write_input_tables(tmp_path, order_pages=pages)
    )
    assert to_sorted_rows(checks_df.select("state")) == [("corrupt",)] * len(suffixes)


def test_invalid_lines_are_quarantined_with_reasons(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in", order_lines=[{}, {"sku": "", "quantity": "-1"}]
    )
    quality.validate_order_lines(spark, data_dir, tmp_path / "out")
    quarantined_df = Warehouse(spark, tmp_path / "out").read("quarantined_lines")
    assert to_sorted_rows(quarantined_df.select("quantity", "faults")) == [
        ("-1", ["no_sku", "negative_quantity"])
    ]


def test_header_only_list_deletes_offers_but_invalid_list_does_not(spark, tmp_path):
    bodies = {
        "gone": "sku,AvailableQuantity,UnitCost\n",
        "broken": "sku,UnitCost\nZ,1\n",
        "blank": "",
    }
    data_dir = write_input_tables(
        tmp_path / "in",
        supplier_master=[{"supplier_name": name} for name in bodies],
        list_files=[
            {"file_path": f"supplier_lists/{name}.csv", "body": body}
            for name, body in bodies.items()
        ],
    )
    merged_df = suppliers.merge_supplier_lists(spark, data_dir, tmp_path / "out")
    assert to_sorted_rows(merged_df.select("supplier_name", "sku")) == [
        ("blank", "A"),
        ("broken", "A"),
    ]
    assert (
        Warehouse(spark, tmp_path / "out").read("rejected_supplier_lists").count() == 2
    )


def test_line_amounts_are_summed_exactly_before_rounding(spark, tmp_path):
    lines = [
        (1, "0.4999999999", "0.01"),
        (2, "0.25", "0.01"),
        (2, "0.25", "0.01"),
        (3, "-0.5", "0.01"),
    ]
    lines += [(4, "123456789012.5", "9999.99"), (5, "1e18", "1.00"), (5, "1", "1.00")]
    data_dir = write_input_tables(
        tmp_path,
        order_lines=[
            dict(zip(("order_id", "quantity", "price"), line)) for line in lines
        ],
    )
    amounts_df = quality.reconcile_order_totals(spark, data_dir).select(
        "order_id", "line_amount"
    )
    assert [str(amount) for _, amount in to_sorted_rows(amounts_df)] == [
        "0.00",
        "0.01",
        "-0.01",
        "1234566655557109.88",
        "None",
    ]
