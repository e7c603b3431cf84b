"""Streaming job for incoming supplier lists."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.offers import get_cheapest_offers
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.list_files import OFFERS, dropped_files, list_records, list_rows
from shelfcast.sources.stores import Folder, open_folder
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    TriggerConfig,
    build_stream_input,
    upsert_stream,
)


def cheapest_offers(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `stream_cheapest_offer`."""
    schema = "sku string, supplier_name string, unitcost double, availablequantity double, offers bigint"
    return KeyedTable(warehouse, "cheapest_offers", schema, ["sku"])


def stream_cheapest_offer(
    spark: SparkSession,
    data: Folder,
    out: Folder | None = None,
    trigger_config: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Upsert each product's cheapest offer into `cheapest_offers` as supplier lists arrive."""
    target = open_folder(spark, out)
    table = cheapest_offers(target)
    stream_input = build_stream_input(target, table.name, trigger_config)
    offers_df = list_rows(
        list_records(dropped_files(open_folder(spark, data), stream_input), [OFFERS]),
        OFFERS,
    )
    return upsert_stream(
        get_cheapest_offers(offers_df), table, target, trigger_config, stream_input
    )
