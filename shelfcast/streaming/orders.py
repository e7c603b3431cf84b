"""Streaming jobs for incoming order pages."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.orders import get_latest_versions
from shelfcast.session import cached
from shelfcast.sources import order_lines, order_pages
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.order_lines import LINES_TABLE
from shelfcast.sources.schemas import ORDER_LINE_COLUMNS
from shelfcast.sources.stores import Folder, open_folder
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    TriggerConfig,
    build_stream_input,
    run_stream,
    upsert_stream,
)


def stream_ingest_orders(
    spark: SparkSession,
    data: Folder,
    out: Folder | None = None,
    trigger_config: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Append each incoming page's line items to `order_lines` exactly once, and return that table.

    The table may be shared with `ingest_orders` and `full_refresh`. Each line's `loaded_at` is set to
    its page's fetch time. Failed and corrupt pages are written to `streamed_failed_pages`.
    """
    target = open_folder(spark, out)
    if order_lines.is_foreign(target):
        raise FileExistsError(
            f"{target.table_path(LINES_TABLE)} is not kept in loads, so a batch could be added twice"
        )
    order_lines.create_table(target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as pages_df:
            # Rewriting a completed load would produce duplicates in downstream streams that read this table.
            if not target.has_load(LINES_TABLE, f"stream-{batch_id}"):
                lines_df = order_pages.flatten_line_items(
                    order_pages.page_orders(pages_df)
                )
                order_lines.store_load(
                    target,
                    lines_df.withColumnRenamed("fetched_at", "loaded_at"),
                    f"stream-{batch_id}",
                )
            target.append_once(
                "streamed_failed_pages", order_pages.failed_pages(pages_df), batch_id
            )

    stream_input = build_stream_input(target, LINES_TABLE, trigger_config)
    run_stream(
        order_pages.landed_pages(open_folder(spark, data), stream_input),
        LINES_TABLE,
        target,
        write_batch,
        trigger_config,
        stream_input,
    )
    return target.read(LINES_TABLE).select(
        "page_id", "order_pos", "item_pos", *ORDER_LINE_COLUMNS
    )


def current_orders(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `stream_latest_orders`."""
    schema = (
        "order_id bigint, page_id bigint, created_at timestamp_ntz, total decimal(18,2), "
        "item_count int, versions bigint"
    )
    return KeyedTable(warehouse, "current_orders", schema, ["order_id"])


def stream_latest_orders(
    spark: SparkSession,
    data: Folder,
    out: Folder | None = None,
    trigger_config: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Upsert the latest version of each order into `current_orders`, handling late data, duplicates and updates."""
    target = open_folder(spark, out)
    table = current_orders(target)
    stream_input = build_stream_input(target, table.name, trigger_config)
    pages_df = order_pages.landed_pages(open_folder(spark, data), stream_input)
    latest_df = get_latest_versions(
        order_pages.page_orders(pages_df), ["created_at", "total", "item_count"]
    )
    return upsert_stream(latest_df, table, target, trigger_config, stream_input)
