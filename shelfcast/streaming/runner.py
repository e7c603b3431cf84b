"""Run streaming queries with checkpoint, trigger and state store configuration."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.operators.cleaning import is_string_column
from shelfcast.sources import files, schemas
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.landing import StreamInput, build_rate_limited_reader
from shelfcast.sources.warehouse import Warehouse

# RocksDB lets state grow beyond the heap, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# How often a running stream polls for landed files that Spark's file source skips.
REFRESH_SECONDS = 60


@dataclass(frozen=True)
class TriggerConfig:
    """`max_files` limits the files per micro-batch. If `every` is set (e.g. "1 minute"), the stream runs until stopped."""

    max_files: int = 1_000
    every: str | None = None


DEFAULT_TRIGGER_CONFIG = TriggerConfig()


def build_stream_input(
    target: Warehouse, name: str, trigger_config: TriggerConfig
) -> StreamInput:
    """Build the `StreamInput` for the stream `name`."""
    return StreamInput(
        target.spark,
        files.join(get_checkpoint_folder(target, name), "extra_files"),
        trigger_config.max_files,
    )


def read_order_lines_stream(
    source: Warehouse, trigger_config: TriggerConfig
) -> DataFrame:
    """Read order lines as a stream, using the raw or typed schema to match the source table."""
    is_raw = is_string_column(source.read("order_lines"), "created_at")
    schema = (
        schemas.RAW_ORDER_LINES_SCHEMA if is_raw else schemas.TYPED_ORDER_LINES_SCHEMA
    )
    return source.read_stream(
        build_rate_limited_reader(source.spark, trigger_config.max_files),
        "order_lines",
        schema,
    )


def get_checkpoint_folder(target: Warehouse, name: str) -> str:
    """Return the stream's checkpoint location, stored next to the output tables because it is only valid with them."""
    return target.path("_checkpoints", name)


def run_stream(
    stream: DataFrame,
    name: str,
    target: Warehouse,
    sink: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    stream_input: StreamInput | None = None,
) -> None:
    """Pass each micro-batch and its ID to `sink`, which must be idempotent because a restart can replay a batch.

    `STATE_STORE_SETTINGS` apply only to this stream, and only for keys that the session has not already set.
    """
    conf = stream.sparkSession.conf
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", get_checkpoint_folder(target, name)
    )
    writer = (
        writer.trigger(processingTime=trigger_config.every)
        if trigger_config.every
        else writer.trigger(availableNow=True)
    )
    unset_keys = [key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_STORE_SETTINGS[key])
        query = writer.foreachBatch(sink).start()
    finally:
        for key in unset_keys:
            conf.unset(key)
    try:
        while not query.awaitTermination(REFRESH_SECONDS):
            if stream_input is not None:
                stream_input.refresh()
    finally:
        query.stop()


def upsert_stream(
    updates_df: DataFrame,
    table: KeyedTable,
    target: Warehouse,
    trigger_config: TriggerConfig,
    stream_input: StreamInput | None = None,
) -> DataFrame:
    """Keep `table` in sync with the streaming aggregate `updates_df` by upserting each micro-batch's changed rows."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.apply(batch_id, batch_df):
            # The batch is already written, but Spark commits its state only when the rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    run_stream(
        updates_df, table.name, target, upsert_batch, trigger_config, stream_input
    )
    return table.read()
