"""Shared streaming utilities: file sources, deduplication and micro-batch handling."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from starmart.model.spec import Table
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import require_stored_columns

BatchHandler = Callable[[DataFrame, int], None]

_STREAM_SETTINGS = {
    # State holds every key ever seen, so use RocksDB to keep it on disk and off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The state partition count is fixed on first start, so it must not depend on the core count.
    "spark.sql.shuffle.partitions": "64",
}
# By default Spark ignores files a week older than the newest, which can skip moved or restored files.
_UNLIMITED_FILE_AGE = "1000000d"
_DELIVERY_COUNT_COLUMN = "deliveries_so_far"
_QUERY_START_LOCK = threading.Lock()


def read_file_stream(
    spark: SparkSession, table: Table, input_dir: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with the table's schema."""
    require_stored_columns(spark, input_dir, table)
    options = {
        "maxFilesPerTrigger": max_files_per_trigger,
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    return spark.readStream.schema(table.schema).options(**options).parquet(input_dir)


def with_delivery_counts(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add one row per key in each micro-batch, holding that key's cumulative delivery count.

    The state is one count per key. A streaming ``dropDuplicates`` would shuffle all duplicates of
    a row to one task, whereas this aggregation combines them map-side first.
    """
    counts_df = stream_df.groupBy(*key).agg(count("*").alias(_DELIVERY_COUNT_COLUMN))
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


def deduplicate_batch(batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a micro-batch from ``with_delivery_counts``, adding ``copies`` and ``is_new``.

    Rows with the same key must be identical. ``copies`` counts a row's occurrences in this batch,
    and ``is_new`` is true if that equals its cumulative delivery count.
    """
    value_aggs = [
        F.max(name).alias(name)
        for name in batch_df.columns
        if name not in (*key, _DELIVERY_COUNT_COLUMN)
    ]
    copy_count = count_if(isnull(_DELIVERY_COUNT_COLUMN))
    is_new = F.max(_DELIVERY_COUNT_COLUMN) == copy_count
    return batch_df.groupBy(*key).agg(
        *value_aggs, copy_count.alias("copies"), is_new.alias("is_new")
    )


def get_first_seen_rows(batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the deduplicated rows first seen in this micro-batch from ``with_delivery_counts``."""
    return deduplicate_batch(batch_df, key).where("is_new").drop("copies", "is_new")


def start_foreach_batch(
    stream_df: DataFrame, handler: BatchHandler, base_dir: str, every: str | None
) -> StreamingQuery:
    """Pass each micro-batch and its id to ``handler``, checkpointing to ``<base_dir>/checkpoint``.

    Each batch is materialised first, so the streaming state is updated once however often the
    handler reads it, and its joins can use adaptive query execution. An interrupted batch is
    replayed with the same id after a restart. If ``every`` is a trigger interval such as
    ``"1 minute"``, the query keeps running; otherwise it stops after processing the available data.
    """

    def materialise_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(stream_df.sparkSession, "batch") as scratch:
            handler(scratch.store(batch_df), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        materialise_and_handle
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _default_stream_settings(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{base_dir}/checkpoint")


@contextmanager
def _default_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a starting query copies them."""
    with _QUERY_START_LOCK:
        unset_keys = [
            name for name in _STREAM_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, _STREAM_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
