"""Starting streams that keep per-key state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_map_state(writer: DataStreamWriter, spark: SparkSession, work_dir: str,
                         available_now: bool) -> StreamingQuery:
    """Start ``writer`` with its checkpoint in ``work_dir`` and the state store that keyed state needs.

    A query keeps the settings it starts with, so the session gets its own back.
    """
    writer = writer.option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER, before)


def start_change_log(changes: DataFrame, work_dir: str, available_now: bool) -> StreamingQuery:
    """Append ``changes`` to ``work_dir/changes``."""
    writer = changes.writeStream.format("parquet").option("path", f"{work_dir}/changes").outputMode("append")
    return start_with_map_state(writer, changes.sparkSession, work_dir, available_now)
