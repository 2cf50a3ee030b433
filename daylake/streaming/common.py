"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A Parquet folder read as a stream, files taken in landing (modification time) order.

    With `files_per_batch=1` each landed file is its own micro-batch, so a
    source that lands one file per load date streams one load date per batch.
    """
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Commit only the changes of each batch instead of a full state snapshot.
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Start stateful queries on the RocksDB state store, which keeps state on local disk
    instead of the executor heap; the session's own settings are restored afterwards. A
    query keeps the store it was first started with, as recorded in its checkpoint.

    The state is split into no more parts than tasks run at once: every batch opens and
    commits each part, however few rows it brings."""
    parts = min(int(spark.conf.get(PARTITIONS_KEY)), spark.sparkContext.defaultParallelism)
    settings = {STATE_STORE_KEY: ROCKSDB_STATE_STORE, CHANGELOG_KEY: "true", PARTITIONS_KEY: str(parts)}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_until_caught_up(writer, checkpoint: str, spark: SparkSession | None = None) -> None:
    """Process everything available now, in as many batches as the source allows, then stop.

    Pass `spark` for stateful queries so that they run on the RocksDB state store.
    """
    def go():
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    if spark is None:
        go()
    else:
        with rocksdb_state(spark):
            go()
