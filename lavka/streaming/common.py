"""Shared pieces of the streaming jobs: sources, per-batch sinks and latest-row views."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lavka.sources.paths import any_exists, path_exists, write_whole

BATCH = "batch_id"


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session a stateful stream runs in.

    Spark fixes the number of state partitions of a streaming query at its first start
    from ``spark.sql.shuffle.partitions``. Given ``state_partitions``, the stream runs in a
    child session (same cluster, own settings) with that count, leaving the caller's
    settings untouched.
    """
    if not state_partitions:
        return spark
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return child


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of ``source_dir`` as a stream, oldest file first; a batch takes all new files unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_path(folder: str, name: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{name}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, folder: str, name: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows once.

    A batch replayed after its output was committed finds the commit marker and leaves
    that output as it is: the replay would write the same rows. Rows appear all at once,
    so a write that stopped half way leaves nothing that a reader or the replay would see.
    """
    path = batch_path(folder, name, batch_id)
    if not path_exists(df.sparkSession, path):
        write_whole(df, path, partition_by)


def earlier_batches(spark: SparkSession, folder: str, name: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (a replayed batch ignores its own partial output)."""
    path = f"{folder.rstrip('/')}/{name}"
    if not any_exists(spark, f"{path}/{BATCH}=*"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).where(F.col(BATCH) < batch_id)


def latest_rows(spark: SparkSession, folder: str, name: str, keys: list[str]) -> DataFrame | None:
    """The newest batch's row per key across all batches, or None before the first batch."""
    path = f"{folder.rstrip('/')}/{name}"
    if not any_exists(spark, f"{path}/{BATCH}=*"):
        return None
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def run_to_end(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
               output_mode: str = "append", timeout_s: int | None = None) -> None:
    """Process everything available now through ``sink`` (foreachBatch), then stop."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
