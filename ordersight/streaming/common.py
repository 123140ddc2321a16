"""Shared pieces of the streaming jobs: sources, idempotent sinks, latest-row views.

Streams read Parquet files as they land in a folder. Stateful jobs write each
micro-batch's changed rows to their own `batch_id=<n>` folder with overwrite,
so a batch replayed after a failure replaces its own output instead of adding
to it; the current result is then, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files matching `pattern` in a folder, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_source(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file pattern from which to stream a table stored as a folder or as one file.

    Spark can stream a folder but not a single file by its own path, so a file
    is picked out of the folder that holds it.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.getFileStatus(place).isDirectory():
        return path, "*.parquet"
    folder, _, name = path.rpartition("/")
    return folder, name


def batch_log_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each batch to `<sink>/batch_id=<n>`, replacing a replay."""
    root = sink.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def start_batch_log(
    updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start a stateful stream whose changed rows go to a batch log under `sink`."""
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        batch_log_writer(sink)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def latest_rows(spark: SparkSession, sink: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Per key, the row written by the latest batch of a batch log.

    A partial aggregation (`max_by` on the batch id), so a hot key costs one
    buffer per task. Empty when no batch has been written yet.
    """
    data_cols = [f.name for f in schema.fields]
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        log = spark.read.schema(full).parquet(sink)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    row = F.struct(*[F.col(c) for c in data_cols])
    if not keys:
        return log.agg(F.max_by(row, F.col("batch_id")).alias("_r")).where(F.col("_r").isNotNull()).select("_r.*")
    key_cols = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    return log.groupBy(*key_cols).agg(F.max_by(row, F.col("batch_id")).alias("_r")).select("_r.*")


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
