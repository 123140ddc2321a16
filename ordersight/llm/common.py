"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.session import run_folder, shared_folder

SLICE_CHARS = 4_000_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame to a new folder of the shared storage and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only the tasks it ran, and Spark knows the table's size.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, and store them with their partition's number as `_part`.

    The input is read twice, once to choose the ranges, so it should be stored.
    """
    shared_folder(df.sparkSession)
    fixed = df.repartitionByRange(*columns).sortWithinPartitions(*columns).checkpoint(eager=True)
    return fixed.withColumn("_part", F.spark_partition_id())


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of an id written as text, modulo `modulus`: a fixed, order-free split of rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches so that each part holds at most about `limit` characters of text.

    Yields the part and its `text` column as strings, null read as empty. A
    single text longer than the limit comes alone and whole.
    """
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        start = size = 0
        for end, text in enumerate(texts):
            if end > start and size + len(text) > limit:
                yield batch.slice(start, end - start), texts[start:end]
                start, size = end, 0
            size += len(text)
        if texts:
            yield batch.slice(start), texts[start:]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pa.Table:
    """At most `rows` labelled texts, chosen by a hash of their ids: columns text and label.

    Only the ids travel before the cut, so the texts of all other rows are
    read where they lie. Null ids and null labels are never chosen.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return picked.orderBy("doc_id", "label").select("text", "label").toArrow()
