"""Headed CSV folders: read with an explicit schema, write with a header.

The options keep text byte-exact in both directions: no trimming, quoted
fields for commas, quotes and line breaks, and an empty unquoted field for a
null. Reading with `multiLine` lets quoted fields span lines; each file is
then read by one task, so files are written with a bounded number of lines.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Data lines of one written file at most, whatever the table's size.
LINES_PER_FILE = 250_000


def _text_options() -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    """An unquoted empty field is null and a quoted one is empty text.

    A null mark that no file holds keeps Spark from taking the quoted one for
    null too.
    """
    options = _text_options() | {"nullValue": f"null-{uuid4().hex}", "emptyValue": "", "multiLine": str(multiline).lower()}
    return spark.read.options(**options)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, multiline: bool = True) -> DataFrame:
    """Read a headed CSV file or folder.

    With a schema nothing is inferred and columns bind by header position;
    without one, types are inferred from the data. A line with too few or too
    many fields is an error; `csv_scan_checked` sets such lines aside.
    """
    reader = _reader(spark, multiline).option("mode", "FAILFAST")
    return reader.option("inferSchema", "true").csv(path) if schema is None else reader.schema(schema).csv(path)


def csv_scan_checked(spark: SparkSession, path: str, schema: T.StructType, output: str) -> tuple[DataFrame, DataFrame]:
    """Read headed CSV files that may hold broken lines, into a table of good and one of broken lines.

    A line is good if it has as many fields as the all-text schema. Both
    tables name the `source_file` of each line; broken ones are kept whole, as
    `broken_line`. They are written to `output`, which must not exist yet.
    """
    whole = T.StructType([*schema.fields, T.StructField("broken_line", T.StringType())])
    reader = _reader(spark, True).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "broken_line")
    lines = reader.schema(whole).csv(path).select("*", F.col("_metadata.file_path").alias("source_file"))
    lines.withColumn("is_broken", F.col("broken_line").isNotNull()).write.partitionBy("is_broken").parquet(f"{output}/lines")
    read = spark.read.schema(T.StructType([*whole.fields, T.StructField("source_file", T.StringType()), T.StructField("is_broken", T.BooleanType())]))
    lines = read.parquet(f"{output}/lines")
    good = lines.where("not is_broken").select(*schema.fieldNames(), "source_file")
    return good, lines.where("is_broken").select("source_file", "broken_line")


def csv_write(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder with no index column, replacing the folder's content."""
    writer = df.write.mode("overwrite").options(**_text_options(), nullValue="").option("maxRecordsPerFile", LINES_PER_FILE)
    writer.option("dateFormat", "yyyy-MM-dd").csv(path)
