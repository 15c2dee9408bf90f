"""Reading the incident tables and writing report files.

Tables are Parquet datasets named ``<name>.parquet`` inside a data folder.
The raw feed is read under the declared schema, which binds columns by name,
so a file with its columns in another order reads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import MISSING_MARKS, RAW_COLUMNS, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed under the declared 46-column schema (times still text)."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "accidents"))


def column_name(header: str) -> str:
    """The table's column for a header of the feed, which puts units in brackets: ``Humidity(%)`` is ``Humidity_pct``."""
    return header.strip().replace("(%)", "_pct").replace("(", "_").replace(")", "")


def read_accidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed from header CSV files, with its columns found by header name, in any order.

    Quoted text may hold commas, doubled quotes and line breaks and comes back unchanged,
    unless it is one of the feed's marks for a missing value. Unreadable numbers become null.
    Raises ValueError if a column is missing; a file whose header differs from the
    first one's fails the job. As records may span lines, one task reads a whole file.
    """
    raw = (
        spark.read.options(header=True, multiLine=True, escape='"', enforceSchema=False, inferSchema=False)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, pathGlobFilter="*.csv")
        .csv(path)
    )
    present = {column_name(c): F.col(f"`{c}`") for c in raw.columns}
    missing = [f.name for f in RAW_SCHEMA.fields if f.name not in present]
    if missing:
        raise ValueError(f"the feed lacks the columns {', '.join(missing)}")
    out = []
    for field in RAW_SCHEMA.fields:
        text = present[field.name]
        known = text if field.name == "ID" else F.when(~text.isin("", *MISSING_MARKS), text)
        out.append(known.try_cast(field.dataType).alias(field.name))
    return raw.select(*out)


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in file order (file path, then row position within the file).

    Spark reads files in parallel and keeps no global order, so the order key
    is taken from the scan's file metadata; the top-n merge keeps only ``n``
    rows per task.
    """
    ordered = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return ordered.orderBy("_file", "_row").limit(n).drop("_file", "_row")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Header CSV; a missing value is an empty field, and spaces at the edges of text stay.

    ``single_file`` gathers the rows into one file and is meant for small
    report tables only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).option("escape", '"').option("nullValue", "").option(
        "emptyValue", '""'
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


__all__ = [
    "RAW_COLUMNS",
    "first_rows",
    "read_accidents",
    "read_accidents_csv",
    "read_table",
    "table_path",
    "write_csv",
]


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = 1,
                      max_bytes_per_trigger: int = 1 << 30):
    """A file stream over a table stored either as a folder of files or as one file.

    New files arriving in the folder are picked up in arrival order, at most
    ``max_files_per_trigger`` per micro-batch; if that is None, as many as make up
    about ``max_bytes_per_trigger``, and one at least.
    """
    from crashlens.sources.workspace import is_directory

    path = table_path(data_dir, name)
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", max_bytes_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(data_dir)
