"""Readers and writers at the edges of the pipeline.

Raw dumps arrive as JSON lines, dictionaries as headerless CSV, and stages hand
each other Parquet. Every reader takes a declared schema so a scan never infers
types and reads only the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reviewlens.sources import schemas

CORRUPT_COLUMN = "_corrupt_record"


def table_path(base_dir: str, name: str) -> str:
    """Location of a Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A glob naming exactly one table, usable as a file-stream source.

    The stream source lists a folder or a glob; a glob also matches a table
    stored as a single file.
    """
    return f"{base_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from a folder of Parquet tables by its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(base_dir, name))


def scan_json(spark: SparkSession, path: str, schema: StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON lines by field name; undeclared fields are ignored, missing ones are null.

    ``mode`` is passed to the reader so callers can pick ``FAILFAST`` instead of
    silently turning malformed lines into nulls.
    """
    return spark.read.schema(schema).option("mode", mode).json(path)


def scan_json_flagged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines by declared schema, flagging lines that failed to parse.

    ``_bad`` marks a line that did not parse cleanly (malformed, or a value of
    the wrong type, which reads as null); ``_unreadable`` marks a bad line of
    which no declared field could be read at all.

    Spark refuses a query over raw JSON that reads only the corrupt-record
    column, so callers count bad lines in the same pass that uses the parsed
    columns (for example with ``observe`` while writing the good rows).
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])
    parsed = (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .json(path)
    )
    parsed_any = F.lit(False)
    for field in schema.fields:
        parsed_any = parsed_any | F.col(field.name).isNotNull()
    return (
        parsed.withColumn("_bad", F.col(CORRUPT_COLUMN).isNotNull())
        .withColumn("_unreadable", F.col("_bad") & ~parsed_any)
        .drop(CORRUPT_COLUMN)
    )


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headerless CSV directory, binding columns by position."""
    return spark.read.schema(schema).option("header", "false").csv(path)


def sink_json(df: DataFrame, path: str, overwrite: bool = True) -> None:
    """Write JSON lines; null fields are left out of each line."""
    df.write.mode("overwrite" if overwrite else "errorifexists").json(path)


def sink_csv(df: DataFrame, path: str, overwrite: bool = True) -> None:
    """Write a headerless CSV directory."""
    df.write.mode("overwrite" if overwrite else "errorifexists").option("header", "false").csv(path)


def sink_parquet(df: DataFrame, path: str, overwrite: bool = True) -> None:
    """Write a Parquet table."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def sink_text(lines: DataFrame, path: str, order_by: str, line: str = "line") -> None:
    """Write a small sorted report as exactly one text file.

    The report is a bounded aggregate (one row per category), so a single
    output partition is the point, not a bottleneck.
    """
    (
        lines.repartition(1)
        .sortWithinPartitions(order_by)
        .select(F.col(line).cast("string").alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def serving_table(df: DataFrame, path: str, key: str, partitions: int | None = None) -> None:
    """Write a table laid out for keyed lookups.

    Rows are range-partitioned and sorted by the key, so Parquet min/max
    statistics let a reader filtering on one key skip nearly every row group.
    """
    ranged = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    ranged.sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def read_serving(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Keyed read of a serving table; the predicate reaches the Parquet scan."""
    return spark.read.parquet(path).where(F.col(key) == F.lit(value))


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str, args: dict | None = None) -> DataFrame:
    """Name DataFrames as temporary views and run parameterised SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args or {})
