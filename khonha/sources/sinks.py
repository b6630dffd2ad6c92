"""Sinks: catalog tables and file exports written in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def save_table(df: DataFrame, name: str, bucket_by: str | None = None,
               buckets: int = 64, path: str | None = None) -> None:
    """Overwrite a catalog table; optionally bucketed on a key for later joins."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)


# How exported CSV files mark a null field.
CSV_NULL = "\\N"


def nested_as_json(df: DataFrame) -> DataFrame:
    """Replace list, map and struct columns by their JSON text (nulls kept)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(field.name), {"ignoreNullFields": "false"})
                        .alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a report as files in parallel, overwriting the folder.

    CSV cannot hold lists, so nested columns become JSON text.  Fields are
    written untrimmed and quoted where needed, so spaces, tabs, newlines and
    Thai text survive; null is written as ``\\N`` so it stays distinct from
    ''.  :func:`read_exported_csv` reads the files back the same way.
    """
    if fmt == "csv":
        (nested_as_json(df).write.mode("overwrite")
         .option("header", "true").option("escape", '"').option("encoding", "UTF-8")
         .option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false")
         .option("nullValue", CSV_NULL)
         .csv(path))
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    elif fmt == "json":
        df.write.mode("overwrite").json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_exported_csv(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Read an exported CSV report back with a declared ``(name, type)`` schema."""
    ddl = ", ".join(f"`{n}` {t}" for n, t in columns)
    return (spark.read.schema(ddl).option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", CSV_NULL).csv(path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text under exactly this name, on any file system Spark reaches."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file under exactly this name, on any file system Spark reaches."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
