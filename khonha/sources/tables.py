"""Table scans with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from khonha.sources.schemas import BINARY_FILES, SCHEMAS


def read_parquet(spark: SparkSession, path: str, name: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read one input table stored as Parquet with its declared schema.

    ``name`` picks the schema from :data:`khonha.sources.schemas.SCHEMAS`.
    Selecting ``columns`` here lets the scan read only those columns.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the declared schema of ``name``."""
    return read_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet", name, columns)


def read_binary_files(spark: SparkSession, folder: str,
                      recursive: bool = True) -> DataFrame:
    """List a folder as (path, modificationTime, length, content) rows.

    This is Spark's ``binaryFile`` source; the stored ``run_files`` table has
    the same shape, so the report operators accept either.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", str(recursive).lower())
            .load(folder)
            .select(*BINARY_FILES.fieldNames()))
