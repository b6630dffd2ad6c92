"""Folders of small files: labelled metric CSVs and whole-file JSON documents.

Input is a ``(path, modificationTime, length, content)`` table, as Spark's
``binaryFile`` source lists a folder.  Each file is one row, decoded and
parsed with native expressions, so a folder of any size is read in
parallel and no file passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# New files that one micro-batch of a stream takes, by their size; at least one file.
STREAM_BATCH_BYTES = 64 << 20


def stream_parquet(spark: SparkSession, path: str, schema: StructType | str,
                   max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, in micro-batches of a bounded size.

    Each micro-batch has a fixed cost, so many small files come together:
    ``STREAM_BATCH_BYTES`` of them, or ``max_files`` where that is given.
    """
    reader = spark.readStream.schema(schema)
    reader = (reader.option("maxFilesPerTrigger", max_files) if max_files
              else reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES))
    return reader.parquet(path)


def decode_text(content: Column | str) -> Column:
    """Bytes as UTF-8 text, or as ISO-8859-1 when they are not valid UTF-8."""
    c = F.col(content) if isinstance(content, str) else content
    as_utf8 = c.cast("string")
    return (F.when(F.is_valid_utf8(as_utf8), as_utf8)
            .otherwise(F.decode(c, "ISO-8859-1")))


def files_directly_in(files: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Files whose path is ``folder`` plus a name without '/', ending in ``suffix``.

    The suffix test is case-sensitive and subfolders are not listed.
    """
    prefix = folder if folder.endswith("/") else folder + "/"
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return (files.where(F.col("path").startswith(prefix))
            .withColumn("file_label", name)
            .where(~F.col("file_label").contains("/") & F.col("file_label").endswith(suffix)))


def read_labelled_csv(files: DataFrame, folder: str) -> DataFrame:
    """Every ``*.csv`` file directly in ``folder`` as long cells.

    Returns ``(file_label, row_no, column, value)``: one row per file, data
    row (from 1) and header column.  Cells are matched to header names by
    their position within their own file, so files with different column
    orders line up by name.  An empty cell is null; an empty file gives no
    rows.  Lines split on commas; the first line is the header.
    """
    csv = files_directly_in(files, folder, ".csv")
    text = F.regexp_replace(decode_text("content"), "^\\x{FEFF}", "")
    # Only the end of the last line goes: a blank line within is a row of one
    # empty cell.
    lines = F.split(F.regexp_replace(text, "\r?\n$", ""), "\r?\n")
    parsed = (csv.select("file_label", lines.alias("_lines"))
              .where(F.col("_lines")[0] != "")
              .select("file_label", F.split(F.col("_lines")[0], ",").alias("_header"),
                      F.posexplode(F.slice("_lines", 2, 1 << 30)).alias("_pos", "_line")))
    cells = F.split(F.col("_line"), ",")
    zipped = F.transform(F.sequence(F.lit(0), F.size("_header") - 1),
                         lambda i: F.struct(F.col("_header")[i].alias("column"),
                                            F.nullif(F.try_element_at(cells, i + 1),
                                                     F.lit("")).alias("value")))
    return (parsed.select("file_label", (F.col("_pos") + 1).cast("int").alias("row_no"),
                          F.explode(zipped).alias("_c"))
            .select("file_label", "row_no", "_c.column", "_c.value"))


def read_json_documents(files: DataFrame, folder: str, suffix: str = ".json") -> DataFrame:
    """Parse every ``*.json`` file under ``folder`` as one JSON document.

    Returns ``(path, valid, error, document)``: ``document`` is the parsed
    ``variant`` value, and a malformed file has ``valid`` false, a null
    document and an ``error`` reason instead of failing the job.
    """
    prefix = folder if folder.endswith("/") else folder + "/"
    docs = files.where(F.col("path").startswith(prefix) & F.col("path").endswith(suffix))
    parsed = docs.select("path", F.try_parse_json(F.col("content").cast("string")).alias("document"),
                         F.is_valid_utf8(F.col("content").cast("string")).alias("_utf8"))
    return parsed.select(
        "path",
        F.col("document").isNotNull().alias("valid"),
        F.when(~F.col("_utf8"), F.lit("content is not valid UTF-8"))
        .when(F.col("document").isNull(), F.lit("not one well-formed JSON value"))
        .alias("error"),
        "document")


def json_field(document: Column | str, key: str, kind: str) -> Column:
    """Top-level ``key`` of an object document when it holds ``kind``.

    ``kind`` is ``'string'`` or ``'integer'``; any other value, a missing
    key or a document that is not an object gives null.
    """
    d = F.col(document) if isinstance(document, str) else document
    is_object = F.schema_of_variant(d).startswith("OBJECT")
    value = F.try_variant_get(d, f"$.{key}", "variant")
    vtype = F.schema_of_variant(value)
    if kind == "string":
        ok, out = vtype == "STRING", F.try_variant_get(d, f"$.{key}", "string")
    elif kind == "integer":
        ok = vtype.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        out = F.try_variant_get(d, f"$.{key}", "bigint")
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return F.when(is_object & value.isNotNull() & ok, out)
