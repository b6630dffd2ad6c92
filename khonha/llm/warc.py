"""Web archives as a Spark data source: one gzip member per record.

``register(spark)`` makes the format ``warc`` known to a session::

    pages.write.format("warc").mode("append").save("/archives/2024-05")
    spark.read.format("warc").load("/archives/2024-05")

A reader task goes through one archive from its start: it inflates a little at
a time, takes each record's block by its content length and checks its digests.
It never holds more than one record and one batch of rows, and reads only the
asked columns into Spark.

A writer task writes files under a name of its own in a staging folder, and the
files of the tasks that count are moved to their place when all are done.  Lost
or repeated tasks leave nothing behind.  Folders may be local, or in any store
that ``pyarrow.fs`` knows.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

#: Columns of an archive.  ``payload_digest`` is bare lower-case hex SHA-1;
#: ``problem`` says what is wrong with a record, null where all is well.
SCHEMA = ("record_id string, record_type string, target_uri string, date string, "
          "refers_to string, payload_bytes long, payload_digest string, payload binary, "
          "problem string")
ENDING = ".warc.gz"
ARCHIVE_BYTES = 1 << 30  # a file is closed when it has grown to this size
CHUNK_BYTES, BATCH_BYTES, BATCH_ROWS = 1 << 20, 8 << 20, 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _plain_digest(labelled: str | None) -> str | None:
    """Hex form of a ``sha1:`` digest written in base 32 or hex."""
    if not labelled:
        return None
    value = labelled.split(":", 1)[-1]
    try:
        return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()
    except ValueError:  # neither form
        return value.lower()


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first] + [f"{name}: {' '.join(str(value).split())}"
                       for name, value in fields.items() if value is not None]
    return "\r\n".join([*lines, "", ""]).encode()


def record_bytes(row: dict) -> bytes:
    """One record as a gzip member.

    ``row`` has record_id, target_uri, date, refers_to and payload.  A record
    that refers to another one is a revisit: it describes its payload by digest
    and length, and holds only the header of the response.
    """
    payload, revisit = row["payload"] or b"", row["refers_to"] is not None
    block = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                        "Content-Length": len(payload)})
    block += b"" if revisit else payload
    head = _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip()
            for name, colon, value in (line.partition(":") for line in lines) if colon}


class _Inflated:
    """Bytes of a file of gzip members, inflated as they are asked for."""

    def __init__(self, stream):
        self.stream, self.packed, self.ready = stream, b"", bytearray()
        self.member = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        """Inflate some more of the file; false at its end."""
        if self.member.eof:
            self.packed = self.member.unused_data or self.packed
            self.member = zlib.decompressobj(wbits=31)
        self.packed = self.packed or self.stream.read(CHUNK_BYTES)
        if not self.packed:
            return False
        self.ready += self.member.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.member.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Bytes before ``mark``, which is passed over; None at the end of the file."""
        looked = 0
        while (at := self.ready.find(mark, looked)) < 0:
            looked = max(len(self.ready) - len(mark), 0)
            if not self._more():
                return None
        found = bytes(self.ready[:at])
        del self.ready[:at + len(mark)]
        return found

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, or fewer at the end of the file."""
        while len(self.ready) < size and self._more():
            pass
        found = bytes(self.ready[:size])
        del self.ready[:size]
        return found


def _described(fields: dict[str, str], block: bytes) -> dict:
    """The row of a record: what it says about itself, and what is wrong with it."""
    payload, length, problem = block, len(block), None
    if len(block) < int(fields["content-length"]):
        problem = "truncated"
    elif (wanted := fields.get("warc-block-digest", "")).startswith("sha1:") and \
            _plain_digest(wanted) != hashlib.sha1(block).hexdigest():
        problem = "block digest"
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        length = len(payload)
        if fields.get("warc-type") == "revisit":
            size = _fields(head).get("content-length", "")
            payload, length = None, int(size) if size.isdigit() else None
    digest = fields.get("warc-payload-digest")
    if payload is not None and (digest is None or digest.startswith("sha1:")):
        actual = hashlib.sha1(payload).hexdigest()
        if problem is None and digest and _plain_digest(digest) != actual:
            problem = "payload digest"
        digest = digest or actual
    ids = {name: fields[name].strip("<>") if name in fields else None
           for name in ("warc-record-id", "warc-refers-to")}
    return {"record_id": ids["warc-record-id"], "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "refers_to": ids["warc-refers-to"], "payload_bytes": length,
            "payload_digest": _plain_digest(digest), "payload": payload, "problem": problem}


def read_records(stream) -> Iterator[dict]:
    """The records of an archive in their order, as rows of ``SCHEMA``.

    Where the file breaks off or cannot be inflated or understood any further,
    the last row says so in ``problem``, and has no more than that.
    """
    data = _Inflated(stream)
    try:
        while (head := data.until(b"\r\n\r\n")) is not None:
            fields = _fields(head.lstrip())
            if not head.lstrip().startswith(b"WARC/") or \
                    not fields.get("content-length", "").isdigit():
                yield {"problem": "no record header"}
                return
            yield _described(fields, data.take(int(fields["content-length"])))
            data.take(4)  # the two empty lines after a block
        if data.ready.strip():
            yield {"problem": "truncated"}
    except zlib.error:
        yield {"problem": "damaged compression"}


@dataclass
class _Archive(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    names: list


def _place(options: dict) -> tuple[fs.FileSystem, str]:
    """File system and folder of a path, which may start with a scheme."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", options["path"]))


class _Reader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options, self.names = options, schema.fieldNames()

    def partitions(self) -> list[_Archive]:
        store, folder = _place(self.options)
        files = store.get_file_info(fs.FileSelector(folder))
        return [_Archive(f.path) for f in files if f.base_name.endswith(ENDING)]

    def read(self, partition: _Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no archives
            return
        schema = pa.schema([f for f in _ARROW if f.name in self.names])
        schema = pa.schema([schema.field(name) for name in self.names])
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, schema=schema)
        with _place(self.options)[0].open_input_stream(partition.path, compression=None) as stream:
            for record in read_records(stream):
                rows.append({name: record.get(name) for name in self.names})
                held += len(rows[-1].get("payload") or b"")
                if held >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield batch()
                    rows, held = [], 0
        if rows:
            yield batch()


_ARROW = [pa.field(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
          for name, kind in (column.split() for column in SCHEMA.split(", "))]


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.options, self.staging = options, f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = _place(self.options)
        staging = posixpath.join(folder, self.staging)
        store.create_dir(staging, recursive=True)
        names, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}{ENDING}")
                    out = store.open_output_stream(posixpath.join(staging, names[-1]),
                                                   compression=None)
                out.write(record_bytes(batch.slice(i, 1).to_pylist()[0]))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        store, folder = _place(self.options)
        store.create_dir(folder, recursive=True)
        for name in (name for message in messages if message for name in message.names):
            store.move(posixpath.join(folder, self.staging, name), posixpath.join(folder, name))
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        """Remove this write's own staging folder with what lost tasks left there."""
        store, folder = _place(self.options)
        staging = posixpath.join(folder, self.staging)
        if store.get_file_info(staging).type == fs.FileType.Directory:
            store.delete_dir(staging)


class WarcSource(DataSource):
    """Reads and appends to folders of ``.warc.gz`` files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder: use mode('append')")
        return _Writer(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session."""
    spark.dataSource.register(WarcSource)


def mark_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Set ``refers_to`` where another record holds the same payload.

    ``records`` has record_no (a number), record_id and payload.  Of the records
    with equal payloads of at least ``least_bytes``, the one with the largest
    record_no is kept whole and the others refer to it.  Rows that share the
    largest number are all kept whole; a null number is smaller than any.

    Only digests are grouped.  What many records share is dealt out in sixteen
    parts, so that no task gets all copies of one payload, and payloads move
    only with their own record's number.
    """
    parts = 16
    keyed = records.select(
        F.struct(*[c for c in records.columns if c != "refers_to"]).alias("row"),
        F.coalesce(F.col("record_no"), F.lit(-(1 << 63))).alias("no"),
        F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256)).alias("same"))
    long_ones = keyed.where(F.col("same").isNotNull()).select(
        "no", "same", F.col("row.record_id").alias("id"),
        F.pmod(F.xxhash64("no"), F.lit(parts)).alias("part"))
    kept = (long_ones.groupBy("same").agg(
        F.max(F.struct("no", "id")).alias("kept"), F.min("no").alias("least"))
        .where(F.col("least") < F.col("kept.no"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast(
            "array<bigint>"))))
    copies = long_ones.join(kept, ["same", "part"]).where(F.col("no") < F.col("kept.no")).select(
        "no", "same", F.col("kept.id").alias("refers_to")).distinct()
    return keyed.join(copies, ["no", "same"], "left").select("row.*", "refers_to")


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives and list them from there.

    Returns page_id, payload_bytes, payload_digest, record_type (response or
    revisit), refers_to (page_id of the response that holds the payload) and
    problem.  A null html is an empty payload; pages without an id are listed
    with a null page_id.  ``path`` must be a new folder.
    """
    spark, prefix = pages.sparkSession, "urn:page:"
    register(spark)
    records = pages.select(
        F.col("page_id").cast("long").alias("record_no"),
        F.concat(F.lit(prefix), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
        .alias("record_id"), F.col("url").alias("target_uri"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    mark_revisits(records).write.format("warc").mode("append").save(path)

    def page(record_id: str) -> Column:
        return F.expr(f"try_cast(substring({record_id}, {len(prefix) + 1}) AS bigint)")
    return spark.read.format("warc").schema(
        "record_id string, record_type string, refers_to string, payload_bytes long, "
        "payload_digest string, problem string").load(path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")
