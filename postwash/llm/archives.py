"""Legacy web archives (ARC) converted to WARC.

An ARC file starts with a version block whose lines name the fields of the
header line before every record; versions 1 and 2 have different fields.  A
record's length is declared there, and its bytes follow.  The converter gives
each record what WARC asks for: a type, an identifier, a date and digests.  Of
records with equal payloads the first keeps its payload and the others become
revisits that refer to it.

Archives are read as whole files, one at a time in a task, and written as the
rows of a partition; files stay below 2 GB.  They are compressed with gzip.
"""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_RECORD = ("record_id string, url string, date string, ip string, http boolean, rank long, digest string, "
           "head binary, payload binary")


def _unzipped(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _headers(lines: bytes) -> dict[str, str]:
    """Names in lower case, values without white space around them."""
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace")
            for name, _, value in pairs}


def _number(text: str | None) -> int | None:
    return int(text) if text and text.lstrip("-").isdigit() else None


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """(header fields, offset, block) of each record after the version block.

    The fields come from the version block's last line; without one, from version 1.
    """
    names = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    at = 0
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            break
        line = data[at:end].decode("utf-8", "replace").strip()
        if not line:
            at = end + 1
            continue
        values = line.split(" ")
        length = int(values[-1])
        block = data[end + 1:end + 1 + length]
        if values[0].startswith("filedesc:"):
            names = block.decode("utf-8", "replace").strip().split("\n")[1].split(" ")
        else:
            yield dict(zip(names, values)), at, block
        at = end + 1 + length


def _arc_rows(batches: Iterable[pa.RecordBatch], order: str, schema: pa.Schema,
              payloads: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            name, rows, held = path.as_py().rsplit("/", 1)[-1], [], 0
            for fields, offset, block in arc_records(_unzipped(content.as_py())):
                http = block.startswith(b"HTTP/")
                head, gap, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                date = fields["Archive-date"].ljust(14, "0")
                rows.append((f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{name}#{offset}')}>", fields["URL"],
                             f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
                             fields["IP-address"], http, _number(_headers(head).get(order.lower())),
                             digest(payload), head + gap, zlib.compress(payload, 1) if payloads else None))
                held += len(block)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                     schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                 schema=schema)


def _warc(version: list[tuple[str, str | None]], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in version if value is not None]
    return "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", ""]).encode(
        "utf-8", "surrogatepass") + block


def _warc_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One WARC record for each row, after a warcinfo record."""
    first = True
    for batch in batches:
        records = []
        for row in batch.to_pylist():
            if first:
                first = False
                records.append(_warc([
                    ("WARC-Type", "warcinfo"), ("WARC-Date", row["date"]),
                    ("WARC-Record-ID", f"<urn:uuid:{uuid5(NAMESPACE_URL, row['record_id'] + 'info')}>"),
                    ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.0\r\n"))
            revisit = row["refers_to"] is not None
            block = row["head"] if revisit else row["head"] + zlib.decompress(row["payload"])
            records.append(_warc([
                ("WARC-Type", "revisit" if revisit else "response" if row["http"] else "resource"),
                ("WARC-Record-ID", row["record_id"]), ("WARC-Date", row["date"]),
                ("WARC-Target-URI", row["url"]), ("WARC-IP-Address", row["ip"]),
                ("WARC-Refers-To", row["refers_to"]), ("WARC-Profile", _REVISIT if revisit else None),
                ("WARC-Payload-Digest", f"sha1:{row['digest']}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
                ("Content-Type", "application/http; msgtype=response" if row["http"] else None)], block))
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])


def write_archive(records: DataFrame, path: str, between: str) -> None:
    """Write the bytes in ``value``, each followed by ``between``, a file for each partition."""
    (records.select(F.col("value").cast("string")).write
     .option("lineSep", between).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").text(path))


def convert(spark: SparkSession, arc: str, warc: str, order: str = "X-Page-Id") -> None:
    """Convert the ARC files in the folder ``arc`` to WARC files in the new folder ``warc``.

    Of records with equal payloads, that with the smallest number in the HTTP
    header ``order`` keeps it; records without one come last, by identifier.
    """
    schema = spark.createDataFrame([], _RECORD)
    arrow, struct = schema.toArrow().schema, schema.schema
    files = spark.read.format("binaryFile").load(arc).select("path", "content")
    records, heads = (files.mapInArrow(
        lambda batches, payloads=payloads: _arc_rows(batches, order, arrow, payloads), struct)
        for payloads in (True, False))
    owners = (heads.groupBy("digest").agg(
        F.min(F.struct(F.col("rank").isNull().alias("last"), "rank", "record_id"))["record_id"].alias("owner")))
    refers = F.when(F.col("owner") != F.col("record_id"), F.col("owner"))
    write_archive(records.join(owners, "digest").withColumn("refers_to", refers).drop("owner", "rank")
                  .mapInArrow(_warc_rows, "value binary"), warc, "\r\n\r\n")


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record, by declared lengths."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        fields = _headers(data[start:end])
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4:at]


def _catalogue_rows(batches: Iterable[pa.RecordBatch], order: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for fields, block in warc_records(_unzipped(content.as_py())):
                kind = fields["warc-type"]
                if kind == "warcinfo":
                    continue
                http = "content-type" in fields
                head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                whole = kind != "revisit"
                rows.append((fields["warc-record-id"], _number(_headers(head).get(order.lower())), kind,
                             len(payload) if whole else None,
                             digest(payload) if whole else fields["warc-payload-digest"].removeprefix("sha1:"),
                             fields.get("warc-refers-to")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)], names)


def catalogue(spark: SparkSession, warc: str, order: str = "X-Page-Id") -> DataFrame:
    """The records of the WARC files in a folder, read back.

    Returns number (the HTTP header ``order``), payload_bytes, payload_digest,
    record_type and refers_to (the number of the record that a revisit refers
    to).  Sizes and digests are those of full payloads, computed from the bytes
    read; a revisit has those of the record it refers to.
    """
    schema = spark.createDataFrame([], "record_id string, number long, record_type string, payload_bytes long, "
                                       "payload_digest string, refers_to string").schema
    found = (spark.read.format("binaryFile").load(warc).select("content")
             .mapInArrow(lambda batches: _catalogue_rows(batches, order, schema.names), schema))
    whole = found.where(F.col("refers_to").isNull()).select(
        F.col("record_id").alias("owner"), F.col("number").alias("owner_number"),
        F.col("payload_bytes").alias("owner_bytes"))
    return (found.join(whole, found["refers_to"] == whole["owner"], "left").select(
        "number", F.coalesce("payload_bytes", "owner_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", F.col("owner_number").alias("refers_to")))
