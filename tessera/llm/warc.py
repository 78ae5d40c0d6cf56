"""WARC archives of pages: written as one gzip member per record, and read back in sequence.

Spark's text sink writes the archives, because it puts bytes into any shared store under
Spark's commit protocol.  It ends each row with one byte; a gzip member under 16 MiB ends with a
zero byte, so each row leaves that byte to the sink.  A longer record is followed by an empty
member, which readers skip.

The reader inflates member after member, takes each record's block by its content length, and
checks block and payload digests.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import hand_over

#: Bytes that are inflated at once; what follows a record in its last piece is copied, so pieces are small.
CHUNK = 1 << 14
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record that names the page that has it."""
    digest = sha1_base32(payload)
    block = _HTTP % len(payload) + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "urn:none").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def read_members(archive: bytes) -> Iterator[bytes]:
    """The contents of each gzip member, inflated piece by piece."""
    view, at = memoryview(archive), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            piece = view[at : at + CHUNK]
            if not piece:
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(parts)


def _page(field: str | None) -> int | None:
    number = (field or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_record(record: bytes) -> tuple:
    """The fields of ``RECORD``; raises ``ValueError`` where a length or digest is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    block = rest[:length]
    if not version.startswith("WARC/") or len(block) < length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"bad framing in {fields.get('WARC-Record-ID')}")
    if fields["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}":
        raise ValueError(f"bad block digest in {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or sha1_base32(payload) != digest):
        raise ValueError(f"bad payload in {fields['WARC-Record-ID']}")
    body = payload if kind == "response" else None
    return _page(fields["WARC-Record-ID"]), size, digest, kind, _page(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"], body


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    markup: str = "html",
    least_revisit: int = 0,
    date: str = "2000-01-01T00:00:00Z",
    records_per_file: int = 2_000,
) -> None:
    """Write a record for each row of ``pages`` to archives in the folder ``path``.

    The payload is the page in UTF-8, nothing for a null page.  Of pages with equal payloads of
    at least ``least_revisit`` bytes, the one with the largest id gets the payload and the others
    refer to it; pages without an id always get theirs.
    """
    hand_over(pages.sparkSession, 200)
    body = F.coalesce(F.col(markup).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    holders = pages.where(F.length("payload") >= least_revisit).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    rows = pages.join(holders.where("n > 1").drop("n"), "digest", "left")
    refers = F.when(F.col("page_id") != F.col("holder"), F.col("holder"))

    @F.pandas_udf("binary")
    def record(ids: pd.Series, urls: pd.Series, payloads: pd.Series, holders: pd.Series) -> pd.Series:
        rows = []
        for number, address, payload, holder in zip(ids, urls, payloads, holders, strict=True):
            number, holder = (None if pd.isna(x) else int(x) for x in (number, holder))
            member = gzip_member(build_record(number, address, payload, holder, date))
            rows.append((member if member[-1] == 0 else member + gzip_member(b""))[:-1])
        return pd.Series(rows, dtype="object")

    members = rows.select(record("page_id", "url", "payload", refers).cast("string").alias("value"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``, with the columns of ``RECORD``.

    ``payload_bytes`` and ``payload_digest`` are those of the whole payload, for revisits too.
    Without ``payloads``, these are checked but not returned.
    """

    def records(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for part in parts:
            for archive in part["content"]:
                rows = (read_record(member) for member in read_members(archive) if member)
                table = pd.DataFrame([row if payloads else (*row[:-1], None) for row in rows], columns=names)
                yield table.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(records, RECORD)
