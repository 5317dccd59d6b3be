"""Write pages as WARC archives and read such archives back record by record.

Every record is a gzip member of its own. Archives are written by Spark's text writer,
so they land in any file system Spark knows, whole or not at all: a member's last byte
is zero (the top byte of its length) and is supplied by the writer's line separator.
Members of 16 MB and more end otherwise; there the separator is zero padding, which
gzip readers skip between members.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads from this size on are stored once; later copies refer to the first.
SHARED_FROM_BYTES = 100
# Packed size from which on a task begins another archive; readers hold one archive at a time.
ARCHIVE_BYTES = 64 * 2**20
READ_BYTES = 64 * 1024
BLANK = b"\r\n\r\n"


class Record(NamedTuple):
    """One record: its named fields, its HTTP header fields and its payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def record_member(fields: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    plain = head.encode() + f"Content-Length: {len(block)}".encode() + BLANK + block + BLANK
    return packer.compress(plain) + packer.flush()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {p[0].strip().lower(): p[1].strip() for p in pairs if len(p) == 2}


def _record(plain: bytes) -> Record:
    """Frame an unpacked member by its content length and verify its payload digest."""
    head, found, rest = plain.partition(BLANK)
    fields = _fields(head)
    length = int(fields.get("content-length", -1))
    if not found or not head.startswith(b"WARC/") or rest[length:] != BLANK or length < 0:
        raise ValueError("a record is not framed by its content length")
    http, _, payload = rest[:length].partition(BLANK)
    if fields["warc-type"] == "response":
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        if fields.get("warc-payload-digest", digest) != digest:
            raise ValueError(f"the payload of {fields.get('warc-record-id')} does not match its digest")
    return Record(fields, _fields(http), payload)


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Read an archive given as consecutive chunks of bytes, one gzip member at a time."""
    member, plain = None, []
    for chunk in chunks:
        while chunk:
            if member is None:
                chunk = chunk.lstrip(b"\0")
                if not chunk:
                    break
                member, plain = zlib.decompressobj(31), []
            plain.append(member.decompress(chunk))
            chunk = member.unused_data
            if member.eof:
                yield _record(b"".join(plain))
                member = None
    if member is not None:
        raise ValueError("the archive ends within a record")


def _write_members(written_at: str, archive_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = size = 0
        for batch in batches:
            members, archives = [], []
            for page, url, payload, digest, first in zip(
                batch["page_id"], batch["url"], batch["payload"], batch["digest"], batch["refers_to"], strict=True
            ):
                fields = {
                    "WARC-Type": "revisit" if first else "response",
                    "WARC-Record-ID": f"<urn:page:{page or ''}>",
                    "WARC-Date": written_at,
                    "WARC-Payload-Digest": f"sha256:{digest}",
                    "Content-Type": "application/http; msgtype=response",
                }
                if url:
                    fields["WARC-Target-URI"] = re.sub(r"\s", "%20", url)
                if first:
                    fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": REVISIT_PROFILE}
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
                member = record_member(fields, http.encode() + BLANK + (b"" if first else payload))
                members.append(member[:-1] if member[-1] == 0 else member)
                if size and size + len(member) > archive_bytes:
                    archive, size = archive + 1, 0
                archives.append(archive)
                size += len(member)
            yield pd.DataFrame({"archive": archives, "member": members})

    return run


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` into archives below ``folder``.

    Of equal payloads of at least 100 bytes, the page with the smallest id is stored as
    ``response``; the others are ``revisit`` records that refer to it. Null pages have an
    empty payload, and rows without an id are written with an empty one. Repeated rows
    (same id and payload) are each stored as the row they repeat. An empty table gives no
    archive. No archive exceeds ``archive_bytes``, except one that holds a single larger record.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    first = (
        rows.where(F.octet_length("payload") >= SHARED_FROM_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null")
        .select("digest", "first")
    )
    members = (
        rows.join(first, "digest", "left")
        .select(
            F.col("page_id").cast("string").alias("page_id"), "url", "payload", "digest",
            F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to"),
        )
        .mapInPandas(_write_members(f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}", archive_bytes), "archive int, member binary")
    )
    (
        members.select("archive", F.col("member").cast("string"))
        .write.option("lineSep", "\0")
        .partitionBy("archive")
        .text(folder)
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all archives below ``folder``: one row per record.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and, if asked for, ``payload`` (null for revisits). Damaged records raise.
    A folder without archives gives an empty result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                chunks = (archive[at : at + READ_BYTES] for at in range(0, len(archive), READ_BYTES))
                for record in read_records(chunks):
                    fields = record.fields
                    kind = fields["warc-type"]
                    row = (
                        _page(fields["warc-record-id"]),
                        fields.get("warc-target-uri"),
                        int(record.http["content-length"]),
                        fields["warc-payload-digest"].removeprefix("sha256:"),
                        kind,
                        _page(fields.get("warc-refers-to", "")),
                    )
                    rows.append((*row, record.payload if kind == "response" else None) if payloads else row)
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    columns = [x.split()[0] for x in schema.split(", ")] + ["payload"] * payloads
    archives = spark.read.format("binaryFile").load(folder).select("content")
    return archives.mapInPandas(run, schema + ", payload binary" * payloads)


def _page(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None
