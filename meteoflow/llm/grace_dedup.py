"""Exact duplicates by Grace hash partitioning.

Records are partitioned by a hash of their content into shuffle files, and buckets
that are too large are partitioned again by further hash bits, until each bucket
fits an open-addressing table in one task. The table compares complete contents.
Copies that meet in one input batch travel as one record. Where copies of one text still
overfill a bucket, they are solved in parts, and one record of each part meets the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.work import released, stored

# Bytes of content that one bucket may hold.
BUCKET_BYTES = 16 * 2**20
# Records of an overfull bucket that are solved together, at least.
PART_RECORDS = 8
# Hash bits added when a bucket is partitioned again.
SPLIT_BITS = 4


class ContentTable:
    """Open-addressing hash table from complete contents to numbered groups."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []

    def group(self, hashed: int, content: bytes) -> int:
        """Number of the group of ``content``; a new one if no equal content was seen."""
        mask = len(self.slots) - 1
        at = hashed & mask
        while (found := self.slots[at]) >= 0:
            if self.hashes[found] == hashed and self.contents[found] == content:
                return found
            at = (at + 1) & mask
        self.slots[at] = len(self.contents)
        self.hashes.append(hashed)
        self.contents.append(content)
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return len(self.contents) - 1

    def _grow(self) -> None:
        mask = 2 * len(self.slots) - 1
        self.slots = [-1] * (mask + 1)
        for number, hashed in enumerate(self.hashes):
            at = hashed & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = number


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Normalise texts; of equal texts in a batch, only the first record carries the content."""
    record = TaskContext.get().partitionId() << 40
    for batch in batches:
        seen: dict[bytes, int] = {}
        records, hashes, digests, contents = [], [], [], []
        for text in batch["text"]:
            content = text.encode("utf-8", "surrogatepass").lower() if text else b""
            lead = seen.get(content)
            if lead is None:
                digest = hashlib.sha256(content).digest()
                lead = seen[content] = len(contents)
                contents.append(content)
            else:
                digest = digests[lead]
                contents.append(None)
            records.append(record + lead)
            digests.append(digest)
            hashes.append(int.from_bytes(digest[:8], "big", signed=True))
        record += len(contents)
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "record": records,
                "hash": hashes,
                "text_sha256": [d.hex() for d in digests],
                "content": contents,
            }
        )


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups of equal content, bucket by bucket; rows come sorted by bucket."""
    bucket, table = None, ContentTable()  # of the rows with equal bits, prefix and part
    records: list[int] = []
    groups: list[int] = []

    def solved() -> pd.DataFrame:
        firsts: dict[int, int] = {}
        for record, group in zip(records, groups, strict=True):
            firsts.setdefault(group, record)
        return pd.DataFrame({"record": records, "group": [firsts[g] for g in groups]}, dtype="int64")

    for batch in batches:
        keys = zip(batch["bits"], batch["prefix"], batch["part"], strict=True)
        for key, record, hashed, content in zip(keys, batch["record"], batch["hash"], batch["content"], strict=True):
            if key != bucket:
                if records:
                    yield solved()
                bucket, table, records, groups = key, ContentTable(), [], []
            records.append(record)
            groups.append(table.group(hashed, content))
    if records:
        yield solved()


def _bucketed(records: DataFrame, bucket_bytes: int) -> DataFrame:
    """Give each record a bucket: the first ``bits`` bits of its hash, as many as needed.

    Buckets over ``bucket_bytes`` that hold several hashes are partitioned again.
    """
    total = records.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    start = max(1, (4 * total // bucket_bytes).bit_length())
    prefix = F.expr("shiftrightunsigned(hash, 64 - bits)")
    records = records.withColumn("bits", F.lit(start)).withColumn("prefix", prefix)
    while True:
        large = (
            records.groupBy("bits", "prefix")
            .agg(F.sum("bytes").alias("bytes"), (F.min("hash") < F.max("hash")).alias("mixed"))
            .where((F.col("bytes") > bucket_bytes) & F.col("mixed") & (F.col("bits") <= 64 - SPLIT_BITS))
            .select("bits", "prefix", F.lit(SPLIT_BITS).alias("more"))
        )
        if large.isEmpty():
            return records
        records = stored(
            records.join(large, ["bits", "prefix"], "left")
            .withColumn("bits", F.col("bits") + F.coalesce("more", F.lit(0)))
            .withColumn("prefix", prefix)
            .drop("more"),
            "dedup-buckets",
        )


def in_parts(buckets: DataFrame, bucket_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Number the parts in which each bucket is solved, and list the buckets with several.

    Only buckets full of copies of one text are still over ``bucket_bytes`` here.
    """
    enough = F.least(F.ceil(F.col("size") / bucket_bytes), F.ceil(F.col("n") / PART_RECORDS))
    overfull = stored(
        buckets.groupBy("bits", "prefix")
        .agg(F.sum("bytes").alias("size"), F.count("*").alias("n"))
        .select("bits", "prefix", enough.alias("parts"))
        .where("parts > 1"),
        "dedup-overfull",
    )
    part = F.coalesce(F.pmod(F.xxhash64("record"), "parts"), F.lit(0).cast("long"))
    return buckets.join(overfull, ["bits", "prefix"], "left").withColumn("part", part).drop("parts"), overfull


def _groups(buckets: DataFrame, bucket_bytes: int) -> DataFrame:
    """The group of each record, named by one of its records."""
    parted, overfull = in_parts(buckets, bucket_bytes)
    solved = stored(
        parted.select("bits", "prefix", "part", "record", "hash", "content")
        .repartition("bits", "prefix", "part")
        .sortWithinPartitions("bits", "prefix", "part")
        .mapInPandas(released(_solve), "record long, group long"),
        "dedup-groups",
    )
    if overfull.isEmpty():
        return solved
    # One record of each part and text meets those of the other parts.
    met = buckets.join(overfull.select("bits", "prefix"), ["bits", "prefix"], "left_semi").join(
        solved.where("record = group").select("record"), "record", "left_semi"
    )
    whole = _groups(stored(met, "dedup-parts"), bucket_bytes).toDF("group", "whole")
    return stored(
        solved.join(whole, "group", "left").select("record", F.coalesce("whole", "group").alias("group")), "dedup-groups"
    )


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group rows whose texts are identical after lower-casing A-Z.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text). Null texts equal
    empty ones. If the largest id itself is repeated, all rows with it are marked kept; a
    group without any id keeps nothing and has a null ``keep_id``. An empty table gives an
    empty result.
    """
    combined = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
            released(_combine),
            f"doc_id {docs.schema[doc_id].dataType.simpleString()}, record long, hash long, "
            "text_sha256 string, content binary",
        ),
        "dedup-records",
    )
    leads = combined.where(F.col("content").isNotNull())
    buckets = _bucketed(
        leads.select("record", "hash", "content", F.octet_length("content").alias("bytes")), bucket_bytes
    )
    solved = _groups(buckets, bucket_bytes)
    # Records first sum up their own rows, so the rows of a large group meet as few sums.
    sums = combined.groupBy("record").agg(F.max("doc_id").alias("top"), F.count("*").alias("n"))
    groups = (
        solved.join(sums, "record")
        .groupBy("group")
        .agg(F.max("top").alias("keep_id"), F.sum("n").alias("group_size"))
    )
    return (
        combined.select("doc_id", "record", "text_sha256")
        .join(solved.join(groups, "group"), "record")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
            "text_sha256",
        )
    )
