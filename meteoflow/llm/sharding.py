"""Assign rows to shards by jump consistent hashing, with column functions only.

A row jumps from shard to shard: from shard ``b`` the next candidate is
``floor((b + 1) / r)``, where ``r`` in (0, 1] is drawn from the hash of the key and
``b``. The last candidate below the shard count is the row's shard. No table of
ring positions is kept, and appending one shard moves only the rows it takes in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.work import stored

# Bytes counted for each row beside its text.
ROW_OVERHEAD = 16
# Jumps made before looking again whether a row has settled; about ln(shards) are needed.
JUMPS = 24
# Rows that one task numbers, about.
ROWS_PER_BLOCK = 250_000


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` among ``shards`` shards numbered from 0. A null key is a key like others."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(2**53))
        moved = F.struct(
            state["next"].alias("shard"),
            F.least(F.floor((state["next"] + 1) / unit), F.lit(shards)).cast("long").alias("next"),
        )
        return F.when(state["next"] < shards, moved).otherwise(state)

    def jumps(state: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), state, jump)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Every jump moves up by one shard at least, so `shards` jumps always settle a row;
    # the second pass has work only for the rare rows that the first leaves open.
    settled = F.transform(
        F.array(jumps(start, min(JUMPS, shards))),
        lambda s: F.when(s["next"] < shards, jumps(s, shards)).otherwise(s),
    )
    return settled[0]["shard"].cast("int")


def shard_rows(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and position of every row of ``docs``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``law`` (always ``key``: id and shard count decide), ``shard``, ``slot`` (position in
    the shard, without gaps from 0) and ``grown_shard`` (shard with one more shard).

    Null texts count as empty. Rows that repeat an id share its shard and get slots of
    their own; null ids share one shard. An empty table gives an empty result.
    """
    key = F.col(doc_id)
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = stored(
        docs.select(
            key.alias("doc_id"),
            (F.octet_length(content) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.lit("key").alias("law"),
            jump_shard(key, shards).alias("shard"),
            jump_shard(key, shards + 1).alias("grown_shard"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shards",
    )
    # A shard's rows are numbered in blocks, so that no task holds a whole shard:
    # a block starts at the number of rows in the blocks before it.
    blocks = placed.count() // (ROWS_PER_BLOCK * shards) + 1
    placed = placed.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    in_order = Window.partitionBy("shard").orderBy("block")
    starts = (
        placed.groupBy("shard", "block")
        .count()
        .select("shard", "block", (F.sum("count").over(in_order) - F.col("count")).alias("start"))
    )
    within = Window.partitionBy("shard", "block").orderBy("row")
    return (
        placed.withColumn("at", F.row_number().over(within) - 1)
        .join(starts, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", "law", "shard",
            (F.col("start") + F.col("at")).cast("long").alias("slot"), "grown_shard",
        )
    )
