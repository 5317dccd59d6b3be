"""Byte-level BPE: encode whole texts, long ones in overlapping chunks, and decode ids.

A long text is cut into chunks that overlap. Chunks are split into pre-tokens in
parallel; from the first boundary that two neighbours share, both see the same
pre-tokens, so the text can be cut there. The pieces are encoded independently and
their ids are joined. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.work import stored

# Pre-tokens of byte-level vocabularies: contractions, letters, digits, symbols, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 65_536, 2_048
# Characters after a pre-token that its end can depend on.
LOOKAHEAD = 3


@cache
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encode(ranks_file: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoding(ranks_file).encode_ordinary
        for batch in batches:
            ids = [np.array(encode(text), "<u4").tobytes() for text in batch["text"]]
            yield batch.drop(columns="text").assign(ids=ids)

    return run


def boundaries(text: str, at: int, ends_text: bool) -> np.ndarray:
    """Ends of the pre-tokens of a chunk that starts at position ``at`` of its text.

    Ends that could change with the characters after the chunk are left out. So are ends
    in white space: how it splits depends on what follows, which a piece cut there lacks.
    """
    found = (m.end() for m in regex.finditer(PATTERN, text))
    ends = np.array([end for end in found if not text[end - 1].isspace()], np.int64)
    return at + (ends if ends_text else ends[ends <= len(text) - LOOKAHEAD])


def _boundaries(chunk: int, overlap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            heads, tails = [], []
            for number, text, last in zip(batch["chunk"], batch["text"], batch["last"], strict=True):
                ends = boundaries(text, number * chunk, last)
                heads.append(ends[ends <= number * chunk + overlap])
                tails.append(ends[ends >= (number + 1) * chunk])
            yield batch[["row", "chunk"]].assign(head=heads, tail=tails)

    return run


def _long_ids(texts: DataFrame, ranks_file: str, chunk: int, overlap: int) -> DataFrame:
    """Ids of long texts (``row``, ``text``), joined from pieces."""
    last = F.floor((F.length("text") - 1) / chunk)
    chunks = texts.select(
        "row", "text", last.alias("chunks"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("chunk")
    ).select(
        "row", "chunk", (F.col("chunk") == F.col("chunks")).alias("last"),
        F.col("text").substr(F.col("chunk").cast("int") * chunk + 1, F.lit(chunk + overlap)).alias("text"),
    )
    ends = chunks.repartition("row", "chunk").mapInPandas(
        _boundaries(chunk, overlap), "row long, chunk long, head array<long>, tail array<long>"
    )
    in_order = Window.partitionBy("row").orderBy("chunk")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = F.array_min(F.array_intersect("tail", F.lead("head").over(in_order)))
    # A boundary is known to be right while all neighbours before it met; where two never
    # meet (one endless word or gap), the text stays in one piece from the last cut on.
    cuts = (
        ends.withColumn("cut", shared)
        .withColumn("met", F.min(F.col("cut").isNotNull()).over(so_far))
        .where("met")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("cut")).alias("cuts"))
    )
    zero = F.array(F.lit(0).cast("long"))
    pieces = (
        texts.join(cuts, "row", "left")
        .withColumn("cuts", F.coalesce("cuts", zero.cast("array<long>")))
        .withColumn("starts", F.array_distinct(F.concat(zero, "cuts")))
        .select("row", "text", "starts", F.posexplode("starts").alias("piece", "start"))
        .withColumn("stop", F.coalesce(F.get("starts", F.col("piece") + 1), F.length("text").cast("long")))
        .select(
            "row", "piece",
            F.col("text").substr(F.col("start").cast("int") + 1, (F.col("stop") - F.col("start")).cast("int")).alias("text"),
        )
    )
    encoded = pieces.repartition("row", "piece").mapInPandas(_encode(ranks_file), "row long, piece int, ids binary")
    in_turn = F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda x: x["ids"].cast("string"))
    return encoded.groupBy("row").agg(F.array_join(in_turn, "").cast("binary").alias("ids"))


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """Encode every whole text: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit).

    Null and empty texts have no ids. Repeated rows stay, and an empty table gives an
    empty result. No special tokens are added; their names in a text are ordinary text.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= chunk).mapInPandas(_encode(ranks_file), f"doc_id {id_type}, ids binary")
    long = stored(
        texts.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "long-texts"
    )
    joined = _long_ids(long.select("row", "text"), ranks_file, chunk, overlap)
    return short.unionByName(long.select("doc_id", "row").join(joined, "row").select("doc_id", "ids"))


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks_file)
        for batch in batches:
            decoded = [encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in batch["ids"]]
            yield batch.assign(decoded=decoded)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInPandas(run, f"{schema}, decoded binary")
