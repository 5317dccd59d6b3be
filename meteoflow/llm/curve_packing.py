"""Pack documents into training sequences in the order of a space-filling curve.

Each document's hashed token counts are projected to a few dimensions. The point's
place on a Hilbert curve is the sort key, so neighbours in the order have similar
vocabulary. The ordered token stream is cut into sequences of fixed length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.work import released, stored
from meteoflow.llm.words import WordEncoder, largest_id

# Width of the hashed token counts, dimensions they are projected to, bits of each.
HASHED, DIMENSIONS, BITS = 1024, 4, 12
# Bytes of token ids that one task packs, about.
PARTITION_BYTES = 32 * 2**20


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (unsigned, ``bits`` bits each)."""
    x = cells.T.astype(np.int64).copy()
    dims = len(x)
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for i in range(dims):
            flip = (x[i] & step) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    step = 1 << (bits - 1)
    while step > 1:
        turn = np.where(x[-1] & step, turn ^ (step - 1), turn)
        step >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


def _projection() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((HASHED, DIMENSIONS))


def curve_keys(token_ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given as arrays of token ids."""
    if not token_ids:
        return np.zeros(0, np.int64)
    counts = np.stack(
        [np.bincount((ids * np.uint32(2654435761)) >> np.uint32(22), minlength=HASHED) for ids in token_ids]
    )
    vectors = np.sqrt(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    points = vectors @ _projection()
    cells = np.clip((points + 4) / 8 * 2**BITS, 0, 2**BITS - 1).astype(np.int64)
    return hilbert_keys(cells, BITS)


def _tokenise(tokenizer_file: str, end_id: int, stored_as: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at : at + 512]
                ids = [encoder.encode(text or "") + end for text in part["text"]]
                arrays = [np.frombuffer(x, "<u4") for x in ids]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "curve": curve_keys(arrays),
                        "ids": [x.astype(stored_as).tobytes() for x in arrays],
                    }
                )

    return run


def _pack(length: int, stored_as: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40
        open_pieces: list[tuple] = []  # of the sequence being filled: doc_id, start, ids, doc_tokens
        filled = 0
        for batch in batches:
            out: list[tuple] = []
            for doc_id, raw in zip(batch["doc_id"], batch["ids"], strict=True):
                ids = np.frombuffer(raw, stored_as).astype("<u4")
                start = 0
                while start < len(ids):
                    piece = ids[start : start + length - filled]
                    open_pieces.append((doc_id, start, piece, len(ids)))
                    start += len(piece)
                    filled += len(piece)
                    if filled == length:
                        out += _placed(open_pieces, sequence)
                        sequence, open_pieces, filled = sequence + 1, [], 0
            yield _frame(out)
        out = []
        # The rest becomes sequences whose lengths are powers of two: none needs padding.
        while filled:
            size = 1 << (filled.bit_length() - 1)
            taken, open_pieces = _split(open_pieces, size)
            out += _placed(taken, sequence)
            sequence, filled = sequence + 1, filled - size
        yield _frame(out)

    return run


def _split(pieces: list[tuple], size: int) -> tuple[list[tuple], list[tuple]]:
    """The first ``size`` tokens of ``pieces``, and the rest."""
    first, rest = [], []
    for doc_id, start, ids, total in pieces:
        if size:
            first.append((doc_id, start, ids[:size], total))
        if len(ids) > size:
            rest.append((doc_id, start + size, ids[size:], total))
        size -= min(size, len(ids))
    return first, rest


def _placed(pieces: list[tuple], sequence: int) -> list[tuple]:
    rows, offset = [], 0
    for doc_id, start, ids, total in pieces:
        rows.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
        offset += len(ids)
    return rows


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(
        rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``sequence_length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Each document ends with ``end_id``. A sequence is full, or
    its length is a power of two; only the last ones of a task are short.

    Null and empty texts hold ``end_id`` alone. Repeated rows are packed each for itself,
    and an empty table gives an empty result.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    # Stored ids take two bytes each where the vocabulary allows it.
    stored_as = "<u2" if max(largest_id(tokenizer_file), end_id) < 2**16 else "<u4"
    tokens = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
            released(_tokenise(tokenizer_file, end_id, stored_as)), f"doc_id {id_type}, curve long, ids binary"
        ),
        "packing-tokens",
    )
    size = tokens.agg(F.coalesce(F.sum(F.octet_length("ids")), F.lit(0))).first()[0]
    # The id is part of the sort key, so copies of one text can be cut between tasks.
    order = ("curve", "doc_id")
    return (
        tokens.repartitionByRange(size // PARTITION_BYTES + 1, *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "ids")
        .mapInPandas(
            _pack(sequence_length, stored_as),
            f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
            "sequence_id long, offset long",
        )
    )
