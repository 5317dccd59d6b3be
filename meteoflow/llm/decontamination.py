"""Find passages of benchmark items in documents with a prefix-filtered join.

Each item is cut into windows of consecutive words. A document that holds a window holds
all of its word pairs, so it is enough to join on one of them: the pairs are ordered by
how rare they are in the corpus, and the rarest one is the window's prefix. Where the
prefix occurs, its place in the window fixes where the window would start; what would
reach over an end of the document is dropped, the rest is compared word by word.

Windows are sent to the tasks in blocks of bounded size, so the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meteoflow.llm.terms import LOWER, UPPER, WORD_PATTERN, numbered, plain_words, text_starts
from meteoflow.llm.work import stored

WINDOW_WORDS = 10
# Windows (once for each item that has them) that are sent to the tasks at a time.
BLOCK_WINDOWS = 200_000
# Texts that a task looks through at a time.
TEXTS = 512
NO_KEY = np.iinfo(np.int64).max


class Windows:
    """A block of windows with their words as numbers, and an index by prefix."""

    def __init__(self, rows: list[Row]):
        self.items: dict[tuple[str, ...], list[str]] = {}
        for row in rows:
            self.items.setdefault(tuple(row["window"]), []).append(row["item"])
        self.windows = list(self.items)
        self.vocabulary: dict[bytes, int] = {}
        self.lengths = np.array([len(w) for w in self.windows])
        self.words = np.full((len(self.windows), max(2, self.lengths.max())), -2, np.int32)
        for at, window in enumerate(self.windows):
            self.words[at, : len(window)] = [
                self.vocabulary.setdefault(word.encode(), len(self.vocabulary)) for word in window
            ]
        # The key of each pair; a window of one word has that word alone, with a key below zero.
        first, second = self.words[:, :-1].astype(np.int64), self.words[:, 1:]
        self.keys = np.where(second >= 0, first * len(self.vocabulary) + second, NO_KEY)
        alone = self.lengths == 1
        self.keys[alone, 0] = -1 - first[alone, 0]
        self.single_words = bool(alone.any())
        self.shingles = np.unique(self.keys[self.keys < NO_KEY])

    def choose_prefixes(self, occurrences: np.ndarray) -> None:
        """Take the rarest shingle of each window, given how often each of ``shingles`` occurs."""
        # Past the end of a short window, the place after the last shingle is never the rarest.
        offsets = np.append(occurrences, NO_KEY)[np.searchsorted(self.shingles, self.keys)].argmin(axis=1)
        prefixes = self.keys[np.arange(len(self.keys)), offsets]
        self.order = np.argsort(prefixes, kind="stable")
        self.prefixes, self.offsets = prefixes[self.order], offsets[self.order]

    def shingles_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys and places of the shingles of numbered texts that consist of known words."""
        places = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        keys = ids[places].astype(np.int64) * len(self.vocabulary) + ids[places + 1]
        if self.single_words:
            alone = np.flatnonzero(ids >= 0)
            places, keys = np.concatenate([places, alone]), np.concatenate([keys, -1 - ids[alone].astype(np.int64)])
        return keys, places

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in numbered texts: their starts and their numbers."""
        keys, places = self.shingles_of(ids)
        first = np.searchsorted(self.prefixes, keys, "left")
        found = first < len(self.prefixes)
        found[found] = self.prefixes[first[found]] == keys[found]
        keys, places, first = keys[found], places[found], first[found]
        matches = np.searchsorted(self.prefixes, keys, "right") - first
        entry = np.repeat(first - np.cumsum(matches) + matches, matches) + np.arange(matches.sum())
        window, start = self.order[entry], np.repeat(places, matches) - self.offsets[entry]
        inside = (start >= 0) & (start + self.lengths[window] <= len(ids))
        window, start = window[inside], start[inside]
        for at in range(self.words.shape[1]):
            word = self.words[window, at]
            same = (word == -2) | (ids[np.minimum(start + at, len(ids) - 1)] == word)
            window, start = window[same], start[same]
        return start, window


def item_windows(items: DataFrame, item_id: str, text: str, window_words: int) -> DataFrame:
    """Distinct windows of every item: ``item`` (its id as text) and ``window`` (its words)."""
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD_PATTERN), F.lit(0))
    cut = items.select(F.col(item_id).cast("string").alias("item"), words.alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = F.transform(starts, lambda at: F.slice("words", at, window_words))
    return cut.select("item", F.explode(windows).alias("window")).distinct()


def _count_shingles(windows: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(windows.shingles) + 1, np.int64)
        number = windows.vocabulary.get
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                texts = batch.column("text").slice(at, TEXTS).to_pylist()
                keys, _ = windows.shingles_of(numbered(map(plain_words, texts), lambda w: number(w, -1))[0])
                places = np.searchsorted(windows.shingles, keys)
                known = places < len(windows.shingles)
                known[known] = windows.shingles[places[known]] == keys[known]
                counts += np.bincount(places[known], minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["shingle", "n"])

    return run


def _find_windows(windows: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = windows.vocabulary.get
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for whole in batches:
            for at in range(0, len(whole), TEXTS):
                batch = whole.slice(at, TEXTS)
                ids, lengths = numbered(map(plain_words, batch.column("text").to_pylist()), lambda w: number(w, -1))
                begins = text_starts(lengths)
                start, window = windows.occurrences(ids)
                # Edges of the stretches that any window covers.
                depth = np.zeros(len(ids) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + windows.lengths[window], -1)
                covered = np.concatenate([[0], np.cumsum(depth) > 0]).astype(np.int8)
                edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
                spans: list[list[dict]] = [[] for _ in range(len(batch))]
                items: list[set[str]] = [set() for _ in range(len(batch))]
                for doc, (first, stop) in zip(np.searchsorted(begins, edges[:, 0], "right") - 1, edges, strict=True):
                    spans[doc].append({"start": first - begins[doc], "stop": stop - begins[doc]})
                for doc, w in set(zip((np.searchsorted(begins, start, "right") - 1).tolist(), window.tolist(), strict=True)):
                    items[doc].update(x for x in windows.items[windows.windows[w]] if x is not None)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row"),
                        batch.column("doc_id"),
                        pa.array(lengths),
                        pa.array(spans, span),
                        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    ],
                    ["row", "doc_id", "n_words", "spans", "items"],
                )

    return run


def covered_words(spans: str = "spans"):
    """How many words the spans of a column cover together; spans may overlap."""
    state = F.struct(F.lit(0).alias("stop"), F.lit(0).alias("words"))
    return F.aggregate(
        F.array_sort(spans),
        state,
        lambda s, x: F.struct(
            F.greatest(s["stop"], x["stop"]).alias("stop"),
            (s["words"] + F.greatest(F.lit(0), x["stop"] - F.greatest(s["stop"], x["start"]))).alias("words"),
        ),
        lambda s: s["words"].cast("long"),
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Passages of ``window_words`` words that documents share with benchmark items.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` (words covered by
    windows of items, as ``start`` and ``stop`` from 0) and ``items`` (the ids of these items
    as text). An item with fewer words is one window. Words are compared after lower-casing A-Z.

    Null and empty texts have no words, on either side. Repeated documents each get a row,
    repeated items count once, and items without an id are found but not named. Without
    items, no document has a span; an empty table of documents gives an empty result.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")
    )
    entries = stored(item_windows(items, item_id, item_text, window_words), "item-windows")
    blocks = -(-entries.count() // block_windows)
    if blocks > 1:  # rows must keep their numbers from one block to the next
        texts = stored(texts, "documents")
    found = None
    for block in range(max(blocks, 1)):
        rows = entries.where(F.pmod(F.xxhash64("window", "item"), F.lit(max(blocks, 1))) == block).collect()
        windows = Windows(rows or [Row(item=None, window=[""])])
        counts = np.zeros(len(windows.shingles), np.int64)
        counted = texts.select("text").mapInArrow(_count_shingles(windows), "shingle long, n long")
        for row in counted.groupBy("shingle").agg(F.sum("n").alias("n")).collect():
            counts[row["shingle"]] = row["n"]
        windows.choose_prefixes(counts)
        part = texts.mapInArrow(
            _find_windows(windows),
            f"row long, doc_id {id_type}, n_words long, spans array<struct<start int, stop int>>, items array<string>",
        )
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        )
    return found.drop("row")
