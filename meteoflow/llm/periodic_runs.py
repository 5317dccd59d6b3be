"""Find stretches of words that repeat with a period, and keep one period of each.

Periods are handled by octave: those from P to 2P - 1 together. For each octave a text is
laid out in overlapping tiles around every (2P)-th word. A run of at least four periods has
such a word at least two periods before its end, so the tile around it sees the run repeat
there. Z-functions of the tile, from that word forwards and backwards, tell how far. What the
tiles find are fragments of runs; fragments of one text and period that overlap by a period
belong to one run and are joined after a shuffle.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.terms import numbered, spaced_words, text_starts
from meteoflow.llm.work import stored

# A run has at least so many periods (the tiles are laid out for it) and words.
PERIODS, WORDS = 4, 6
# Bytes of text up to which all tiles of a text are solved in one task.
WHOLE_BYTES = 8 * 2**20
# Words that a task gets at a time of a longer text, at least.
TILED_WORDS = 1_000_000
# Texts that a task looks through at a time.
TEXTS = 512
# Words compared at once before a tile is looked at closely.
GLANCE = 8


def z_function(word: list) -> list[int]:
    """For each place of ``word``, how many items from there on equal its beginning."""
    z = [0] * len(word)
    left = right = 0
    for i in range(1, len(word)):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < len(word) and word[same] == word[i + same]:
            same += 1
        z[i] = same
        if i + same > right:
            left, right = i, i + same
    return z


def octave_fragments(ids: np.ndarray, octave: int) -> list[tuple[int, int, int]]:
    """Fragments (period, start, stop) of runs with periods from ``octave`` to twice that, less one."""
    step = 2 * octave
    blocks = len(ids) // step
    grid = ids[: blocks * step].reshape(blocks, step)
    block, ahead = np.nonzero(grid[:, octave:] == grid[:, :1])
    centre, period = block * step, ahead + octave
    fits = centre + 2 * period <= len(ids)
    centre, period = centre[fits], period[fits]
    for at in range(1, min(GLANCE, step)):
        same = (at >= period) | (ids[centre + at] == ids[np.minimum(centre + period + at, len(ids) - 1)])
        centre, period = centre[same], period[same]
    found: list[tuple[int, int, int]] = []
    bounds = np.flatnonzero(np.diff(centre, prepend=-1)).tolist()
    for first, last in zip(bounds, [*bounds[1:], len(centre)]):
        at = int(centre[first])
        low, middle, high = max(at - step, 0), min(at + step, len(ids)), min(at + 3 * step, len(ids))
        forwards = z_function(ids[at:high].tolist())
        repeating = [p for p in period[first:last].tolist() if forwards[p] >= p]
        if repeating:
            before = ids[low:at][::-1].tolist()
            backwards = z_function([*before, None, *ids[low:middle][::-1].tolist()])
            for p in repeating:
                found.append((p, at - backwards[len(before) + 1 + middle - at - p], at + p + forwards[p]))
    return found


def joined_fragments(fragments: list[tuple[int, int, int]]) -> np.ndarray:
    """Rows (period, start, stop) in which fragments that overlap by a period are joined."""
    joined: list[list[int]] = []
    for period, start, stop in sorted(fragments):
        if joined and joined[-1][0] == period and start <= joined[-1][2] - period:
            joined[-1][2] = max(joined[-1][2], stop)
        else:
            joined.append([period, start, stop])
    return np.array(joined, np.int64).reshape(-1, 3)


def _octaves(words: int) -> Iterator[int]:
    octave = 1
    while PERIODS * octave <= words:
        yield octave
        octave *= 2


_FRAGMENTS = pa.list_(pa.struct([("period", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())]))


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _mark(whole_bytes: int):
    """Find the fragments of whole texts; keep only texts that may have a run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), TEXTS):
                batch = whole.slice(at, TEXTS)
                texts = batch.column("text").to_pylist()
                tiled = [len(text or b"") > whole_bytes for text in texts]
                lists = [[] if later else spaced_words(text) for text, later in zip(texts, tiled, strict=True)]
                ids, lengths = numbered(lists, defaultdict(count().__next__).__getitem__)
                begins = text_starts(lengths)
                ids[begins + lengths] = -1 - np.arange(len(lists))  # gaps differ, so no run has two
                fragments = joined_fragments(
                    [f for octave in _octaves(int(lengths.max())) for f in octave_fragments(ids, octave)]
                )
                # All tiles of these texts are here, so what is too short now stays so.
                size = fragments[:, 2] - fragments[:, 1]
                fragments = fragments[size >= np.maximum(WORDS, PERIODS * fragments[:, 0])]
                found: list[list[dict]] = [[] for _ in texts]
                for doc, (period, start, stop) in zip(
                    np.searchsorted(begins, fragments[:, 1], "right") - 1, fragments.tolist(), strict=True
                ):
                    begin = int(begins[doc])
                    found[doc].append({"period": period, "start": start - begin, "stop": stop - begin})
                kept = [a or bool(b) for a, b in zip(tiled, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row"),
                        batch.column("doc_id"),
                        pa.array(tiled),
                        pa.array([text if keep else None for text, keep in zip(texts, kept, strict=True)], pa.binary()),
                        pa.array([None if keep else _digest(words) for words, keep in zip(lists, kept, strict=True)], pa.string()),
                        pa.array(found, _FRAGMENTS),
                    ],
                    ["row", "doc_id", "tiled", "text", "collapsed_sha256", "fragments"],
                )

    return run


def _tile(tiled_words: int):
    """Lay long texts out in overlapping stretches of tiles, for each octave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = spaced_words(text)
                for octave in _octaves(len(words)):
                    step = 2 * octave
                    stretch = -(-tiled_words // step) * step
                    for at in range(0, len(words), stretch):
                        first = max(at - step, 0)
                        part = b" ".join(words[first : at + stretch + 3 * step])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([row]), pa.array([octave]), pa.array([first]), pa.array([part], pa.binary())],
                            ["row", "octave", "first", "text"],
                        )

    return run


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of runs in stretches of tiles."""
    for batch in batches:
        for row, octave, first, text in zip(*(batch.column(c).to_pylist() for c in ("row", "octave", "first", "text")), strict=True):
            ids, _ = numbered([spaced_words(text)], defaultdict(count().__next__).__getitem__)
            found = joined_fragments(octave_fragments(ids, octave))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), row)), *(pa.array(x) for x in (found + [0, first, first]).T)],
                ["row", "period", "start", "stop"],
            )


def _joined_runs(fragments: DataFrame) -> DataFrame:
    """Runs of each text: ``row`` and ``runs`` (start, length, period), given all fragments."""
    in_turn = Window.partitionBy("row", "period").orderBy("start", "stop")
    before = F.max("stop").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    starts_run = before.isNull() | (F.col("start") > before - F.col("period"))
    length = F.col("stop") - F.col("start")
    return (
        fragments.withColumn("new", starts_run.cast("int"))
        .withColumn("run", F.sum("new").over(in_turn))
        .groupBy("row", "period", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .select("row", "start", length.alias("length"), "period")
        .where(F.col("length") >= F.greatest(F.lit(WORDS), PERIODS * F.col("period")))
        # A stretch also repeats with the multiples of its period.
        .groupBy("row", "start", "length")
        .agg(F.min("period").alias("period"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    )


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words after the first period of each run."""
    for batch in batches:
        collapsed, digests = [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            words = spaced_words(text)
            kept = np.ones(len(words), bool)
            for run in runs or []:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            left = [words[at] for at in np.flatnonzero(kept)]
            collapsed.append(b" ".join(left) if runs else None)
            digests.append(_digest(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("runs"), pa.array(collapsed, pa.binary()), pa.array(digests)],
            ["doc_id", "runs", "collapsed", "collapsed_sha256"],
        )


def find_runs(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    whole_bytes: int = WHOLE_BYTES,
    tiled_words: int = TILED_WORDS,
) -> DataFrame:
    """Stretches of words that repeat at least four times in a row, and the texts without the repeats.

    Returns one row per row of ``docs``: ``doc_id``; ``runs``, an array of ``start`` (word
    number from 0), ``length`` and smallest ``period``, in this order; ``collapsed``, the words
    left when each run keeps its first period only, joined by spaces (null where the text has
    no run); and ``collapsed_sha256``, the digest of the words left, also without a run. A run
    has at least six words and cannot be extended. Words stand between ASCII white space.

    Null and empty texts have no words and no run. Repeated rows each get a row, and an empty
    table gives an empty result.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    fragment = "period long, start long, stop long"
    runs_type = "array<struct<start long, length long, period long>>"
    marked = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")
        ).mapInArrow(
            _mark(whole_bytes),
            f"row long, doc_id {id_type}, tiled boolean, text binary, collapsed_sha256 string, "
            f"fragments array<struct<{fragment}>>",
        ),
        "run-fragments",
    )
    tiles = marked.where("tiled").select("row", "text").mapInArrow(
        _tile(tiled_words), "row long, octave long, first long, text binary"
    )
    fragments = marked.select("row", F.inline("fragments")).unionByName(
        tiles.repartition("row", "octave", "first").mapInArrow(_solve, f"row long, {fragment}")
    )
    repeating = (
        marked.where("text is not null")
        .select("row", "doc_id", "text")
        .join(_joined_runs(fragments), "row", "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(_collapse, f"doc_id {id_type}, runs {runs_type}, collapsed binary, collapsed_sha256 string")
        .withColumn("runs", F.coalesce("runs", F.array().cast(runs_type)))
    )
    return (
        marked.where("text is null")
        .select("doc_id", F.array().cast(runs_type).alias("runs"), F.lit(None).cast("binary").alias("collapsed"), "collapsed_sha256")
        .unionByName(repeating)
        .withColumn("collapsed", F.col("collapsed").cast("string"))
    )
