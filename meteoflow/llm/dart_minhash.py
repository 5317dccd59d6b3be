"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set: its word shingles with the number of times they occur.
Hashed darts fall on each shingle's region (its weight by the time axis) at a steady rate;
the same shingle gets the same darts in every document. Each dart names one coordinate of
the signature, which keeps its earliest dart. Two documents agree in a coordinate with a
probability equal to their weighted Jaccard similarity, and the number of darts looked at
does not grow with the document's length.

Documents that agree in all coordinates of a band fall into one bucket. Each member is
compared with the bucket's centre and, while they are not known to be of one class, with
its neighbours in the bucket. That settles small buckets and most large ones. The members
of large buckets that still hold several classes go through an exact search for the links
between these classes. It looks at shingles that few members have first, so members that
have nothing but a long passage in common are not compared pair by pair. Similar documents
meet in several of the bands. Comparisons use the complete shingle sets, and the links they
confirm are joined to classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.components import connected_components
from meteoflow.llm.work import released, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 25 bands of 7 coordinates find a pair of similarity 0.8 with probability 0.997.
BANDS, ROWS = 25, 7
# Neighbours in a bucket that each member is compared with, and members that are put in
# order together, about.
NEIGHBOURS, PART_MEMBERS = 4, 1_000
# Shingles that more members of large buckets have are common: they do not pair members alone.
COMMON = 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` lower-cased words, sorted, one for each occurrence.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(len(words) - size + 1, 1)
    out = np.zeros(runs, np.uint64)
    for i in range(min(size, len(words))):
        out = mix(out + _GOLDEN) + hashed[i : i + runs]
    return np.sort(mix(out))


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted arrays of shingles."""
    both = np.union1d(a, b)
    left = np.searchsorted(a, both, "right") - np.searchsorted(a, both)
    right = np.searchsorted(b, both, "right") - np.searchsorted(b, both)
    return float(np.minimum(left, right).sum() / max(np.maximum(left, right).sum(), 1))


def _gaps(hashes: np.ndarray) -> np.ndarray:
    """Exponentially distributed times between darts, drawn from hashes."""
    return -np.log1p((hashes >> np.uint64(11)) * -(2.0**-53))


def _arrivals(units: np.ndarray, until: float) -> tuple[np.ndarray, np.ndarray]:
    """Times and hashes of all darts that hit ``units`` of weight up to the time ``until``."""
    # Most units of a long document get no dart: look at their first one alone.
    first = _gaps(mix(units + _GOLDEN))
    units = units[first <= until]
    width = int(until + 4 * until**0.5 + 4)
    while True:
        hashes = mix(units[:, None] + _GOLDEN * np.arange(1, width + 1, dtype=np.uint64))
        times = np.cumsum(_gaps(hashes), axis=1)
        if not len(units) or times[:, -1].min() > until:
            hit = times <= until
            return times[hit], mix(hashes[hit] ^ _GOLDEN)
        width *= 2


def weight_units(elements: np.ndarray) -> np.ndarray:
    """A hash for each occurrence of a shingle in a sorted array; the n-th ones are alike in all texts."""
    starts = np.flatnonzero(np.diff(elements, prepend=elements[:1] ^ np.uint64(1)))
    repeat = np.arange(len(elements)) - np.repeat(starts, np.diff(starts, append=len(elements)))
    return mix(elements + repeat.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))


def signature(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Earliest dart of each coordinate for a sorted array of shingles.

    A dart is known by its time, which no two darts share.
    """
    units = weight_units(elements)
    until = size * (np.log(size) + 2) / len(elements)
    while True:
        times, darts = _arrivals(units, until)
        earliest = np.full(size, np.inf)
        np.minimum.at(earliest, (darts % np.uint64(size)).astype(np.int64), times)
        if np.isfinite(earliest).all():
            return earliest.view(np.uint64)
        until *= 1.5


def band_keys(signed: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    keys = mix(np.arange(bands, dtype=np.uint64) + _GOLDEN)
    for column in signed.reshape(bands, -1).T:
        keys = mix(keys + _GOLDEN) ^ column
    return mix(keys).view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints, keys = [], []
        for text in batch["text"]:
            elements = shingles(text)
            prints.append(xxhash.xxh3_128_digest(elements.tobytes()) if len(elements) else None)
            keys.append(band_keys(signature(elements)) if len(elements) else None)
        yield pd.DataFrame({"node": batch["node"], "print": prints, "bands": keys})


def _gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # The upper half of each hash tells shingles apart well enough for two texts.
        sets = [(shingles(text) >> np.uint64(32)).astype(np.uint32).tobytes() for text in batch["text"]]
        yield pd.DataFrame({"node": batch["node"], "shingles": sets})


def _verify(similarity: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [
                weighted_jaccard(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) >= similarity
                for a, b in zip(batch["left"], batch["right"], strict=True)
            ]
            yield batch.loc[alike, ["a", "b"]]

    return run


def _pairs(rows: DataFrame, other: str) -> DataFrame:
    return rows.select(F.greatest("node", other).alias("a"), F.least("node", other).alias("b"))


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough."""
    pairs = stored(pairs, "near-pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = stored(texts.join(nodes, "node", "left_semi").mapInPandas(released(_gather), "node long, shingles binary"), "near-sets")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return stored(pairs.join(left, "a").join(right, "b").mapInPandas(released(_verify(similarity)), "a long, b long"), "near-links")


def _list_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        units = [weight_units(shingles(text)).view(np.int64) for text in batch["text"]]
        yield pd.DataFrame({"node": batch["node"], "units": units})


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Classes after further links."""
    if links.isEmpty():
        return roots
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _prefixes(nodes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The first units of each text, of which two similar texts share at least one.

    Units that few texts have come first, then the common ones, rarest first. Of two similar
    texts, the first unit they share is among the first ``size - similarity * size + 1`` of
    either. ``rest`` is the number of units from this one on: the most that texts can share
    if this is the first one they share.
    """
    sets = stored(texts.join(nodes, "node", "left_semi").mapInPandas(released(_list_units), "node long, units array<long>"), "near-units")
    units = sets.select("node", F.explode("units").alias("unit"))
    common = stored(units.groupBy("unit").agg(F.count("*").alias("n")).where(F.col("n") > COMMON), "near-common")
    held = units.join(common, "unit").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "unit"))).alias("held"))
    least = F.ceil(F.size("units") * similarity - 1e-6).cast("int")
    rows = (
        sets.join(held, "node", "left")
        .withColumn("common", F.coalesce("held.unit", F.array().cast("array<long>")))
        .withColumn("own", F.sort_array(F.array_except("units", "common")))
        .select(
            "node",
            F.size("units").alias("size"),
            F.size("own").alias("own"),
            F.posexplode(F.slice(F.concat("own", "common"), F.lit(1), F.size("units") - least + 1)).alias("at", "unit"),
        )
    )
    return stored(
        rows.select("node", "size", "unit", (F.col("size") - F.col("at")).alias("rest"), (F.col("at") >= F.col("own")).alias("common")),
        "near-prefixes",
    )


def _join_exactly(nodes: DataFrame, roots: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Classes after all links between ``nodes`` of different classes.

    Two texts are compared if, by their sizes, what follows the first unit they share can
    make them similar: ``reach`` times that must be at least both sizes together. Texts
    around one passage that is too short for this are not paired by it. Where it is long
    enough, the shortest text is similar to most others and joins them first.
    """
    prefixes = _prefixes(nodes, texts, similarity)
    reach = (1 + similarity) / similarity

    def apart(rows: DataFrame, on: list[str], other: DataFrame) -> DataFrame:
        """Pairs of different classes that could be similar."""
        other = other.select(*on, *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "size", "rest")))
        met = rows.join(other, on).where(
            (F.col("node") < F.col("other_node"))
            & (F.col("root") != F.col("other_root"))
            & (F.least("size", "other_size") >= similarity * F.greatest("size", "other_size") - 1e-6)
            & (F.col("size") + F.col("other_size") <= F.least("rest", "other_rest") * reach + 1e-6)
        )
        return _pairs(met, "other_node")

    rare = _with_roots(prefixes.where("not common"), roots)
    shared = prefixes.where("common")
    shortest = shared.groupBy("unit").agg(F.min(F.struct("size", "node")).alias("shortest"), F.count("*").alias("n"))
    able = stored(
        shared.join(shortest, "unit").where(
            F.col("size") + F.greatest(F.col("shortest.size"), F.col("size") * similarity) <= F.col("rest") * reach + 1e-6
        ),
        "near-able",
    )
    with_shortest = _with_roots(able, roots).join(
        roots.select(F.col("node").alias("other"), F.col("root").alias("other_root")), F.col("shortest.node") == F.col("other"), "left"
    ).where("root != coalesce(other_root, shortest.node)").withColumn("other", F.col("shortest.node"))
    first = apart(rare, ["unit"], rare).unionByName(_pairs(with_shortest, "other")).distinct()
    roots = _joined(roots, _links(first, texts, similarity))

    # What is left are texts that mix common passages in different ways. Long lists are dealt in parts.
    able = _with_roots(able, roots)
    mixed = able.groupBy("unit").agg((F.min("root") < F.max("root")).alias("mixed")).where("mixed").select("unit")
    able = stored(able.join(mixed, "unit").withColumn("parts", F.ceil(F.col("n") / PART_MEMBERS)), "near-able")
    rows = able.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    other = able.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return _joined(roots, _links(apart(rows, ["unit", "part"], other).distinct(), texts, similarity))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Classes of near-duplicate documents, one row per row of ``docs``.

    Two texts are linked if the weighted Jaccard similarity of their five-word shingles is
    at least ``similarity``; a class is all documents that links connect. Returns ``doc_id``,
    ``class_id`` (smallest id of the class), ``class_size`` and ``kept`` (one row of the class).

    Texts without words, null ones among them, are alone in their class. Rows without an
    id take part and are kept only in a class of their own. An empty table gives an empty result.
    """
    # Row numbers stand for the rows, so repeated and null ids do no harm.
    texts = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("node")),
        "near-texts",
    )
    signed = stored(
        texts.select("node", "text").mapInPandas(released(_sign), "node long, print binary, bands array<long>"), "near-signatures"
    )
    # Texts with the same words are one node from here on.
    same = signed.where("print is not null").groupBy("print").agg(F.min("node").alias("first"), F.count("*").alias("n"))
    first = signed.join(same.where("n > 1"), "print").select("node", "first")
    copies = stored(first.where("node > first"), "near-copies")
    banded = (
        signed.where("print is not null")
        .join(copies, "node", "left_anti")
        .select("node", F.explode("bands").alias("band"))
    )
    sizes = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(sizes, "band"), "near-buckets")
    # The centre of a bucket is the member that meets most others in all of its buckets:
    # in a group of edited copies, the text with the fewest edits.
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    centres = members.join(met, "node").groupBy("band").agg(
        F.max_by("node", F.struct("met", -F.col("node"))).alias("centre")
    )
    members = stored(members.join(centres, "band"), "near-members")

    # First, each document against the centre it shares most bands with.
    shared = members.where("node != centre").groupBy("node", "centre").count()
    best = shared.groupBy("node").agg(F.max_by("centre", F.struct("count", -F.col("centre"))).alias("centre"))
    tried = stored(_pairs(best, "centre").distinct(), "near-pairs")
    node_texts = texts.select("node", "text")
    links = _links(tried, node_texts, similarity)
    roots = connected_components(links)

    # Then, wherever a bucket still holds several classes, its members against its centre
    # and against their next neighbours, in an order that differs from band to band.
    placed = _with_roots(members, roots)
    mixed = placed.groupBy("band").agg((F.min("root") < F.max("root")).alias("mixed")).where("mixed").select("band")
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / PART_MEMBERS))
    order = Window.partitionBy("band", part).orderBy(F.xxhash64("node", "band"))
    near = [F.lead(F.struct("node", "root"), step).over(order) for step in range(1, NEIGHBOURS + 1)]
    centre_roots = roots.select(F.col("node").alias("centre"), F.col("root").alias("centre_root"))
    met_next = (
        placed.join(mixed, "band")
        .withColumn("near", F.array(*near))
        .select("node", "root", F.explode("near").alias("next"))
        .where("next.root != root")
        .select("node", F.col("next.node").alias("other"))
    )
    met_centre = (
        placed.join(mixed, "band")
        .join(centre_roots, "centre", "left")
        .where("root != coalesce(centre_root, centre)")
        .select("node", F.col("centre").alias("other"))
    )
    pairs = _pairs(met_next.unionByName(met_centre), "other").distinct().join(tried, ["a", "b"], "left_anti")
    links = links.unionByName(_links(pairs, node_texts, similarity))
    roots = connected_components(links.unionByName(copies.select(F.col("node").alias("a"), F.col("first").alias("b"))))

    # Small buckets are settled now: there, all members are neighbours.
    placed = _with_roots(members.where(F.col("n") > NEIGHBOURS + 1), roots)
    mixed = placed.groupBy("band").agg((F.min("root") < F.max("root")).alias("mixed")).where("mixed").select("band")
    crowded = stored(placed.join(mixed, "band").select("node").distinct(), "near-crowded")
    if not crowded.isEmpty():
        roots = _join_exactly(crowded, roots, node_texts, similarity)

    rows = stored(_with_roots(texts.select("doc_id", "node"), roots), "near-classes")
    classes = rows.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
        F.min_by("node", F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("stays"),
    )
    return rows.join(classes, "root").select("doc_id", "class_id", "class_size", (F.col("node") == F.col("stays")).alias("kept"))
