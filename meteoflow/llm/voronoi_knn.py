"""Exact top-k search by inner product: a Voronoi join of queries and data.

Queries and data are grouped by their nearest pivot. Summaries of the groups (count and
radius) give, for each query group, a score that its k-th best answer surely reaches and,
for each data group, the best score it could hold. Queries travel only to data groups that
can reach that bar, and are solved there by matrix products. The queries are the side that
is replicated, as they are far fewer than the data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.work import stored

PIVOTS = 32
# Rows that one block of a data group holds, about.
DATA_BLOCK = 20_000
# Queries that a task compares with a block, about.
QUERY_BLOCK = 20_000
# Relative slack of the bounds for rounding in floating point.
SLACK = 1e-9


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """Add ``x``: the components times ``scale``, rounded down. Unusable vectors are left out."""
    return rows.where(
        F.col(vector).isNotNull()
        & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    ).withColumn("x", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def _assign(pivots: np.ndarray):
    """Group of each vector (its nearest pivot) and its distance from that pivot."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"], pivots.shape[1])
                apart = (pivots**2).sum(1) - 2 * x @ pivots.T
                group = apart.argmin(1)
                yield batch.assign(group=group.astype("int32"), radius=np.linalg.norm(x - pivots[group], axis=1))

    return run


def needed_groups(
    pivots: np.ndarray, queries: pd.DataFrame, data: pd.DataFrame, k: int, own: int = 1
) -> list[tuple[int, int]]:
    """Pairs of query group and data group that may hold a top-k answer.

    ``queries`` and ``data`` hold ``group``, ``n`` and ``radius``; at most ``own`` rows have
    the id of one query. The score of query q and
    row x lies within |p| s + r |o| + r s of p o, for pivots p and o and radii r and s.
    """
    pairs = []
    counts = data["n"].to_numpy()
    others, s = pivots[data["group"]], data["radius"].to_numpy()
    for group, r in zip(queries["group"], queries["radius"], strict=True):
        pivot = pivots[group]
        middle = others @ pivot
        spread = np.linalg.norm(pivot) * s + r * np.linalg.norm(others, axis=1) + r * s
        spread += SLACK * (np.abs(middle) + spread + 1)
        # Groups by the score that all of their rows reach; some rows may be the query itself.
        order = np.argsort(spread - middle, kind="stable")
        enough = np.searchsorted(np.cumsum(counts[order]), k + own)
        bar = (middle - spread)[order[enough]] if enough < len(order) else -np.inf
        pairs += [(int(group), int(g)) for g in data["group"][middle + spread >= bar]]
    return pairs


def _solve(k: int):
    def run(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or data.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"], dtype="int64")
        width = max(queries["query"].map(len).max(), data["row"].map(len).max())
        data = data.sort_values("vec_id", ignore_index=True)
        left, right, ids = _matrix(queries["query"], width), _matrix(data["row"], width), data["vec_id"].to_numpy()
        largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width
        if largest >= 2**53:  # beyond exact doubles: whole numbers
            left, right = left.astype(np.int64), right.astype(np.int64)
        out = []
        for at in range(0, len(queries), 256):
            scores = left[at : at + 256] @ right.T
            for query, row in zip(queries["query_id"].iloc[at : at + 256], scores, strict=True):
                # More than k by the rows with the query's id, which are left out; ties all stay in.
                most = k + int(np.searchsorted(ids, query, "right") - np.searchsorted(ids, query))
                least = np.partition(row, -most)[-most] if len(row) > most else row.min()
                near = np.flatnonzero(row >= least)
                near = near[np.argsort(-row[near], kind="stable")]
                near = near[ids[near] != query][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": row[near].astype(np.int64)}))
        return pd.concat(out, ignore_index=True)

    return run


def nearest_by_product(
    vectors: DataFrame,
    is_query: str,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    scale: int = 1024,
    pivots: int = PIVOTS,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query, without the query itself.

    ``is_query`` is a condition on the rows of ``vectors``. Components are multiplied by
    ``scale`` and rounded down first. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id. Rows without an id, null vectors and vectors with a
    null or non-finite component take no part. Shorter vectors count as filled up with
    zeros. Repeated rows answer once each and ask once. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = whole_vectors(vectors.where(F.col(vec_id).isNotNull()).withColumn("__query", F.expr(is_query)), vector, scale)
    usable = usable.select(F.col(vec_id).cast("long").alias("id"), F.coalesce("__query", F.lit(False)).alias("query"), "x")
    width = usable.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()
    schema = "query_id long, rank int, vec_id long, score long"
    if chosen.empty:
        return spark.createDataFrame([], schema)
    places = np.unique(_matrix(chosen["x"], width), axis=0)
    grouped = stored(
        usable.mapInPandas(_assign(places), "id long, query boolean, x array<long>, group int, radius double"), "vectors"
    )
    measures = (F.count("*").alias("n"), F.max("radius").alias("radius"))
    data = grouped.groupBy("group").agg(*measures).toPandas()
    queries = grouped.where("query").groupBy("group").agg(*measures).toPandas()
    ids = grouped.groupBy("id").agg(F.count("*").alias("n"), F.max("query").alias("query"))
    own = ids.where("query").agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    pairs = needed_groups(places, queries, data, k, own)
    if not pairs:
        return spark.createDataFrame([], schema)
    # Large groups are dealt over blocks, and the queries that they get over parts; each block
    # answers for itself, and the best remain.
    sizes, asked = dict(zip(queries["group"], queries["n"], strict=True)), Counter()
    for group, to in pairs:
        asked[to] += int(sizes[group])
    blocks = spark.createDataFrame(
        [(int(g), int(n) // DATA_BLOCK + 1, asked[g] // QUERY_BLOCK + 1) for g, n in zip(data["group"], data["n"], strict=True)],
        "to int, blocks int, parts int",
    )
    part = F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part")
    targets = spark.createDataFrame(pairs, "group int, to int").join(F.broadcast(blocks), "to")
    sent = (
        grouped.where("query")
        .dropDuplicates(["id", "x"])
        .join(F.broadcast(targets), "group")
        .select(F.col("id").alias("query_id"), F.col("x").alias("query"), "to", part, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    )
    dealt = grouped.join(F.broadcast(blocks), F.col("group") == F.col("to")).select(
        F.col("id").alias("vec_id"), F.col("x").alias("row"), "to", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    found = (
        sent.groupBy("to", "block", "part")
        .cogroup(dealt.groupBy("to", "block", "part"))
        .applyInPandas(_solve(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
