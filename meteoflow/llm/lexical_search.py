"""Rank all documents for many queries at once, sharing the work between the queries.

Queries share terms. Their terms are put in one order, those of most queries first, so that
queries with the same leading terms share them as a set. The shared sets form a graph: each
node adds one term to the set before it, and each query is one node. A batch of documents
is scored by filling one accumulator per node, once, from the one before it.

The terms' statistics cover all documents. Queries are sent to the tasks in blocks of
bounded size, so the documents are never shuffled; tasks return only their best ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from meteoflow.llm.terms import LOWER, UPPER, WORD_PATTERN, numbered, plain_words
from meteoflow.llm.work import stored

# Terms of queries (once for each query that has them) that are sent to the tasks at a time.
BLOCK_TERMS = 200_000
# Numbers that a task holds for a batch of documents: terms or graph nodes, times documents.
BATCH_NUMBERS = 2_000_000
# Rows of the statistics that count no term: texts with words, and all their words.
TEXTS_WITH_WORDS, ALL_WORDS = -1, -2
# Rankings of tasks are merged in this many parts before the last merge.
MERGED_IN = 64


class SharedTerms:
    """Term sets of a block of queries as a graph; see the module's description."""

    def __init__(self, queries: dict[int, list[str]]):
        held_by = Counter(term for terms in queries.values() for term in terms)
        self.vocabulary = {term.encode(): at for at, term in enumerate(held_by)}
        self.queries = list(queries)
        # Nodes by depth; node 0 is the empty set.
        frontier = {
            query: sorted(terms, key=lambda t: (-held_by[t], t)) for query, terms in queries.items()
        }
        at_node = dict.fromkeys(queries, 0)
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.nodes, depth = 1, 0
        while frontier := {q: terms for q, terms in frontier.items() if len(terms) > depth}:
            level: dict[tuple[int, int], int] = {}
            for query, terms in frontier.items():
                step = (at_node[query], self.vocabulary[terms[depth].encode()])
                at_node[query] = level.setdefault(step, self.nodes + len(level))
            before, added = np.array(list(level), np.int64).T
            self.levels.append((self.nodes, before, added))
            self.nodes, depth = self.nodes + len(level), depth + 1
        self.query_nodes = np.array([at_node[q] for q in self.queries], np.int64)

    def scores(self, term_scores: np.ndarray) -> np.ndarray:
        """Sum of each query's terms (queries x documents), given ``term_scores`` (terms x documents)."""
        sums = np.zeros((self.nodes, term_scores.shape[1]), np.int64)
        for first, before, added in self.levels:
            np.add(sums[before], term_scores[added], out=sums[first : first + len(before)])
        return sums[self.query_nodes]


def _batches(whole: pa.RecordBatch, shared: SharedTerms) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch, each with its words as numbers (-1: in no query) and the words per text."""
    number = shared.vocabulary.get
    size = max(1, BATCH_NUMBERS // max(shared.nodes, len(shared.vocabulary)))
    for at in range(0, len(whole), size):
        part = whole.slice(at, size)
        yield part, *numbered(map(plain_words, part.column("text").to_pylist()), lambda word: number(word, -1))


def _term_counts(ids: np.ndarray, lengths: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, terms and how often the one holds the other, where it does."""
    docs = np.repeat(np.arange(len(lengths)), lengths + 1)
    known = ids >= 0
    pairs, counts = np.unique(docs[known] * terms + ids[known], return_counts=True)
    return pairs // terms, pairs % terms, counts


def _statistics(shared: SharedTerms):
    terms = len(shared.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(terms, np.int64)
        texts = words = 0
        for whole in batches:
            for _, ids, lengths in _batches(whole, shared):
                holding += np.bincount(_term_counts(ids, lengths, terms)[1], minlength=terms)
                texts += int((lengths > 0).sum())
                words += int(lengths.sum())
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([TEXTS_WITH_WORDS, ALL_WORDS, *at.tolist()]), pa.array([texts, words, *holding[at].tolist()])],
            ["term", "n"],
        )

    return run


def _best(found: pa.Table, k: int) -> tuple[pa.Table, np.ndarray]:
    """The ``k`` best rows of each query, best first, and their ranks from 0."""
    found = found.sort_by([("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    query = found["query"].to_numpy()
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return found.filter(pa.array(rank < k)), rank[rank < k]


def _rank(shared: SharedTerms, weights: np.ndarray, texts: int, words: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        bar = np.ones(len(shared.queries), np.int64)  # lowest score that can still be among the best
        for whole in batches:
            for part, ids, lengths in _batches(whole, shared):
                doc, term, count = _term_counts(ids, lengths, len(weights))
                length = 10 + 90 * lengths * texts // words
                term_scores = np.zeros((len(weights), len(part)), np.int64)
                term_scores[term, doc] = weights[term] * (10**9 * count // (1000 * count + 8 * length[doc]))
                scores = shared.scores(term_scores)
                query, doc = np.nonzero(scores >= bar[:, None])
                found = pa.table(
                    {"query": query, "doc_id": part.column("doc_id").take(pa.array(doc)), "score": scores[query, doc]}
                )
                best, rank = _best(found if best is None else pa.concat_tables([best, found]), k)
                last = rank == k - 1
                bar[best["query"].to_numpy()[last]] = best["score"].to_numpy()[last]
        if best is not None:
            numbers = pa.array(np.array(shared.queries, np.int64)[best["query"].to_numpy()])
            yield from best.set_column(0, "query", numbers).combine_chunks().to_batches()

    return run


def _first_rows(ranked: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    A document's score for a query sums, over the query's distinct terms, a weight that falls
    with the number of documents holding the term, times a share that rises with its count in
    the document and falls with the document's length. All but the weight's logarithm is
    computed in whole numbers. Documents that score 0 are left out; equal scores are ordered
    by id, null ids last.

    Null and empty texts hold no term, on either side: such queries have no rows. Repeated
    documents are ranked each for itself; rows of ``queries`` with one id are one query.
    Without queries or documents the result is empty.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    words = F.regexp_extract_all(F.translate(query_text, UPPER, LOWER), F.lit(WORD_PATTERN), F.lit(0))
    wanted = stored(
        queries.select(F.col(query_id).alias("query_id"), F.explode(words).alias("term"))
        .groupBy("query_id")
        .agg(F.collect_set("term").alias("terms"))
        .select(F.monotonically_increasing_id().alias("query"), "query_id", "terms"),
        "queries",
    )
    blocks = max(1, -(-(wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms))
    ranked = None
    for block in range(blocks):
        rows: list[Row] = wanted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "terms").collect()
        shared = SharedTerms({row["query"]: row["terms"] for row in rows})
        counted = texts.select("text").mapInArrow(_statistics(shared), "term long, n long")
        counts = {row["term"]: row["n"] for row in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n_texts, n_words = counts.get(TEXTS_WITH_WORDS, 0), counts.get(ALL_WORDS, 0)
        weights = np.array(
            [
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * counts.get(term, 0) + 1)))
                for term in range(len(shared.vocabulary))
            ],
            np.int64,
        )
        part = texts.mapInArrow(
            _rank(shared, weights, n_texts, max(n_words, 1), k), f"query long, doc_id {id_type}, score long"
        )
        ranked = part if ranked is None else ranked.unionByName(part)
    # Every task returned its own best rows; merging them in parts first keeps each merge small.
    parts = ranked.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGED_IN)))
    best = _first_rows(_first_rows(parts, k, "query", "part"), k, "query")
    return best.join(wanted.select("query", "query_id"), "query").select("query_id", "rank", "doc_id", "score")
