"""Lexical search, repeated passages and benchmark passages against brute force on small rows.

All texts are made up for the tests. The tables carry columns with names that the operators
use themselves, and hold nulls, empty texts, repeated rows and ties.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteoflow.llm import decontamination, jobs, lexical_search, periodic_runs

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, query long, row string, score double, items string, runs int"
ITEMS = "item_id long, text string, window string, words int"


def plain(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def table(spark, texts, schema):
    width = len(schema.split(",")) - 2
    return spark.createDataFrame([(i, t, *[None] * width) for i, t in texts], schema).repartition(3)


@pytest.fixture(scope="module")
def texts():
    drawn = random.Random(4)
    letters = [f"{a}{b}" for a in "abcdeÉ" for b in "xyz"]
    rows = [(i, " ".join(drawn.choices(letters[: 3 + i % 15], k=drawn.randint(1, 80)))) for i in range(60)]
    return [*rows, rows[3], (60, None), (61, ""), (62, " ,.\n"), (None, "ax AX-ay,Éx"), (63, rows[5][1].upper())]


@pytest.fixture(scope="module")
def items(texts):
    part = texts[7][1].split()
    return [(0, texts[2][1]), (1, " ".join(part[:12])), (2, " ".join(part[2:12])), (3, "ax ay"), (4, "Éx"),
            (5, None), (6, "..."), (7, "unknown words"), (3, "ax ay"), (None, "bx by")]


@pytest.mark.parametrize("block", [200_000, 7])
def test_rankings_equal_brute_force(spark, texts, items, block):
    found = lexical_search.rank_documents(table(spark, texts, DOCS), table(spark, items, ITEMS), k=4, block_terms=block)
    counts = [(i, Counter(plain(t))) for i, t in texts]
    n_texts, n_words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    wanted = []
    for item, text in dict(items).items():
        scored = []
        for doc, held in counts:
            length = 10 + 90 * sum(held.values()) * n_texts // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding[t] + 1)))
                * (10**9 * held[t] // (1000 * held[t] + 8 * length))
                for t in set(plain(text))
                if held[t]
            )
            if score:
                scored.append((-score, doc is None, doc))
        wanted += [(item, at + 1, doc, -score) for at, (score, _, doc) in enumerate(sorted(scored)[:4])]
    assert Counter(map(tuple, found.collect())) == Counter(wanted)


def test_queries_share_their_leading_terms():
    shared = lexical_search.SharedTerms({1: ["a", "b", "c"], 2: ["b", "a", "d"], 3: ["a", "b"], 4: []})
    # The empty set, {a}, {a, b}, and one node each for c and d.
    assert shared.nodes == 5


@pytest.mark.parametrize("block", [200_000, 5])
def test_passages_equal_brute_force(spark, texts, items, block):
    size = 4
    docs = table(spark, texts, DOCS)
    found = decontamination.find_passages(docs, table(spark, items, ITEMS), window_words=size, block_windows=block)
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = plain(text)
        for at in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item)
    wanted = []
    for doc, text in texts:
        words, hit, named = plain(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    named |= owners - {None}
        wanted.append((doc, len(words), len(hit), ",".join(sorted(map(str, named)))))
    rows = found.select("doc_id", "n_words", decontamination.covered_words(), F.array_join(F.array_sort("items"), ","))
    assert Counter(map(tuple, rows.collect())) == Counter(wanted)


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("whole_bytes, tiled_words", [(2**23, 10**6), (0, 16)])
def test_runs_equal_brute_force(spark, texts, whole_bytes, tiled_words):
    drawn = random.Random(8)
    rows = list(texts)
    for i in range(100, 160):
        base = " ".join(drawn.choices("abc", k=drawn.randint(1, 40)))
        middle = " ".join([" ".join(drawn.choices("ab", k=drawn.randint(1, 12)))] * drawn.randint(3, 9))
        rows.append((i, f"{base} {middle}\t{base}\n\n{middle} x"))
    rows.append((200, "a " * 999))
    found = periodic_runs.find_runs(table(spark, rows, DOCS), whole_bytes=whole_bytes, tiled_words=tiled_words).collect()
    assert len(found) == len(rows)
    texts_by_id = dict(rows)
    for row in found:
        words = (texts_by_id[row.doc_id] or "").split()
        runs = brute_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        left = " ".join(w for at, w in enumerate(words) if at not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
        assert row.collapsed == (left if runs else None)


def test_longest_run_and_its_exponent(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "y " + "c " * 8), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in jobs.repeated_passages(docs).collect()}
    # Both runs have eight words; the first one counts.
    assert tuple(rows[1])[1:6] == (2, 1, 8, 2, 4000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"1,8,2\n10,8,1\n").hexdigest()
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)


def test_empty_tables(spark, texts, items):
    no_docs, no_items = table(spark, [], DOCS), table(spark, [], ITEMS)
    some_docs, some_items = table(spark, texts, DOCS), table(spark, items, ITEMS)
    assert lexical_search.rank_documents(no_docs, some_items).count() == 0
    assert lexical_search.rank_documents(some_docs, no_items).count() == 0
    assert decontamination.find_passages(no_docs, some_items).count() == 0
    assert decontamination.find_passages(some_docs, no_items).where("size(spans) > 0 or size(items) > 0").count() == 0
    assert periodic_runs.find_runs(no_docs).count() == 0
