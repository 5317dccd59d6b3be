"""Corpus operators on small rows, against brute force, round trips and held-out rows.

All texts, pages and vectors are made up for the tests. The odd rows hold nulls, empty and
long texts, repeated rows, and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteoflow.llm import (
    byte_bpe,
    curve_packing,
    dart_minhash,
    grace_dedup,
    language,
    licences,
    quality,
    sharding,
    voronoi_knn,
    warc,
)
from meteoflow.session import new_work_folder

SCHEMA = "doc_id long, text string, lang string, shard int, score double, ids binary"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=n))


BASE = words(1, 300)
TEXTS = {
    0: BASE, 1: BASE, 2: BASE.upper(), 3: BASE.replace(" ", " new ", 1), 4: f"{BASE} {words(2, 300)}",
    5: None, 6: "", 7: "  \n", 8: "Été ΣΑΣ 中文 it's", 9: words(3, 30_000), 10: "The MIT License, MIT  license", 11: "a b",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1, 0.5, None) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packed_ids_are_those_of_the_tokenizer(docs):
    file = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    pieces = curve_packing.pack_documents(docs, file, 256).toPandas()
    for doc_id, text in TEXTS.items():
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = pieces[pieces.doc_id == doc_id].sort_values(["start", "sequence_id"])
        if doc_id != 4:  # row 4 is there twice
            assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == wanted
            assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() == len(wanted) * (2 if doc_id == 4 else 1) and set(own.doc_tokens) == {len(wanted)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert (total := sequence.length.sum()) <= 256 and total & (total - 1) == 0


def test_ids_of_large_vocabularies_stay_whole(docs, tmp_path):
    # The vocabulary with every id moved up by 40,000, past what 16 bits can hold.
    described = json.loads(Path(vocabulary("word_bpe_49k.json")).read_text())
    described["model"]["vocab"] = {token: i + 40_000 for token, i in described["model"]["vocab"].items()}
    for token in described["added_tokens"]:
        token["id"] += 40_000
    moved = tmp_path / "moved.json"
    moved.write_text(json.dumps(described))
    few = docs.where("doc_id in (8, 10)")
    ids = [
        np.concatenate([np.frombuffer(r.ids, "<u4")[: r.length] for r in pieces.orderBy("doc_id", "start").collect()])
        for pieces in (
            curve_packing.pack_documents(few, vocabulary("word_bpe_49k.json"), end_id=1),
            curve_packing.pack_documents(few, str(moved), end_id=40_001),
        )
    ]
    assert ids[1].max() > 2**16 and (ids[1] == ids[0] + 40_000).all()


def test_hilbert_neighbours_touch():
    cells = np.array([(i, j, k) for i in range(8) for j in range(8) for k in range(8)])
    keys = curve_packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_near_duplicates_form_classes(docs):
    rows = dart_minhash.near_duplicates(docs).toPandas()
    assert len(rows) == len(TEXTS) + 2
    classes = {i: c for i, c in zip(rows.doc_id, rows.class_id) if i == i}
    assert [classes[i] for i in (0, 1, 2, 3)] == [0, 0, 0, 0]
    assert all(classes[i] == i for i in range(4, 12))
    assert rows[rows.class_id == 0].kept.sum() == 1 and rows[rows.doc_id == 4].kept.sum() == 1


@pytest.mark.parametrize("groups", [400, 16])
def test_large_groups_without_a_centre_equal_brute_force(spark, groups):
    # Made-up texts around one long passage, which alone does not make them similar enough;
    # together with a short passage that the texts of a smaller group have, it does.
    passage = [f"w{i}" for i in range(500)]
    texts = [
        " ".join([*passage, *(f"g{i % groups}x{j}" for j in range(13)), *(f"t{i}x{j}" for j in range(52))]) for i in range(800)
    ]
    sets = [dart_minhash.shingles(text) for text in texts]
    every = np.unique(np.concatenate(sets))
    has = np.zeros((len(sets), len(every)), np.float32)
    for row, elements in zip(has, sets, strict=True):
        row[np.searchsorted(every, elements)] = 1
    both, sizes = has @ has.T, has.sum(1)
    alike = both / (sizes[:, None] + sizes - both) >= dart_minhash.SIMILARITY
    wanted = np.arange(len(texts))
    while (least := np.where(alike, wanted, len(texts)).min(1)).tolist() != wanted.tolist():
        wanted = least
    assert len(set(wanted.tolist())) == groups
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = dart_minhash.near_duplicates(frame).toPandas().sort_values("doc_id")
    assert rows.class_id.tolist() == wanted.tolist()


def test_signatures_estimate_the_similarity():
    a, b = (dart_minhash.shingles(" ".join(map(str, range(x, x + 300)))) for x in (0, 30))
    agree = (dart_minhash.signature(a, 4000) == dart_minhash.signature(b, 4000)).mean()
    assert abs(agree - dart_minhash.weighted_jaccard(a, b)) < 0.03


def test_archives_return_what_was_written(spark):
    html = {1: "x" * 200, 2: "x" * 200, 3: "short", 4: "short", 5: None, 6: "é" * 20_000, 7: os.urandom(9_000_000).hex()}
    pages = spark.createDataFrame([(i, f"http://a.example/{i} b", h, 0) for i, h in html.items()], "page_id long, url string, html string, digest int")
    folder = new_work_folder(spark, "archives")
    warc.write_archives(pages, folder)
    rows = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    for page, text in html.items():
        payload = (text or "").encode()
        row = rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if page == 2:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", 1, None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)


def test_archives_are_bounded_by_bytes(spark):
    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "repeat(sha2(string(id), 256), 20) as html").coalesce(1)
    folder = new_work_folder(spark, "archives")
    warc.write_archives(pages, folder, archive_bytes=2_000)
    sizes = [row.length for row in spark.read.format("binaryFile").load(folder).select("length").collect()]
    assert len(sizes) > 5 and max(sizes) <= 2_000
    assert sorted(r.page_id for r in warc.read_archives(spark, folder).collect()) == list(range(40))
    empty = new_work_folder(spark, "archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_damaged_archives_raise():
    member = warc.record_member({"WARC-Type": "response", "WARC-Payload-Digest": "sha256:0"}, b"HTTP/1.1 200 OK\r\n\r\nx")
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records([member]))
    with pytest.raises(ValueError, match="within a record"):
        list(warc.read_records([member[:-9]]))


def test_quality_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    model = quality.fit_quality_model(docs, labels.where("doc_id % 4 != 2"))
    held_out = quality.score_quality(docs, model).join(labels.where("doc_id % 4 = 2"), "doc_id")
    assert held_out.select(F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.9


def test_quality_training_needs_little_memory():
    # Made up for the test: random words, so that nearly all pairs of neighbours differ.
    draws = np.random.default_rng(1).integers(0, 8_000, (100, 4_000))
    texts = [" ".join(f"word{n}" for n in row) for row in draws]
    rows = pd.DataFrame({"text": texts, "quality": [i % 2 for i in range(len(texts))]})
    tracemalloc.start()
    quality.train(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * 2**20


def test_word_vectors_do_not_depend_on_pairs_at_once(monkeypatch):
    texts = [np.random.default_rng(n).integers(0, 50, 300) for n in range(4)]
    whole = quality.word_vectors(texts)
    monkeypatch.setattr(quality, "PAIRS_AT_ONCE", 7)
    assert np.array_equal(quality.word_vectors(texts), whole)


def test_quality_of_odd_rows(spark, docs, nothing):
    model = quality.fit_quality_model(nothing, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}
    assert quality.score_quality(nothing, model).count() == 0


def test_language_of_held_out_documents(spark, data_root, docs, nothing):
    known = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    model = language.fit_language_model(known.where("doc_id % 3 != 1"))
    found = language.identify_languages(known.where("doc_id % 3 = 1"), model).join(known, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert [odd[i] for i in (5, 6, 7)] == ["und"] * 3
    numerals = docs.sparkSession.createDataFrame([(1, "²"), (2, "½ 3"), (3, "_")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_languages(numerals, model).collect()} == {"und"}
    assert language.identify_languages(docs, language.fit_language_model(nothing)).where("lang_pred != 'und'").count() == 0


@pytest.mark.parametrize("chunk, overlap", [(65_536, 2_048), (500, 60), (50, 5)])
def test_chunked_encoding_equals_whole_encoding(docs, chunk, overlap):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    whole: tiktoken.Encoding = byte_bpe._encoding(ranks)
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks, chunk=chunk, overlap=overlap), ranks).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = TEXTS.get(row.doc_id, "no id") or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("chunk, overlap", [(65_536, 2_048), (40, 12)])
def test_chunks_that_end_in_white_space(spark, chunk, overlap):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    drawn = random.Random(chunk)
    texts = ["a" * (chunk - 1) + "\n\nword", "b" * (chunk - 2) + " \t\n  c", "x" + " " * 3 * chunk + "y"]
    texts += ["".join(drawn.choices(["a", "to", "'s", "7", ".", " ", "  ", "\n", "\t", "\u00a0", "\x1f"], k=chunk + 90)) for _ in range(30)]
    rows = byte_bpe.encode_texts(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks, chunk=chunk, overlap=overlap
    ).collect()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == byte_bpe._encoding(ranks).encode_ordinary(texts[row.doc_id])


def test_licence_notices(docs):
    rows = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert tuple(rows[10])[1:7] == (5, 2, 1, 3, "mit", "mit")
    assert tuple(rows[5])[1:] == (0, 0, None, None, "", "", 0.0)
    text = "SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-NC-4.0"
    assert licences.scan_text(text)[3:] == ({"mit", "gpl", "cc-by-nc"}, 0.2)
    assert licences.expression_value("(MIT or") is None


def test_notices_without_the_name_of_the_licence():
    def labels(text):
        return licences.scan_text(text)[3]

    assert labels("Permission is hereby granted, free of charge, to any person") == {"mit"}
    assert labels("Redistribution and use in source and binary forms, with or without") == {"bsd"}
    assert labels("Released under the GNU AGPLv3.") == {"gpl"}
    # Words after an identifier are no licences.
    assert labels("SPDX-License-Identifier: MIT and more words") == {"mit"}
    assert labels("SPDX-License-Identifier: see below") == set()
    assert labels("SPDX-License-Identifier: (ISC OR EPL-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0") == {"isc", "epl-2.0", "gpl"}


def test_attribution_beside_a_stricter_licence():
    both = {"cc-by", "cc-by-sa"}
    assert licences.scan_text("Text: CC BY-SA. Images: Creative Commons Attribution.")[3:] == (both, 0.5)
    assert licences.scan_text("CC BY-SA 4.0\nSPDX-License-Identifier: CC-BY-4.0")[3:] == (both, 0.5)
    assert licences.scan_text("Creative Commons Attribution-ShareAlike (CC BY-SA)")[3:] == ({"cc-by-sa"}, 0.5)


@pytest.mark.parametrize("bucket_bytes", [2**24, 2_000])
def test_exact_duplicates(docs, bucket_bytes):
    rows = {r.doc_id: r for r in grace_dedup.exact_duplicates(docs, bucket_bytes=bucket_bytes).collect()}
    assert {(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in (0, 1)} == {(2, 3, False)}
    assert rows[2].kept and rows[2].text_sha256 == hashlib.sha256(BASE.encode()).hexdigest()
    assert (rows[5].keep_id, rows[6].group_size, rows[4].group_size, rows[None].kept) == (6, 2, 2, False)


def test_a_text_that_fills_a_third_of_the_rows(spark):
    # Many small partitions, so that copies of the text do not meet before the shuffle.
    numbers = spark.range(0, 600, 1, 150)
    copies = numbers.select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit(BASE)).otherwise(F.concat(F.lit("t"), F.col("id") % 500)).alias("text")
    )
    bound = 20 * len(BASE)
    records = copies.select(
        F.lit(1).alias("bits"), F.lit(0).alias("prefix"), F.col("doc_id").alias("record"), F.octet_length("text").alias("bytes")
    ).where("doc_id % 3 = 0")
    parts = grace_dedup.in_parts(records, bound)[0].groupBy("part").agg(F.sum("bytes").alias("bytes"))
    assert parts.agg(F.max("bytes")).first()[0] < 2.5 * bound
    rows = grace_dedup.exact_duplicates(copies, bucket_bytes=bound).toPandas()
    texts = dict(copies.collect())
    sizes = Counter(texts.values())
    last = {text: i for i, text in sorted(texts.items())}
    assert len(rows) == 600
    for row in rows.itertuples():
        text = texts[row.doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (last[text], sizes[text], row.doc_id == last[text])


def test_colliding_hashes_compare_contents():
    table = grace_dedup.ContentTable()
    groups = [table.group(7, str(i % 1500).encode()) for i in range(3000)]
    assert groups == [*range(1500), *range(1500)]


def test_shards_move_only_into_a_new_one(spark, docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.shard_rows(many, 40).toPandas()
    moved = rows[rows.shard != rows.grown_shard]
    assert set(moved.grown_shard) == {40} and 300 < len(moved) < 700 and set(rows["size"]) == {18}
    for _, slots in sharding.shard_rows(docs, 3).toPandas().groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(voronoi_knn, "DATA_BLOCK", 50)
    monkeypatch.setattr(voronoi_knn, "QUERY_BLOCK", 20)
    draw = np.random.default_rng(4)
    vectors = [x.tolist() for x in draw.normal(0, 0.1, (600, 6)) + np.repeat(np.eye(6), 100, 0)]
    vectors += [vectors[0]] * 20 + [None, [1.0, None], [math.nan], [math.inf], [], [0.5]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in enumerate(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    wanted = set()
    for query in (i for i in usable if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[query], v)), i) for i, v in usable.items() if i != query)
        wanted |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in voronoi_knn.nearest_by_product(frame, "vec_id % 50 = 0").collect()} == wanted


def test_repeated_queries_get_all_their_neighbours(spark):
    rows = [(0, [9.0])] * 3 + [(i, [float(i % 7)]) for i in range(1, 40)]
    found = voronoi_knn.nearest_by_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0")
    wanted = sorted(range(1, 40), key=lambda i: (-(i % 7), i))[:10]
    assert [(r["rank"], r.vec_id) for r in found.orderBy("rank").collect()] == list(enumerate(wanted, 1))


def test_empty_tables_give_empty_results(spark, nothing):
    ranks, words_file = vocabulary("byte_bpe_50k.tiktoken"), vocabulary("word_bpe_49k.json")
    for result in (
        curve_packing.pack_documents(nothing, words_file),
        dart_minhash.near_duplicates(nothing),
        byte_bpe.encode_texts(nothing, ranks),
        licences.scan_licences(nothing),
        grace_dedup.exact_duplicates(nothing),
        sharding.shard_rows(nothing, 4),
        voronoi_knn.nearest_by_product(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true"),
    ):
        assert result.count() == 0
