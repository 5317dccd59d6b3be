"""Corpus jobs: each applies one operator to a table of a corpus folder.

A corpus folder holds the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages``
(``page_id``, ``url``, ``html``), ``embeddings`` (``vec_id``, ``embedding``) and
``benchmark`` (``item_id``, ``text``). Vocabulary
files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import (
    byte_bpe,
    curve_packing,
    dart_minhash,
    decontamination,
    grace_dedup,
    language,
    lexical_search,
    licences,
    periodic_runs,
    quality,
    sharding,
    voronoi_knn,
    warc,
)
from meteoflow.llm.work import fold
from meteoflow.session import new_work_folder

# Rows and bytes that Spark hands a Python worker at a time, at most.
BATCH_BOUNDS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2_000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * 2**20,
}
SHARDS = 40
# Texts that score less are predicted to be of bad quality.
GOOD_QUALITY = 0.7
# Rows in these folds are never learned from, so that models can be judged by them.
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder.

    Whole texts make wide rows, so the session is set to hand Python workers fewer of
    them at a time; this bounds a worker's memory.
    """
    for setting, most in BATCH_BOUNDS.items():
        spark.conf.set(setting, str(min(int(spark.conf.get(setting, str(most))), most)))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = curve_packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def rate_quality(docs: DataFrame, labels: DataFrame, row: str = "doc_id") -> DataFrame:
    """Quality of all documents; labels of the held-out fold are not learned from.

    ``row`` names the column that is returned as ``doc_id`` to tell the rows apart.
    """
    learned = labels.where(fold("doc_id", QUALITY_FOLDS) != QUALITY_HELD_OUT)
    model = quality.fit_quality_model(docs, learned)
    return quality.score_quality(docs, model, row).select(
        "doc_id",
        (fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def predict_languages(docs: DataFrame, row: str = "doc_id") -> DataFrame:
    """Language of all documents; languages of the held-out fold are not learned from.

    ``row`` names the column that is returned as ``doc_id`` to tell the rows apart.
    """
    learned = docs.where(fold("doc_id", LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT)
    model = language.fit_language_model(learned)
    return language.identify_languages(docs, model, row).select(
        "doc_id", (fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT).alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences along a space-filling curve."""
    return pack(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return dart_minhash.near_duplicates(read_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    archives = new_work_folder(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives, payloads=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return rate_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document."""
    return grace_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with 40 shards and with one more."""
    return sharding.shard_rows(read_table(spark, folder, "documents"), SHARDS)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding."""
    return voronoi_knn.nearest_by_product(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return predict_languages(read_table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item, by the words they share."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: the longest one, and digests of all and of what is left."""
    found = periodic_runs.find_runs(docs)
    longest = F.get(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                                 .when(a["start"] != b["start"], a["start"] - b["start"])
                                 .otherwise(a["period"] - b["period"]).cast("int")), 0)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    by_start = F.array_join(lines, "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(by_start, 256).alias("runs_sha256"),
        "collapsed_sha256",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items, and these items."""
    found = decontamination.find_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).withColumn("n_hit", decontamination.covered_words())
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
