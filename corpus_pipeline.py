"""Turn a table of raw documents into packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return
documents with their columns as they were.

Every stage decides on each row for itself: documents that share an id, or have none, are
told apart by row numbers. Repeated rows are exact copies, of which one stays. Null texts count
as empty. An empty table gives an empty result at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import dart_minhash, grace_dedup, jobs, language
from meteoflow.llm.work import stored, without_ids

# Documents whose likeliest language is less likely than this are dropped.
SURE_LANGUAGE = 0.5
ROW = "__row_number"


def _told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents and a column that differs between all of them.

    That is their id, or a row number, stored with them, where ids are null or repeated.
    """
    odd = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    if odd.isEmpty():
        return docs, "doc_id"
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents"), ROW


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    return without_ids(docs, row, dropped.select("doc_id")).drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; empty texts are rated like others."""
    docs, row = _told_apart(docs)
    rated = jobs.rate_quality(docs, jobs.read_table(spark, sf_dir, "labels"), row)
    return _without(docs, row, rated.where("predicted = 0"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, those without letters among them."""
    docs, row = _told_apart(docs)
    unsure = (F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < SURE_LANGUAGE)
    return _without(docs, row, jobs.predict_languages(docs, row).where(unsure))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts; empty texts are one group."""
    docs, row = _told_apart(docs)
    return _without(docs, row, grace_dedup.exact_duplicates(docs, row).where("not kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates; texts without words all stay."""
    docs, row = _told_apart(docs)
    return _without(docs, row, dart_minhash.near_duplicates(docs, row).where("not kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return jobs.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
