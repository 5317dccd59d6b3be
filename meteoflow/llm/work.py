"""Small helpers shared by the corpus operators: stored steps, samples, row filters."""

from __future__ import annotations

import ctypes
import gc
import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.session import new_work_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    Later steps then see the same rows after an executor is lost, and nothing
    before the write runs twice.
    """
    folder = new_work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def released(run: Callable) -> Callable:
    """The same task function, giving the memory it used back to the system at its end.

    Worker processes live on between tasks, and the C library keeps freed memory for them;
    an executor's other processes may need it.
    """

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from run(batches)
        gc.collect()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return task


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id written as text, modulo ``folds`` (a null id: fold 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % folds


def thinned(rows: DataFrame, key: str, share: float) -> DataFrame:
    """About ``share`` of the rows, chosen by the hash of ``key`` (always the same ones)."""
    steps = 1_000_000_000
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(steps)) < int(share * steps))


def bounded_sample(rows: DataFrame, key: str, text: str, max_rows: int, max_chars: int) -> DataFrame:
    """An even sample by hash of ``key``: about ``max_rows`` rows and ``max_chars`` characters.

    All rows are returned while both bounds hold.
    """
    by_rows = min(1.0, max_rows / max(rows.count(), 1))
    few = stored(thinned(rows, key, by_rows), "sample")
    chars = few.agg(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0]
    return thinned(few, key, by_rows * max_chars / chars) if chars > max_chars else few


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], object]) -> object:
    """Run ``fit`` over a bounded sample inside one task and return the fitted model."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, pd.DataFrame())
        yield pd.DataFrame({"model": [pickle.dumps(fit(pd.concat([first, *batches], ignore_index=True)))]})

    return pickle.loads(sample.repartition(1).mapInPandas(released(run), "model binary").collect()[0]["model"])


def without_ids(docs: DataFrame, id_column: str, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is not in the one-column table ``dropped``.

    The ids are stored, so Spark knows their size and broadcasts them where they are few.
    """
    gone = stored(dropped.toDF("__dropped_id").distinct(), "dropped")
    return docs.join(gone, docs[id_column] == gone["__dropped_id"], "left_anti")
