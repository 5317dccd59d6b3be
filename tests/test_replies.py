"""Reply checking compared with a plain-Python rendering of the same rules.

The replies below are made up for the tests: junk, apologies, fenced JSON,
truncated JSON, wrong member types, repeated and altered records.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections import Counter

import pytest

from meteoflow import schemas
from meteoflow.operators import replies
from meteoflow.sources.tables import read_input

FIELDS = ("city", "station_id", "observation_date", "narrative")


def brute_force(rows):
    """(accepted, rejects, outcomes) following the rules record by record."""
    accepted, rejects, outcomes = [], [], []
    for row in rows:
        keys = []
        for key in row["requested"]:
            k = (key["city"], key["station_id"], key["observation_date"])
            if k not in keys:
                keys.append(k)
        try:
            doc = json.loads(row["reply"]) if row["reply"] is not None else None
        except ValueError:
            doc = None
        usable = isinstance(doc, dict) and isinstance(doc.get("narratives"), list)
        n_acc = n_rej = 0
        if not usable:
            for k in keys:
                rejects.append((row["request_id"], *k, "bad_reply"))
                n_rej += 1
        else:
            taken = set()
            for rec in doc["narratives"]:
                values = {f: rec.get(f) if isinstance(rec, dict) else None for f in FIELDS}
                strings = {f: v if isinstance(v, str) else None for f, v in values.items()}
                key = (strings["city"], strings["station_id"], strings["observation_date"])
                if any(v is None for v in strings.values()):
                    rejects.append((row["request_id"], *key, "missing_field"))
                    n_rej += 1
                elif key not in keys:
                    rejects.append((row["request_id"], *key, "unrequested_key"))
                    n_rej += 1
                elif key in taken:
                    rejects.append((row["request_id"], *key, "repeated_record"))
                    n_rej += 1
                else:
                    taken.add(key)
                    accepted.append(
                        (row["request_id"], key[0], key[1], dt.date.fromisoformat(key[2]),
                         strings["narrative"], row["model_name"])
                    )
                    n_acc += 1
            for k in keys:
                if k not in taken:
                    rejects.append((row["request_id"], *k, "not_returned"))
                    n_rej += 1
        outcomes.append(
            (row["request_id"], usable, len(keys), n_acc, n_rej, usable and n_acc == len(keys))
        )
    return accepted, rejects, outcomes


def _key(city, station, date):
    return {"city": city, "station_id": station, "observation_date": date}


def _record(city, station, date, text="Mild day."):
    return {"city": city, "station_id": station, "observation_date": date, "narrative": text}


INVENTED = [
    # A complete reply.
    (1, [_key("A", "S1", "2024-01-01"), _key("B", "S2", "2024-01-01")],
     json.dumps({"narratives": [_record("A", "S1", "2024-01-01"), _record("B", "S2", "2024-01-01")]})),
    # Dropped, repeated and altered records; a number where a string belongs; extra members.
    (2, [_key("A", "S1", "2024-01-02"), _key("B", "S2", "2024-01-02"), _key("C", "S3", "2024-01-02")],
     json.dumps({"narratives": [
         _record("A", "S1", "2024-01-02"), _record("A", "S1", "2024-01-02", "Again."),
         _record("A", "s1", "2024/01/02"), {**_record("C", "S3", "2024-01-02"), "station_id": 3},
         {**_record("B", "S2", "2024-01-02"), "extra": 1}, "not an object", None]})),
    # Fenced block, apology, truncated JSON, trailing text, empty text, wrong shapes.
    (3, [_key("A", "S1", "2024-01-03")], "```json\n{\"narratives\": []}\n```"),
    (4, [_key("A", "S1", "2024-01-04")], "Sorry, I cannot help with that."),
    (5, [_key("A", "S1", "2024-01-05")], "{\"narratives\": [{\"city\": \"A\""),
    (6, [_key("A", "S1", "2024-01-06")], json.dumps({"narratives": [_record("A", "S1", "2024-01-06")]}) + " Hope this helps!"),
    (7, [_key("A", "S1", "2024-01-07")], ""),
    (8, [_key("A", "S1", "2024-01-07")], json.dumps([_record("A", "S1", "2024-01-07")])),
    (9, [_key("A", "S1", "2024-01-08")], json.dumps({"narratives": {"city": "A"}})),
    # A key requested twice counts once; Unicode text is kept.
    (10, [_key("A", "S1", "2024-01-09"), _key("A", "S1", "2024-01-09")],
     json.dumps({"narratives": [_record("A", "S1", "2024-01-09", "Frost: −3 °C, ☃")]}, ensure_ascii=False)),
    (11, [_key("A", "S1", "2024-01-10")], json.dumps({"narratives": [_record("A", "S1", "2024-01-10")]}) + "\n{}"),
    # An incomplete record, then a complete one with the same key: the second is accepted.
    (12, [_key("A", "S1", "2024-01-11")],
     json.dumps({"narratives": [{**_record("A", "S1", "2024-01-11"), "narrative": None},
                                _record("A", "S1", "2024-01-11", "Second try."),
                                _record("A", "S1", "2024-01-11", "Third.")]})),
]


def _invented_rows():
    return [
        {"request_id": rid, "requested": keys, "reply": reply, "model_name": "test-model",
         "received_at": dt.datetime(2026, 1, 1, 12, 0)}
        for rid, keys, reply in INVENTED
    ]


def _compare(df, expected):
    got = Counter(tuple(r) for r in df.collect())
    assert got == Counter(expected), (got - Counter(expected), Counter(expected) - got)


@pytest.fixture(scope="module")
def invented(spark):
    return spark.createDataFrame(_invented_rows(), schemas.MODEL_REPLIES)


@pytest.mark.parametrize("source", ["invented", "sf0.1", "odd"])
def test_replies_match_brute_force(spark, data_root, invented, source):
    if source == "invented":
        df, rows = invented, _invented_rows()
    else:
        df = read_input(spark, str(data_root / source), "model_replies")
        rows = [r.asDict(recursive=True) for r in df.collect()]
    accepted, rejects, outcomes = brute_force(rows)
    _compare(replies.parse_narratives(df), accepted)
    _compare(replies.narrative_rejects(df), rejects)
    _compare(replies.reply_outcomes(df), outcomes)


def test_complete_reply_gives_one_row_per_key(invented):
    from pyspark.sql import functions as F

    first = replies.parse_narratives(invented.where(F.col("request_id") == 1))
    assert first.count() == 2


# Randomised replies, made up for the test: each record is drawn from the
# requested keys, altered keys, incomplete or wrongly typed records.
_keys_pool = [("A", "S1", "2024-01-01"), ("A", "S2", "2024-01-01"), ("B", "S1", "2024-01-02")]


def _random_record(draw_kind, key):
    city, station, date = key
    rec = {"city": city, "station_id": station, "observation_date": date, "narrative": f"{city} {date}"}
    if draw_kind == "altered":
        rec["station_id"] = station.lower()
    elif draw_kind == "missing":
        rec.pop("narrative")
    elif draw_kind == "null":
        rec["city"] = None
    elif draw_kind == "number":
        rec["observation_date"] = 20240101
    return rec


def _reply_strategy():
    from hypothesis import strategies as st

    record = st.tuples(
        st.sampled_from(["ok", "ok", "ok", "altered", "missing", "null", "number"]),
        st.sampled_from(_keys_pool),
    ).map(lambda t: _random_record(*t))
    good = st.lists(record, max_size=6).map(lambda recs: json.dumps({"narratives": recs}))
    junk = st.sampled_from(["", "Sorry.", "```json\n{}\n```", '{"narratives": [', '{"narratives": 1}'])
    return st.one_of(good, good, junk)


def test_random_replies_match_brute_force(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    requests = st.lists(st.sampled_from(_keys_pool), min_size=1, max_size=4)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(requests, _reply_strategy()), min_size=1, max_size=12))
    def check(cases):
        rows = [
            {"request_id": i, "requested": [_key(*k) for k in keys], "reply": reply,
             "model_name": "test-model", "received_at": dt.datetime(2026, 1, 1)}
            for i, (keys, reply) in enumerate(cases)
        ]
        df = spark.createDataFrame(rows, schemas.MODEL_REPLIES)
        accepted, rejects, outcomes = brute_force(rows)
        _compare(replies.parse_narratives(df), accepted)
        _compare(replies.narrative_rejects(df), rejects)
        _compare(replies.reply_outcomes(df), outcomes)

    check()


@pytest.mark.parametrize("tail", ["]", "] and more", "], 1", " {}", ","])
def test_anything_after_the_object_makes_a_reply_unusable(spark, tail):
    good = json.dumps({"narratives": [{"city": "A", "station_id": "S", "observation_date": "2024-01-01", "narrative": "x"}]})
    rows = [(1, [("A", "S", "2024-01-01")], good, "m", None), (2, [("A", "S", "2024-01-01")], good + tail, "m", None)]
    frame = spark.createDataFrame(rows, schemas.MODEL_REPLIES)  # made-up replies
    assert {r.request_id: r.usable for r in replies.reply_outcomes(frame).collect()} == {1: True, 2: False}


def test_long_replies_are_judged_in_little_time(spark):
    # A made-up reply in which each record comes twice.
    keys = [("A", f"S{i}", "2024-01-01") for i in range(800)]
    reply = json.dumps({"narratives": [_record(*key) for key in keys * 2]})
    frame = spark.createDataFrame([(1, keys, reply, "m", None)], schemas.MODEL_REPLIES)
    started = time.monotonic()
    assert replies.parse_narratives(frame).count() == 800
    assert [r.reason for r in replies.narrative_rejects(frame).collect()] == ["repeated_record"] * 800
    assert time.monotonic() - started < 30
