"""Observation line classification compared with a plain-Python reading of the rules.

Lines are generated from made-up pieces: valid, impossible and malformed dates,
padded, signed, non-integer and out-of-range values, short and long lines.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteoflow.operators import observations

START, END = observations.DEFAULT_START_DATE, observations.DEFAULT_END_DATE

DATES = ["20240101", "20251231", "20231231", "20260101", "20240229", "20230229", "20240230",
         "2024-01-10", "2024011", "202401011", "", "abcdefgh", "19900615", " 20240105"]
VALUES = ["12", " 12 ", "\t-5", "+7", "-0", "abc", "12.5", "", " ", "1e2",
          "9223372036854775807", "9223372036854775808", "-9223372036854775808",
          "-9223372036854775809", "0012"]


def expected_status(line: str) -> tuple:
    fields = line.split(",")
    text = fields[1] if len(fields) > 1 else None
    date = None
    if text is not None and re.fullmatch(r"[0-9]{8}", text):
        try:
            date = dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            date = None
    if date is None:
        return ("bad_date", None, None)
    if not START <= date <= END:
        return ("outside_window", date, None)
    if len(fields) < 8:
        return ("short_line", date, None)
    value = fields[3].strip(" \t")
    if not re.fullmatch(r"[+-]?[0-9]+", value) or not -(2**63) <= int(value) < 2**63:
        return ("bad_value", date, None)
    return ("typed", date, int(value))


line_strategy = st.builds(
    lambda date, value, n, flag: ",".join(
        (["ST1", date, "TMAX", value, "", flag, "S", "0700", "extra"])[:n]
    ),
    st.sampled_from(DATES),
    st.sampled_from(VALUES),
    st.integers(min_value=1, max_value=9),
    st.sampled_from(["", " ", "X", "?"]),
)


def test_classification_matches_rules(spark):
    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(line_strategy, min_size=1, max_size=40))
    def check(lines):
        df = spark.createDataFrame([("ST1.csv.gz", line) for line in lines], "source_file string, line string")
        got = Counter(
            (r.line, r.status, r.date if r.status != "bad_date" else None, r.value if r.status == "typed" else None)
            for r in observations.classify_lines(df).collect()
        )
        want = Counter((line, *expected_status(line)) for line in lines)
        assert got == want

    check()
