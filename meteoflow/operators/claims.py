"""Checking what narratives say about the weather against the mart, statement by statement.

A narrative is cut into sentences. Rules find the claims of each one: a number given for a
certain measure, its absence or presence in words, words for how warm or windy it was, a
date, weather that no station measures, and comparisons with other days. Each claim is
``supported`` or ``contradicted`` by the mart row of the station day, or ``unsupported``
where the row has no value that could tell. A sentence without any known claim is listed as
``unrecognised``, so nothing that a narrative says passes unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.operators.number_check import one_decimal

SUPPORTED, CONTRADICTED, UNSUPPORTED, UNRECOGNISED = "supported", "contradicted", "unsupported", "unrecognised"

_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?)"
# Up to two words between a measure's name and its number.
_GAP = r"(?: [a-z]+){0,2} "
_DEGREES = r" *(?:°C|degrees)"

# What is said to have been measured: measure, and a pattern whose group is the number.
NUMBERS = (
    ("tmax_c", rf"\b(?:highs?|maximum)\b{_GAP}{_NUMBER}{_DEGREES}"),
    ("tmax_c", rf"\branged from {_NUMBER}{_DEGREES} to {_NUMBER}{_DEGREES}"),
    ("tmin_c", rf"\b(?:lows?|minimum)\b{_GAP}{_NUMBER}{_DEGREES}"),
    ("tmin_c", rf"\branged from {_NUMBER}{_DEGREES}"),
    ("tavg_c", rf"\b(?:mean|average)\b{_GAP}{_NUMBER}{_DEGREES}"),
    ("precipitation_mm", rf"\b(?:precipitation|rain|rainfall)\b{_GAP}{_NUMBER} *mm"),
    ("snowfall_mm", rf"\bsnowfall\b{_GAP}{_NUMBER} *mm"),
    ("snow_depth_mm", rf"\bsnow (?:depth|cover)\b{_GAP}{_NUMBER} *mm"),
    ("avg_wind_speed_ms", rf"\bwinds?\b{_GAP}{_NUMBER} *m/s"),
)

_NONE_OF = r"\b(?:no|without|free of)(?: any| measurable| new)? "
# Words for a measure: measure, pattern, and the lowest and highest value that bears them out.
# The temperature words are judged by the day's high, frost by its low.
WORDS = (
    ("precipitation_mm", rf"{_NONE_OF}(?:precipitation|rain|rainfall)\b|\b(?:dry|rainless)\b", None, 0.0),
    ("precipitation_mm", r"\b(?:rained|rainy|wet|showers?|drizzle|downpours?)\b", 0.1, None),
    ("snowfall_mm", rf"{_NONE_OF}(?:snow|snowfall)\b", None, 0.0),
    ("snowfall_mm", r"\b(?:snowed|snowy|snow fell|flurries|blizzard)\b", 0.1, None),
    ("snow_depth_mm", r"\bsnow (?:lay|on the ground|covered)\b|\bsnow-covered\b", 0.1, None),
    ("tmax_c", r"\b(?:hot|sweltering|scorching)\b", 28.0, None),
    ("tmax_c", r"\bwarm\b", 18.0, None),
    ("tmax_c", r"\bmild\b", 8.0, 24.0),
    ("tmax_c", r"\b(?:cool|chilly)\b", None, 18.0),
    ("tmax_c", r"\b(?:cold|icy|bitter|frigid)\b", None, 8.0),
    ("tmin_c", r"\b(?:frost|frosty|freezing|below zero)\b", None, 0.0),
    ("avg_wind_speed_ms", r"\b(?:windy|breezy|gusty|strong winds?)\b", 5.0, None),
    ("avg_wind_speed_ms", r"\b(?:calm|windless|light winds?)\b", None, 3.5),
)

# What no mart row can bear out: claim and pattern.
BEYOND_RECORD = (
    ("unmeasured_weather", r"\b(?:sun|sunny|sunshine|clouds?|cloudy|overcast|clear skies|fog|foggy|mist|misty|haze|humid|humidity|thunder|thunderstorms?|lightning|storms?|stormy|hail|pressure)\b"),
    ("other_days", r"\b(?:preceding|previous|following|recent) (?:days?|weeks?)\b|\b(?:yesterday|tomorrow|usual|unusually|seasonal|unremarkable|record-breaking|than average|than normal)\b"),
)

_ISO_DATE = r"\b([0-9]{4}-[0-9]{2}-[0-9]{2})\b"
_LONG_DATE = r"\b([A-Z][a-z]+ [0-9]{1,2}, [0-9]{4})\b"


def _claim(claim: str, measure: str | None, verdict: Column) -> Column:
    return F.struct(
        F.lit(claim).alias("claim"), F.lit(measure).cast("string").alias("measure"), verdict.alias("verdict")
    )


def _verdict(holds: Column) -> Column:
    """The verdict for a test that is NULL where the mart has no value."""
    return F.when(holds, SUPPORTED).when(~holds, CONTRADICTED).otherwise(UNSUPPORTED)


def _claims(sentence: Column) -> Column:
    """All claims of a sentence, judged by the measures beside it."""
    found = []
    for measure, pattern in NUMBERS:
        # The last group is the number: a range names the low before the high.
        group = 2 if pattern.count(_NUMBER) == 2 else 1
        number = F.regexp_extract(sentence, f"(?i){pattern}", group)
        holds = one_decimal(number) == one_decimal(F.col(measure))
        found.append(F.when(number != "", _claim("number", measure, _verdict(holds))))
    for measure, pattern, low, high in WORDS:
        value, holds = F.col(measure), F.lit(True)
        if low is not None:
            holds = holds & (value >= low)
        if high is not None:
            holds = holds & (value <= high)
        found.append(F.when(sentence.rlike(f"(?i){pattern}"), _claim("words", measure, _verdict(holds))))
    for claim, pattern in BEYOND_RECORD:
        found.append(F.when(sentence.rlike(f"(?i){pattern}"), _claim(claim, None, F.lit(UNSUPPORTED))))
    for pattern, form in ((_ISO_DATE, "yyyy-MM-dd"), (_LONG_DATE, "MMMM d, yyyy")):
        date = F.regexp_extract(sentence, pattern, 1)
        # Text in the form of a date that is none, such as a 30 February, is no date of this day.
        holds = F.coalesce(F.try_to_date(date, form) == F.col("observation_date"), F.lit(False))
        found.append(F.when(date != "", _claim("date", None, _verdict(holds))))
    return F.array_compact(F.array(*found))


def narrative_claim_check(narratives: DataFrame, mart: DataFrame) -> DataFrame:
    """One row per claim of each stored narrative, with its ``verdict``.

    ``statement_no`` counts the narrative's sentences from 1. Repeated narratives are each
    checked. Names of places are left out of the search, as they may hold words for weather.
    """
    days = mart.groupBy("station_id", "observation_date").agg(*[F.max(c).alias(c) for c in schemas.MEASURE_COLUMNS])
    sentences = F.split(F.trim("narrative"), r"(?<=[.!?])\s+")
    statements = narratives.where("narrative is not null").select(
        "city", "station_id", "observation_date", "generated_at", F.posexplode(sentences).alias("at", "statement")
    )
    said = F.when(F.length(F.trim("city")) > 0, F.replace("statement", F.trim("city"), F.lit("it"))).otherwise(F.col("statement"))
    nothing_known = F.array(_claim(UNRECOGNISED, None, F.lit(UNRECOGNISED)))
    judged = (
        statements.where("statement <> ''")
        .join(days, ["station_id", "observation_date"], "left")
        .withColumn("said", said)
        .withColumn("claims", _claims(F.col("said")))
    )
    return judged.select(
        "city",
        "station_id",
        "observation_date",
        "generated_at",
        (F.col("at") + 1).alias("statement_no"),
        "statement",
        F.inline(F.when(F.size("claims") > 0, F.col("claims")).otherwise(nothing_known)),
    )
