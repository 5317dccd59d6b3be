"""Checking raw model replies against their requests.

A reply is usable when it is exactly one JSON object whose ``narratives`` member
is an array. A record is accepted when it is an object whose city, station_id,
observation_date and narrative are all JSON strings and whose key was
requested; each requested key is accepted once, from its first such record.

Everything needed lies in the reply's own row, so each reply is parsed once and
judged with array functions, without a join. Parsing uses Spark's VARIANT type,
which keeps JSON types, so a number is never mistaken for a string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.narratives import NARRATIVE_KEY

RECORD_FIELDS = (*NARRATIVE_KEY, "narrative")
# Put behind a reply in one JSON array with it: whatever follows the reply's object, a
# closing bracket included, then keeps this text from being the array's second element.
END_OF_REPLY = "-- here ends the reply --"


def _key(record: Column) -> Column:
    return F.struct(*[record[name].alias(name) for name in NARRATIVE_KEY])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once and not again for each element ``use`` looks at."""
    return F.get(F.transform(F.array(value), use), 0)


def _record(variant: Column) -> Column:
    """The four members of a record as strings, NULL when missing or not a string."""
    members = []
    for name in RECORD_FIELDS:
        is_text = F.schema_of_variant(F.variant_get(variant, f"$.{name}", "variant")) == "STRING"
        members.append(F.when(is_text, F.variant_get(variant, f"$.{name}", "string")).alias(name))
    return F.struct(*members)


def checked_replies(replies: DataFrame) -> DataFrame:
    """Each reply with ``usable``, its distinct requested ``keys`` and its judged ``records``.

    A record has its four members and ``reason``, which is NULL for accepted ones.
    """
    both = F.try_parse_json(F.concat(F.lit("["), "reply", F.lit(f', "{END_OF_REPLY}"]')))
    parts = F.try_variant_get(both, "$", "array<variant>")
    ends = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, 1), "$", "string") == END_OF_REPLY)
    whole = F.when(ends & ~F.col("reply").contains(END_OF_REPLY), F.get(parts, 0))
    is_object = F.coalesce(F.schema_of_variant(whole).startswith("OBJECT"), F.lit(False))
    members = F.when(is_object, F.try_variant_get(whole, "$.narratives", "array<variant>"))

    def is_complete(record: Column) -> Column:
        complete = F.lit(True)
        for name in RECORD_FIELDS:
            complete = complete & record[name].isNotNull()
        return complete

    # Only acceptable records count as the first of their key: an incomplete one
    # must not take the place of a later complete one.
    acceptable = F.transform(
        "records", lambda r: F.when(is_complete(r) & F.array_contains("keys", _key(r)), _key(r))
    )
    judged = _once(
        F.col("acceptable"),
        lambda acceptable: F.transform(
            "records",
            lambda r, i: r.withField(
                "reason",
                F.when(~is_complete(r), F.lit("missing_field"))
                .when(~F.array_contains("keys", _key(r)), F.lit("unrequested_key"))
                .when(F.array_position(acceptable, _key(r)) != i + 1, F.lit("repeated_record")),
            ),
        ),
    )
    return (
        replies.select("request_id", "model_name", F.array_distinct("requested").alias("keys"), members.alias("members"))
        .withColumn("usable", F.col("members").isNotNull())
        .withColumn("records", F.transform(F.coalesce("members", F.array().cast("array<variant>")), _record))
        .withColumn("acceptable", acceptable)
        .select("request_id", "model_name", "keys", "usable", judged.alias("records"))
    )


def _accepted() -> Column:
    return F.filter("records", lambda r: r["reason"].isNull())


def _rejected() -> Column:
    """Keys and reasons of all that cannot be stored or was not returned."""

    def because(keys: Column, reason: str) -> Column:
        return F.transform(keys, lambda k: F.struct(*[k[n].alias(n) for n in NARRATIVE_KEY], F.lit(reason).alias("reason")))

    bad_records = F.transform(
        F.filter("records", lambda r: r["reason"].isNotNull()),
        lambda r: F.struct(*[r[n].alias(n) for n in NARRATIVE_KEY], r["reason"].alias("reason")),
    )
    not_returned = F.array_except("keys", F.transform(_accepted(), _key))
    return F.when(
        F.col("usable"), F.concat(bad_records, because(not_returned, "not_returned"))
    ).otherwise(because(F.col("keys"), "bad_reply"))


def parse_narratives(replies: DataFrame) -> DataFrame:
    """Accepted records: request_id, key (date read as a date), narrative, model_name."""
    return (
        checked_replies(replies)
        .select("request_id", "model_name", F.explode(_accepted()).alias("r"))
        .select(
            "request_id",
            "r.city",
            "r.station_id",
            F.try_to_date("r.observation_date", "yyyy-MM-dd").alias("observation_date"),
            "r.narrative",
            "model_name",
        )
    )


def narrative_rejects(replies: DataFrame) -> DataFrame:
    """Everything that cannot be stored, and every requested key left without a narrative."""
    rejected = checked_replies(replies).select("request_id", F.explode(_rejected()).alias("r"))
    return rejected.select("request_id", *[f"r.{name}" for name in NARRATIVE_KEY], "r.reason")


def reply_outcomes(replies: DataFrame) -> DataFrame:
    """Per reply: usable?, keys requested, records accepted and rejected, complete?"""
    counted = checked_replies(replies).select(
        "request_id",
        "usable",
        F.size("keys").alias("n_requested"),
        F.size(_accepted()).alias("n_accepted"),
        F.size(_rejected()).alias("n_rejected"),
    )
    return counted.withColumn("complete", F.col("usable") & (F.col("n_accepted") == F.col("n_requested")))
