"""Calling a text model once per request batch, and an offline template model.

A model is any function from prompt text to reply text; models that take
keyword arguments also receive the generation settings. Calls run inside
``mapInPandas`` tasks, one prompt at a time, so the number of partitions bounds
how many requests are in flight. A failing call yields a NULL reply with the
error text instead of failing the other batches.
"""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from meteoflow.operators.narratives import PROMPT_RULES

Model = Callable[..., str]

TEMPLATE_MODEL_NAME = "template-narrator"

# Generation settings sent with every request: a JSON reply and little randomness.
GENERATION_SETTINGS = {"temperature": 0.2, "response_format": "json"}


def _accepts_settings(model: Model) -> bool:
    """True when ``model`` takes keyword arguments beyond the prompt."""
    try:
        params = inspect.signature(model).parameters.values()
    except (TypeError, ValueError):
        return False
    return any(p.kind is inspect.Parameter.VAR_KEYWORD for p in params) or {
        "temperature",
        "response_format",
    } <= {p.name for p in params}


_TEMPERATURES = (("tmax_c", "a high of"), ("tmin_c", "a low of"), ("tavg_c", "a mean of"))
_DEPTHS = (
    ("precipitation_mm", "precipitation"),
    ("snowfall_mm", "snowfall"),
    ("snow_depth_mm", "snow depth"),
)


def prompt_records(prompt: str) -> list[dict]:
    """The JSON records listed after the writing rules of a prompt."""
    _, _, body = prompt.partition(PROMPT_RULES)
    return [json.loads(line) for line in body.splitlines() if line.strip()]


def _sentence_for(record: dict) -> str:
    temps = [f"{label} {record[key]:.1f} °C" for key, label in _TEMPERATURES if key in record]
    depths = [f"{label} of {record[key]:.1f} mm" for key, label in _DEPTHS if key in record]
    place = f"{record['city']} (station {record['station_id']}) on {record['observation_date']}"
    facts = []
    if temps:
        facts.append("Temperatures were " + ", ".join(temps) + ".")
    if depths:
        facts.append("There was " + ", ".join(depths) + ".")
    if "avg_wind_speed_ms" in record:
        facts.append(f"Mean wind speed was {record['avg_wind_speed_ms']:.1f} m/s.")
    # The place has a sentence of its own unless the facts already fill three.
    if len(facts) == 3:
        return f"In {place}, t{facts[0][1:]} {facts[1]} {facts[2]}"
    return " ".join([f"This is the report for {place}.", *facts])


def template_model(prompt: str, **settings) -> str:
    """A deterministic offline model: one templated narrative per record of the prompt.

    Generation settings are accepted and ignored: the output never varies.
    """
    narratives = [
        {
            "city": r["city"],
            "station_id": r["station_id"],
            "observation_date": r["observation_date"],
            "narrative": _sentence_for(r),
        }
        for r in prompt_records(prompt)
    ]
    return json.dumps({"narratives": narratives}, ensure_ascii=False)


REPLY_SCHEMA = "batch_no bigint, reply string, error string"


def asker(model: Model, settings: dict | None = None) -> Callable[[str], tuple[str | None, str | None]]:
    """A function from a prompt to the model's reply and error, one of them None.

    ``settings`` (default: JSON output, temperature 0.2) are passed as keyword arguments to
    models that accept them.
    """
    options = dict(GENERATION_SETTINGS if settings is None else settings) if _accepts_settings(model) else {}

    def ask(prompt: str) -> tuple[str | None, str | None]:
        try:
            return model(prompt, **options), None
        except Exception as exc:  # a failed request must not fail the others
            return None, f"{type(exc).__name__}: {exc}"

    return ask


def call_model(
    prompts: DataFrame,
    model: Model,
    partitions: int | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """One model call per prompt row: ``(batch_no, prompt)`` -> ``(batch_no, reply, error)``.

    ``partitions`` spreads the prompts over that many tasks by batch range, which
    caps the number of concurrent calls. For ``settings`` see :func:`asker`.
    """
    requests = prompts.select("batch_no", "prompt")
    if partitions:
        requests = requests.repartitionByRange(partitions, "batch_no")
    ask = asker(model, settings)

    def run(frames):
        for frame in frames:
            answers = [ask(prompt) for prompt in frame["prompt"]]
            yield pd.DataFrame(
                {"batch_no": frame["batch_no"], "reply": [a[0] for a in answers], "error": [a[1] for a in answers]}
            )

    return requests.mapInPandas(run, REPLY_SCHEMA)
