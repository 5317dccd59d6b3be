"""Named jobs over a landing folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the landed inputs as Parquet tables (see
:mod:`meteoflow.sources.tables`). Jobs that store tables write below the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.operators import (
    claims,
    diagnostics,
    enrich,
    gaps,
    history,
    marts,
    narrative_model,
    narratives,
    nearest,
    number_check,
    observations,
    quality,
    records,
    replies,
    staging,
    suspects,
)
from meteoflow.plans import incremental, loading, loads, narrate, renew, stages
from meteoflow.plans import models as plan_models
from meteoflow.plans.narrate import NarrativeStore
from meteoflow.session import new_work_folder
from meteoflow.sinks import tables
from meteoflow.sinks.observations import load_lines, read_typed
from meteoflow.sinks.tables import overwrite_table
from meteoflow.sources import fixed_width
from meteoflow.sources.tables import LandedInputs


def _inputs(spark: SparkSession, folder: str) -> LandedInputs:
    return LandedInputs(spark, folder)


def _load(spark: SparkSession, folder: str) -> plan_models.ObservationLoad:
    inputs = _inputs(spark, folder)
    return plan_models.load_observation_lines(inputs.reading_lines, inputs.watch_list)


def _models(spark: SparkSession, folder: str) -> plan_models.WeatherModels:
    return plan_models.models_from_folder(spark, folder)


# ---------------------------------------------------------------------------
# Observation lines
# ---------------------------------------------------------------------------


def union_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every configured station file, duplicates kept."""
    return _load(spark, folder).lines


def scan_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text fields of the configured stations' observation lines.

    Configured stations whose file has no line are exposed to SQL as the view
    ``absent_station_files``.
    """
    inputs = _inputs(spark, folder)
    observations.absent_station_files(inputs.reading_lines, inputs.watch_list).createOrReplaceTempView(
        "absent_station_files"
    )
    return observations.scan_observations(_load(spark, folder).lines)


def date_window(spark: SparkSession, folder: str) -> DataFrame:
    """Observation lines whose valid date lies in the reporting window."""
    return _load(spark, folder).in_window


def type_observations(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Type the observation lines into the table at ``target`` and read it back.

    Lenient mode sets lines that cannot be typed aside in the quarantine beside it (see
    :func:`meteoflow.sinks.observations.read_rejects`); strict mode fails if there is any.
    """
    target = target or new_work_folder(spark, "typed-observations")
    load_lines(_load(spark, folder).classified, target, strict)
    return read_typed(spark, target)


def observation_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Observation lines that cannot be typed, with the reason."""
    return _load(spark, folder).rejects


def file_station_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose own station id differs from their file's station."""
    return observations.file_station_mismatch(
        observations.scan_observations(_load(spark, folder).lines)
    )


# ---------------------------------------------------------------------------
# Fixed-width lists
# ---------------------------------------------------------------------------


def scan_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The station list cut into nine text fields."""
    return fixed_width.scan_stations(_inputs(spark, folder).station_lines)


def scan_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The element inventory cut into six text fields."""
    return fixed_width.scan_inventory(_inputs(spark, folder).inventory_lines)


def scan_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The country list cut into code and name."""
    return fixed_width.scan_countries(_inputs(spark, folder).country_lines)


# ---------------------------------------------------------------------------
# Staging and intermediate relations
# ---------------------------------------------------------------------------


def stg_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations cleaned: trimmed text, blanks as NULL, 32-bit values."""
    return staging.stg_observations(_load(spark, folder).typed)


def stg_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The station list typed: numeric coordinates and elevation, state as province."""
    return _models(spark, folder).stg_stations


def stg_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The element inventory typed: numeric coordinates, integer first and last years."""
    return _models(spark, folder).stg_inventory


def stg_configured_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The configured (city, station) pairs exactly as given."""
    return _models(spark, folder).stg_configured_stations


def target_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Configured stations with their station metadata; unlisted ones drop out."""
    return _models(spark, folder).int_target_stations


def station_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Elements and inventory year ranges reported by each target station."""
    return _models(spark, folder).int_station_elements


def scope_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned observations of target stations, with city and station name."""
    m = _models(spark, folder)
    return enrich.scope_observations(m.stg_observations, m.int_target_stations)


def inventory_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """Scoped observations whose year lies in an inventory range of their element."""
    m = _models(spark, folder)
    scoped = enrich.scope_observations(m.stg_observations, m.int_target_stations)
    return enrich.inventory_range_join(scoped, m.int_station_elements)


def weather_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The intermediate observation table: units, scaled values, meanings, verdict."""
    return _models(spark, folder).int_weather_observations


def valid_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Intermediate observations without a quality flag."""
    return _models(spark, folder).valid_observations


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """One row per configured station and day with seven measures."""
    return _models(spark, folder).mart_daily_weather


def empty_mart_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows with all seven measures missing, and the element codes behind them."""
    return marts.empty_mart_days(_models(spark, folder).valid_observations)


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Station-day-element combinations with several valid rows."""
    return marts.repeated_readings(_models(spark, folder).valid_observations)



# ---------------------------------------------------------------------------
# Data checks
# ---------------------------------------------------------------------------


def _checked_relations(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The relations with declared checks; mart rows are counted with the observations."""
    m = _models(spark, folder)
    return {name: getattr(m, name) for name in plan_models.MODEL_NAMES if name != quality.MART_RELATION}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the 22 columns declared never NULL."""
    return quality.check_not_null(_checked_relations(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated station ids where they are declared unique."""
    m = _models(spark, folder)
    # Only the three relations that declare unique station ids are built.
    return quality.check_unique(
        {name: getattr(m, name) for name, _ in quality.UNIQUE_CHECKS}
    )


def check_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature observations outside -80..60 degrees Celsius, flagged rows included."""
    return quality.check_temperature_range(_models(spark, folder).int_weather_observations)


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Negative precipitation, snowfall or snow depth observations, flagged rows included."""
    return quality.check_non_negative(_models(spark, folder).int_weather_observations)


def check_accepted_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Quality flags in the cleaned observations that the flag lookup does not know."""
    m = _models(spark, folder)
    return diagnostics.check_accepted_flags(m.stg_observations, _inputs(spark, folder).flag_codes)


def check_inventory_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows whose year range is missing or reversed."""
    return diagnostics.check_inventory_ranges(_models(spark, folder).stg_inventory)


def check_units(spark: SparkSession, folder: str) -> DataFrame:
    """Valid in-scope observations without a unit, per element."""
    return diagnostics.check_units(_models(spark, folder).valid_observations)


def check_station_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose coordinates are missing or impossible."""
    return diagnostics.check_station_coordinates(_models(spark, folder).stg_stations)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 27 checks; the report is stored and returned.

    Only counts are kept: the observations and the mart are checked in one pass.
    """
    return stages.store_quality_report(
        spark, _checked_relations(spark, folder), new_work_folder(spark, "quality-report")
    )


# ---------------------------------------------------------------------------
# Diagnostics
# ---------------------------------------------------------------------------


def missing_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Source files a run needs that have not landed yet."""
    inputs = _inputs(spark, folder)
    return diagnostics.missing_source_files(inputs.watch_list, inputs.landed_files)


def dropped_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned observations that never reach the intermediate table, with the reason."""
    m = _models(spark, folder)
    return diagnostics.dropped_observations(
        m.stg_observations, m.int_target_stations, m.int_station_elements
    )


def flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged observations per quality flag, with meaning and date span."""
    return diagnostics.flag_summary(_models(spark, folder).int_weather_observations)


def configured_station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured station: listed, landed, lines, elements and mart days."""
    inputs = _inputs(spark, folder)
    m = _models(spark, folder)
    return diagnostics.configured_station_coverage(
        inputs.watch_list,
        m.stg_stations,
        inputs.landed_files,
        inputs.reading_lines,
        m.stg_inventory,
        m.mart_daily_weather,
    )


# ---------------------------------------------------------------------------
# Narratives
# ---------------------------------------------------------------------------


def _pending(spark: SparkSession, folder: str, keys=narratives.STATION_KEY) -> DataFrame:
    mart = _models(spark, folder).mart_daily_weather
    return narratives.pending_records(mart, _inputs(spark, folder).narrative_log, keys)


def pending_records(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows with no stored narrative for their station and day."""
    return _pending(spark, folder)


def pending_records_city_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows with no stored narrative for their city and day (the older resume key)."""
    return _pending(spark, folder, narratives.CITY_KEY)


def next_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The next request: the first hundred pending rows by date, city and station."""
    return narratives.next_batch(_pending(spark, folder))


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All pending rows numbered into consecutive requests of at most a hundred."""
    return narratives.assign_batches(_pending(spark, folder))


def narrative_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON record sent to the model for each pending row."""
    return narratives.narrative_payloads(_pending(spark, folder))


def narrative_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One model prompt per request batch: writing rules and the batch payloads."""
    prompts = narratives.narrative_prompts(narratives.assign_batches(_pending(spark, folder)))
    return prompts.select("batch_no", "n_records", "prompt")


def generate_narratives(spark: SparkSession, folder: str) -> DataFrame:
    """One call of the offline template model per request batch of the pending rows."""
    prompts = narratives.narrative_prompts(narratives.assign_batches(_pending(spark, folder)))
    replies = narrative_model.call_model(prompts, narrative_model.template_model)
    return replies.join(prompts.select("batch_no", "n_records"), "batch_no").select(
        "batch_no",
        "n_records",
        F.lit(narrative_model.TEMPLATE_MODEL_NAME).alias("model_name"),
        "reply",
        "error",
    )


def parse_narratives(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records of the raw model replies."""
    return replies.parse_narratives(_inputs(spark, folder).model_replies)


def narrative_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Everything in the model replies that cannot be stored, with the reason."""
    return replies.narrative_rejects(_inputs(spark, folder).model_replies)


def reply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per model reply: usable, requested, accepted, rejected and complete."""
    return replies.reply_outcomes(_inputs(spark, folder).model_replies)


def repeated_narratives(spark: SparkSession, folder: str) -> DataFrame:
    """Narrative keys stored more than once."""
    return narratives.repeated_narratives(_inputs(spark, folder).narrative_log)


def mart_with_narratives(spark: SparkSession, folder: str) -> DataFrame:
    """Each mart row beside its latest stored narrative."""
    mart = _models(spark, folder).mart_daily_weather
    return narratives.mart_with_narratives(mart, _inputs(spark, folder).narrative_log)


def narrative_number_check(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers quoted in stored narratives that no mart value supports."""
    mart = _models(spark, folder).mart_daily_weather
    return number_check.narrative_number_check(_inputs(spark, folder).narrative_log, mart)


def narrative_claim_check(spark: SparkSession, folder: str) -> DataFrame:
    """What stored narratives say about the weather, each claim judged by the mart."""
    mart = _models(spark, folder).mart_daily_weather
    return claims.narrative_claim_check(_inputs(spark, folder).narrative_log, mart)


def _narrative_table_copy(spark: SparkSession, folder: str, warehouse: str) -> NarrativeStore:
    """A narrative store whose table starts as the landed narrative log."""
    store = NarrativeStore.under(warehouse)
    overwrite_table(_inputs(spark, folder).narrative_log, store.narratives)
    return store


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create-if-absent on an existing narrative table, twice: its rows stay as they were."""
    warehouse = new_work_folder(spark, "ensure-table")
    store = _narrative_table_copy(spark, folder, warehouse)
    for _ in range(2):
        tables.ensure_table(spark, store.narratives, schemas.NARRATIVES)
    return tables.read_table(spark, store.narratives, schemas.NARRATIVES)


def append_narratives(spark: SparkSession, folder: str) -> DataFrame:
    """Append the accepted records of the model replies to the narrative table."""
    warehouse = new_work_folder(spark, "append-narratives")
    store = _narrative_table_copy(spark, folder, warehouse)
    accepted = replies.parse_narratives(_inputs(spark, folder).model_replies)
    stamp = F.lit(
        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    ).cast("timestamp_ntz")
    tables.append_table(
        accepted.select(*narratives.NARRATIVE_KEY, "narrative", "model_name", stamp.alias("generated_at")),
        store.narratives,
    )
    return tables.read_table(spark, store.narratives, schemas.NARRATIVES)


def narratives_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Narrate all pending mart rows with the offline template model; return what was appended."""
    warehouse = new_work_folder(spark, "narratives")
    store = _narrative_table_copy(spark, folder, warehouse)
    stored = loading.store_models(spark, _models(spark, folder), warehouse)
    return narrate.narrate_pending(
        spark,
        stored.mart_daily_weather,
        store,
        narrative_model.template_model,
        narrative_model.TEMPLATE_MODEL_NAME,
    )


# ---------------------------------------------------------------------------
# Stored tables and whole runs
# ---------------------------------------------------------------------------


def full_refresh_sink(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the typed observations into ``target`` twice, replacing it whole; read it back.

    Whatever the target held before is gone after the first write, and the
    second write does not add rows. The table is stored partitioned by year.
    """
    target = target or loading.raw_path(new_work_folder(spark, "full-refresh"), "raw_observations")
    # Both writes take the same stored rows, so the landed lines are parsed once.
    current = type_observations(spark, folder)
    for _ in range(2):
        tables.overwrite_observations(current, target)
    return tables.read_table(spark, target, schemas.RAW_OBSERVATIONS)


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven raw tables (lenient, with quarantine) and count what they hold."""
    warehouse = new_work_folder(spark, "raw-load")
    return loading.load_raw_tables(spark, _inputs(spark, folder), warehouse)


def build_weather_models(spark: SparkSession, folder: str) -> DataFrame:
    """Load, build and store the layered relations; count each through its stored copy."""
    warehouse = new_work_folder(spark, "models")
    loading.load_raw_tables(spark, _inputs(spark, folder), warehouse)
    return loading.model_counts(loading.build_stored_models(spark, warehouse))


def layer_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the raw tables and derived relations by name and count each through SQL."""
    warehouse = new_work_folder(spark, "views")
    loading.load_raw_tables(spark, _inputs(spark, folder), warehouse)
    loading.build_stored_models(spark, warehouse)
    names = plan_models.RAW_TABLE_NAMES + plan_models.MODEL_NAMES
    query = " UNION ALL ".join(
        f"SELECT '{name}' AS relation, count(*) AS row_count FROM {name}" for name in names
    )
    return spark.sql(query)


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run from landed inputs; returns the stored mart."""
    warehouse = new_work_folder(spark, "run")
    store = _narrative_table_copy(spark, folder, warehouse)
    outcome = stages.run_all_stages(
        spark,
        _inputs(spark, folder),
        warehouse,
        store,
        narrative_model.template_model,
        narrative_model.TEMPLATE_MODEL_NAME,
    )
    return outcome.mart


def inventory_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Observations lost to missing or out-of-range inventory lines, per station, element and year."""
    return diagnostics.inventory_coverage_gaps(dropped_observations(spark, folder))


def monthly_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The month's weather per configured station: days, mean and extreme temperatures, rain, snow."""
    return marts.monthly_station_summary(_models(spark, folder).mart_daily_weather)


# ---------------------------------------------------------------------------
# Later loads, the station record and substitutes
# ---------------------------------------------------------------------------


def station_day_history(spark: SparkSession, folder: str) -> DataFrame:
    """The values each station, day and element took across successive loads.

    Shows how the largest-value rule settled late and re-sent lines.
    """
    inputs = _inputs(spark, folder)
    return history.station_day_history(
        loads.valid_observations_of_loads(inputs, loads.lines_of_all_loads(inputs)), history.load_numbers(inputs.later_lines)
    )


def narrative_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Stored narratives whose mart row changed after they were generated.

    Narratives are never refreshed when a measurement changes, so these may be wrong.
    """
    inputs = _inputs(spark, folder)
    valid = loads.valid_observations_of_loads(inputs, loads.lines_of_all_loads(inputs))
    valid = enrich.with_scaled_values(valid, inputs.element_codes)
    return history.narrative_freshness(inputs.narrative_log, history.measure_changes(valid))


def renew_narratives(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the narratives of days whose measures changed since; return the rows written."""
    inputs = _inputs(spark, folder)
    store = _narrative_table_copy(spark, folder, new_work_folder(spark, "renewed-narratives"))
    lines = loads.lines_of_all_loads(inputs)
    valid = enrich.with_scaled_values(loads.valid_observations_of_loads(inputs, lines), inputs.element_codes)
    mart = plan_models.models_from_inputs(inputs.with_reading_lines(lines.drop(loads.LOADED_AT))).mart_daily_weather
    return renew.renew_outdated(
        spark,
        mart,
        history.measure_changes(valid),
        store,
        narrative_model.template_model,
        narrative_model.TEMPLATE_MODEL_NAME,
    )


def days_against_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each reported day beside the station's days of the same month before the report window.

    Shows unusual days: how many earlier ones were at least as hot, as cold and as wet.
    """
    # Days are independent of each other, so one mart holds the report and the record.
    inputs = _inputs(spark, folder)
    whole = plan_models.models_from_inputs(inputs, start_date=dt.date.min)
    return records.days_against_record(
        whole.mart_daily_weather, observations.DEFAULT_START_DATE, n_stations=inputs.watch_list.count()
    )


def substitute_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest station for each element that a configured station lacks in the report window.

    Helps to complete the watch list.
    """
    m = _models(spark, folder)
    return nearest.substitute_stations(
        m.stg_configured_stations,
        m.stg_stations,
        m.stg_inventory,
        _inputs(spark, folder).element_codes,
        observations.DEFAULT_START_DATE.year,
        observations.DEFAULT_END_DATE.year,
    )


def change_report_window(
    spark: SparkSession,
    folder: str,
    start_date: dt.date = dt.date(1990, 1, 1),
    end_date: dt.date = dt.date(2026, 12, 31),
) -> DataFrame:
    """Move the stored mart to another report window, here the stations' whole record."""
    inputs = _inputs(spark, folder)
    work = new_work_folder(spark, "report-window")
    mart = f"{work}/mart_daily_weather"
    incremental.store_daily_mart(spark, inputs, mart)
    incremental.move_report_window(spark, inputs, mart, f"{work}/observations", start_date, end_date)
    return incremental.read_mart(spark, mart)


def apply_later_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Take all later deliveries into the stored lines and mart; account for what each changed."""
    inputs = _inputs(spark, folder)
    store = new_work_folder(spark, "later-loads")
    loads.store_first_load(spark, inputs, store)
    loads.take_later_loads(spark, inputs, store)
    return loads.read_account(spark, store)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of days on which a configured station has no value for a measure."""
    m = _models(spark, folder)
    return gaps.reporting_gaps(
        m.stg_configured_stations,
        m.mart_daily_weather,
        m.stg_observations,
        observations.DEFAULT_START_DATE,
        observations.DEFAULT_END_DATE,
    )


def suspect_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Unflagged mart values that contradict each other or the days around them."""
    return suspects.suspect_measures(_models(spark, folder).mart_daily_weather)
