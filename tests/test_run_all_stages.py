"""The whole run on small invented landings: a clean one narrates, a dirty one is gated.

Stations, cities and readings are made up for the tests.
"""

from __future__ import annotations

from meteoflow import schemas
from meteoflow.operators.narrative_model import template_model
from meteoflow.plans.narrate import NarrativeStore
from meteoflow.plans.stages import run_all_stages
from meteoflow.sinks.tables import read_table
from tests.conftest import as_multiset
from tests.landing import inventory_line, make_landing, obs, station_line

CLEAN_LINES = [
    ("ST1.csv.gz", obs("ST1", f"202401{d:02d}", element, str(value)))
    for d in range(1, 11)
    for element, value in (("TMAX", 100 + d), ("TMIN", -20 + d), ("PRCP", d))
] + [("ST2.csv.gz", obs("ST2", f"202402{d:02d}", "TMAX", str(50 + d))) for d in range(1, 6)]

STATIONS = [
    station_line("ST1", "10.0000", "20.0000", "100.0", "AB", "FIRST"),
    station_line("ST2", "11.0000", "21.0000", "50.0", "CD", "SECOND"),
]
INVENTORY = [
    inventory_line("ST1", "TMAX", "2000", "2025"),
    inventory_line("ST1", "TMIN", "2000", "2025"),
    inventory_line("ST1", "PRCP", "2000", "2025"),
    inventory_line("ST2", "TMAX", "2000", "2025"),
]
WATCH = [("Alpha", "ST1"), ("Beta", "ST2")]


def _run(spark, inputs, warehouse):
    return run_all_stages(
        spark, inputs, warehouse, NarrativeStore.under(warehouse), template_model, "template"
    )


def test_clean_landing_narrates_once(spark, tmp_path):
    inputs = make_landing(
        spark, tmp_path, reading_lines=CLEAN_LINES, station_lines=STATIONS,
        inventory_lines=INVENTORY, watch_list=WATCH,
    )
    warehouse = str(tmp_path / "warehouse")
    first = _run(spark, inputs, warehouse)
    assert first.succeeded, first.stages
    assert first.appended_narratives.count() == 15
    mart = as_multiset(first.mart.collect())
    second = _run(spark, inputs, warehouse)
    assert second.succeeded and second.appended_narratives.count() == 0
    assert as_multiset(second.mart.collect()) == mart
    stored = read_table(spark, NarrativeStore.under(warehouse).narratives, schemas.NARRATIVES)
    assert stored.count() == 15


def test_dirty_landing_is_gated(spark, tmp_path):
    dirty = CLEAN_LINES + [("ST1.csv.gz", obs("ST1", "20240111", "TMAX", "700"))]
    inputs = make_landing(
        spark, tmp_path, reading_lines=dirty, station_lines=STATIONS,
        inventory_lines=INVENTORY, watch_list=WATCH,
    )
    outcome = _run(spark, inputs, str(tmp_path / "warehouse"))
    statuses = {s.name: s.status for s in outcome.stages}
    assert statuses["quality_report"] == "failed" and statuses["narratives"] == "skipped"
    assert outcome.appended_narratives is None and outcome.mart.count() == 16
