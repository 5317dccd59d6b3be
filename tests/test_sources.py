"""Landed files on disk (gzip CSV, fixed-width text) read back to the same tables.

File contents are made up for the tests.
"""

from __future__ import annotations

import gzip
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.sources import files, fixed_width
from tests.conftest import as_multiset
from tests.landing import station_line

LINES = {
    "ST1.csv.gz": ["ST1,20240101,TMAX,100,,,S,", "ST1,20240101,TMAX,100,,,S,", "", "ST1,2024-01-10,PRCP,3,,,S,"],
    "ST2.csv.gz": ["ST2,20240102,TMIN,-5,,X,S,0700", "ST2,20240103,TMIN"],
    "ST9.csv.gz": ["ST9,20240101,TMAX,1,,,S,"],
}


def _write_landing(folder):
    os.makedirs(folder, exist_ok=True)
    for name, lines in LINES.items():
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "ST3.csv.gz.part"), "wb"):
        pass


def test_gzip_observation_files(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _write_landing(folder)
    read = files.read_observation_files(spark, folder)
    expected = [(name, line) for name, lines in LINES.items() for line in lines]
    assert as_multiset(read.collect()) == as_multiset(expected)
    watch = spark.createDataFrame([("A", "ST1"), ("B", "ST2"), ("C", "ST2")], schemas.WATCH_LIST)
    for bound in (10, 0):  # listing-based pruning, then the read-everything fallback
        configured = files.read_configured_observation_files(spark, folder, watch, max_files=bound)
        assert configured.where(F.col("source_file") == "ST9.csv.gz").count() == 0
        assert configured.where(F.col("source_file") == "ST2.csv.gz").count() == 2 * 2
        assert configured.where(F.col("source_file") == "ST1.csv.gz").count() == 4


def test_landed_listing_without_contents(spark, tmp_path):
    folder = str(tmp_path / "listing")
    _write_landing(folder)
    listing = files.list_landed_files(spark, folder)
    names = sorted(r.path.rsplit("/", 1)[-1] for r in listing.collect())
    # The zero-byte partial download is skipped by the file scan.
    assert names == ["ST1.csv.gz", "ST2.csv.gz", "ST9.csv.gz"]
    assert listing.columns == ["path", "length", "modification_time"]


def test_fixed_width_text_file(spark, tmp_path):
    path = tmp_path / "stations.txt"
    lines = [
        station_line("ST1", "10.0000", "20.0000", "100.0", "AB", "ÅLESUND HØGDA", "GSN", "HCN", "12345"),
        station_line("ST2", "n/a", "21.0000", "-999.9", "", ""),
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    scanned = fixed_width.scan_stations(files.read_text_lines(spark, str(path))).collect()
    assert scanned[0].station_name == "ÅLESUND HØGDA" and scanned[0].wmo_id == "12345"
    assert scanned[1].station_name == "" and scanned[1].wmo_id == "" and scanned[1].latitude == "n/a"


field_text = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=0x24F), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*(field_text for _ in schemas.STATION_LAYOUT)), min_size=1, max_size=5))
def test_rendering_then_cutting_is_identity(spark, rows):
    """Render fields at their positions, then cut: the stripped fields come back."""

    def render(row):
        line = [" "] * 85
        for (name, start, length), value in zip(schemas.STATION_LAYOUT, row):
            text = value.strip()[:length]
            line[start - 1:start - 1 + len(text)] = list(text)
        return "".join(line).rstrip()

    expected = [
        tuple(value.strip()[:length].strip() for (_, _, length), value in zip(schemas.STATION_LAYOUT, row))
        for row in rows
    ]
    df = spark.createDataFrame([(render(r),) for r in rows], schemas.TEXT_LINES)
    got = [tuple(r) for r in fixed_width.scan_stations(df).collect()]
    assert got == expected


def test_real_landing_folder_gives_the_same_mart_as_tables(spark, tmp_path):
    from meteoflow.plans.models import models_from_inputs
    from tests.landing import ELEMENTS, FLAGS, make_landing
    from tests.test_edge_cases import INVENTORY_LINES, ST1_LINES, STATION_LINES, WATCH

    folder = tmp_path / "landed"
    folder.mkdir()
    station_files = {"ST1.csv.gz": ST1_LINES, "ST2.csv.gz": ["ST2,20240101,TMAX,150,,,S,"]}
    for name, lines in station_files.items():
        with gzip.open(folder / name, "wt", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    (folder / files.STATION_LIST).write_text("\n".join(STATION_LINES) + "\n", encoding="utf-8")
    (folder / files.INVENTORY_LIST).write_text("\n".join(INVENTORY_LINES) + "\n", encoding="utf-8")
    (folder / files.COUNTRY_LIST).write_text("QA Qarnesh\n", encoding="utf-8")
    watch = spark.createDataFrame(WATCH, schemas.WATCH_LIST)
    from_files = files.landing_folder_inputs(
        spark,
        str(folder),
        watch,
        element_codes=spark.createDataFrame(ELEMENTS, schemas.ELEMENT_CODES),
        flag_codes=spark.createDataFrame(FLAGS, schemas.FLAG_CODES),
    )
    from_tables = make_landing(
        spark,
        tmp_path,
        reading_lines=[(name, line) for name, lines in station_files.items() for line in lines],
        station_lines=STATION_LINES,
        inventory_lines=INVENTORY_LINES,
        watch_list=WATCH,
    )
    got = models_from_inputs(from_files).mart_daily_weather.collect()
    want = models_from_inputs(from_tables).mart_daily_weather.collect()
    assert as_multiset(got) == as_multiset(want) and len(got) > 0
    listed = {r.path.rsplit("/", 1)[-1] for r in from_files.landed_files.collect()}
    assert {"ST1.csv.gz", files.STATION_LIST} <= listed
