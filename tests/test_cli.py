"""The command line lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

from meteoflow.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == job_names()
    assert "daily_weather" in printed and "run_all_stages" in printed


def test_job_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "countries")
    assert main(["job", "scan_countries", "--landing", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/country_lines.parquet").count()


def test_run_over_a_folder_of_files(spark, sf0001, tmp_path, capsys):
    import gzip

    from tests.test_edge_cases import INVENTORY_LINES, ST1_LINES, STATION_LINES

    folder = tmp_path / "landing"
    folder.mkdir()
    with gzip.open(folder / "ST1.csv.gz", "wt", encoding="utf-8") as handle:
        handle.write("\n".join(ST1_LINES) + "\n")
    (folder / "station-list.txt").write_text("\n".join(STATION_LINES) + "\n", encoding="utf-8")
    (folder / "station-inventory.txt").write_text("\n".join(INVENTORY_LINES) + "\n", encoding="utf-8")
    (folder / "country-list.txt").write_text("QA Qarnesh\n", encoding="utf-8")
    watch = tmp_path / "watch.csv"
    watch.write_text("city,station_id\nAlpha,ST1\n", encoding="utf-8")  # made-up station
    code = main(["run", "--files", str(folder), "--watch-list", str(watch), "--lookups", sf0001, "--warehouse", str(tmp_path / "wh")])
    printed = capsys.readouterr().out
    # The made-up readings include out-of-range temperatures, so the gate stops narration.
    assert code == 1 and "quality_report: failed" in printed and "narratives: skipped" in printed
    assert spark.read.parquet(str(tmp_path / "wh" / "models" / "mart_daily_weather")).count() > 0
