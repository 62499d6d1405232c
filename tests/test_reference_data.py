"""Headers, reference file scans, grid points and lakes."""

import os

import pytest

from tidemark.functions.names import clean_column, clean_columns
from tidemark.plans import files
from tidemark.sources.csv import read_reference_csv


@pytest.mark.parametrize("given, expected", [
    ("Inflow (m³/s)", "inflow_m3_s"), ("  Gate  No. 7 ", "gate_no_7"), ("_loaded At", "_loaded_at"), ("__Turbine__", "_turbine"),
    ("Höhe", "h_he"), ("MeanFlow", "meanflow"), ("%", ""), ("", ""),
])
def test_header_names(given, expected):
    assert clean_column(given) == expected
    assert clean_column(expected) == expected


def test_header_collision_fails():
    with pytest.raises(ValueError):
        clean_columns(["Lake Level", "lake_level"])


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_only_matching_names_in_any_subfolder(spark, tmp_path):
    # Made-up gauge files at three depths; notes and the index don't match.
    for at, name in enumerate(["a_QQA_Storage_1.csv", "x/b_QQB_Storage_2.csv", "x/y/c_QQC_Storage_3.csv", "x/index.csv", "x/Storage.txt"]):
        _write(str(tmp_path / name), f"Gauge no.,Fill %\ng{at},{at * 11}\n")
    rows = read_reference_csv(spark, str(tmp_path), "*_Storage_*.csv").orderBy("gauge_no").collect()
    assert [(r.gauge_no, r.fill, os.path.basename(r._source_file)[0]) for r in rows] == [
        ("g0", "0", "a"), ("g1", "11", "b"), ("g2", "22", "c")]
    scan = files.lake_file_scan(spark, str(tmp_path)).collect()
    assert {(r.site_code, r.rows) for r in scan} == {("QQA", 1), ("QQB", 1), ("QQC", 1)}


def test_files_with_another_column_order_fail(spark, tmp_path):
    _write(str(tmp_path / "1.csv"), "level,day\n3,2020-05-06\n")
    _write(str(tmp_path / "2.csv"), "day,level\n2020-05-07,4\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_reference_csv(spark, str(tmp_path)).collect()


def test_no_matching_file_is_a_clear_error(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError, match="No files matching"):
        read_reference_csv(spark, str(tmp_path / "empty"), "*_Storage_*.csv")


def test_reordered_header_is_reported(spark, tmp_path):
    _write(str(tmp_path / "p" / "a.csv"),
           "TradingDate,TradingPeriod,PointOfConnection,DollarsPerMegawattHour\n2025-07-01,1,NDA2201,1\n")
    _write(str(tmp_path / "p" / "deeper" / "b.csv"),
           "TradingPeriod,TradingDate,PointOfConnection,DollarsPerMegawattHour\n1,2025-07-01,NDA2201,1\n")
    got = {os.path.basename(r.source_file): r.header_ok
           for r in files.price_header_check(spark, str(tmp_path / "p")).collect()}
    assert got == {"a.csv": True, "b.csv": False}


GRID = ("poccode string, currentflag string, island string, zone string, "
        "networkreportingregion string, description string, nztmeasting string, nztmnorthing string")
