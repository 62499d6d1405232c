"""Physical plans: built-in expressions only, pruned scans, map-side reduction."""

import contextlib
import io

import pytest

from tidemark.plans import batch

JOBS = [n for n in dir(batch) if not n.startswith("_") and callable(getattr(batch, n))
        and getattr(getattr(batch, n), "__module__", "") == batch.__name__
        and n not in ("normalise_headers",)]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, (name, node)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(batch.load_audit(spark, sf001))
    assert "ReadSchema: struct<_source_file:string>" in plan


def test_latest_version_is_reduced_before_the_shuffle(spark, sf001):
    """No: the reduction follows the shuffle, as before it a task would have to sort all rows of the files it reads."""
    plan = _plan(batch.clean_prices(spark, sf001))
    assert "WindowGroupLimit" in plan and "Final" in plan and "Partial" not in plan


def test_lake_index_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(batch.lakes(spark, sf001))


@pytest.mark.parametrize("name, step", [("clean_prices", "Sort"), ("colliding_periods", "Sort"), ("duplicate_deliveries", "HashAggregate")])
def test_rows_are_dealt_out_before_they_are_held(spark, sf001, name, step):
    """A task that reads files holds none of their rows, however many it reads."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(batch, name)(spark, sf001).explain()
    below = out.getvalue().rpartition("Exchange hashpartitioning(")[2]
    assert "FileScan" in below and step not in below


def test_interval_times_look_the_zone_up_once(spark, sf001):
    plan = _plan(batch.clean_prices(spark, sf001))
    assert "from_utc_timestamp" in plan and "convert_timezone" not in plan and "make_timestamp" not in plan
