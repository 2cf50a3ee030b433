"""Plan properties: filters reach the scans, read-backs prune partitions, no Python in reports."""

import contextlib
import datetime as dt
import io

import pytest
from daylake.plans import app_events, identity, invoices, runs
from daylake.session import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scan_details(plan: str) -> list[list[str]]:
    """The detail lines of every Parquet scan in a formatted plan."""
    blocks, cur = [], None
    for line in plan.splitlines():
        if line.startswith("(") and "Scan parquet" in line:
            cur = []
            blocks.append(cur)
        elif cur is not None:
            if not line.strip():
                cur = None
            else:
                cur.append(line)
    return blocks


def test_top_devices_reads_one_column(spark):
    plan = plan_of(app_events.run_top_devices(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<Device_ID:string>" in plan


def test_identity_edges_keep_python_out(spark):
    plan = plan_of(identity.identity_edges(read_table(spark, data_dir("sf0.01"), "app_events")))
    assert not any(node in plan for node in PYTHON_NODES)
