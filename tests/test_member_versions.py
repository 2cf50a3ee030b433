import datetime as dt

import pytest

from daylake.plans import member_versions as mv
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_history_matches_reference_sql(spark, scale):
    d = data_dir(scale)
    assert_same_rows(mv.run_member_history(spark, d), duck(d), mv.MEMBER_HISTORY_SQL)


def _diff(rows, before, after, fields):
    """Plain version: sets of field values per member and snapshot."""
    sides = ({}, {})
    for r in rows:
        for side, day in zip(sides, (before, after)):
            if r["data_atualizacao"] == day:
                for f in fields:
                    side.setdefault(r["_id"], {}).setdefault(f, set()).add(repr(r[f]))
    old, new = sides
    out = {i: ("removed", []) for i in old.keys() - new.keys()} | {i: ("added", []) for i in new.keys() - old.keys()}
    for i in old.keys() & new.keys():
        if names := sorted(f for f in fields if old[i][f] != new[i][f]):
            out[i] = ("changed", names)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_diff_matches_a_plain_version(spark, scale):
    snapshots = spark.read.parquet(f"{data_dir(scale)}/member_snapshots.parquet")
    before, after = mv.latest_load_dates(snapshots)
    rows = snapshots.collect()
    fields = [c for c in snapshots.columns if c not in ("_id", "data_atualizacao")]
    for a, b in ((before, after), (after, before)):
        got = {r._id: (r.change, r.changed_fields) for r in mv.member_snapshot_diff(snapshots, a, b).collect()}
        assert got == _diff(rows, a, b, fields)


def test_null_differs_from_empty_list(spark):
    a, b = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    df = spark.createDataFrame([("x", None, a), ("x", [], b), ("y", None, a), ("y", None, b), ("y", None, b)],
                               "_id string, phones array<string>, data_atualizacao date")
    assert [tuple(r) for r in mv.member_snapshot_diff(df, a, b).collect()] == [("x", "changed", ["phones"])]
    assert mv.member_history(df).count() == 3
