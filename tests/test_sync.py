"""Bringing copies of tables up to date; all rows are made up for the tests."""

import datetime as dt

import pytest

from daylake import storage
from daylake.plans import sync

D1, D2, D3, D4 = (dt.date(2024, 3, d) for d in (1, 2, 3, 4))
SCHEMA = "name string, note string, tags array<struct<k: string, v: string>>, at timestamp, day date"
NOON = dt.datetime(2024, 3, 1, 12, 0, 0, 1)
SOURCE = [("a", "", [("x", None)], NOON, D1), ("a", "", [("x", None)], NOON, D1), ("b", None, None, None, D1),
          ("c", None, [], NOON, D2), ("d", "n", None, NOON, D3)]


def write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.partitionBy("day").parquet(path)
    return path


def rows_of(spark, path):
    return sorted(map(repr, spark.read.parquet(path).select("name", "note", "tags", "at", "day").collect()))


def files_of(spark, path, day):
    return sorted(f for f in spark.read.parquet(path).inputFiles() if f"/day={day}/" in f)


def report(df):
    return {r["day"]: tuple(r)[1:] for r in df.collect()}


def test_only_partitions_that_differ_are_rewritten(spark, scratch):
    source = write(spark, SOURCE, f"{scratch}/source")
    copy = write(spark, [*SOURCE[1:4], ("e", "old", None, None, D4)], f"{scratch}/copy")
    kept = files_of(spark, copy, D2)
    before = rows_of(spark, source)
    found = report(sync.sync_copy(spark, source, copy, "day", f"{scratch}/work"))
    assert found == {D1: ("replaced", 3, 2), D2: ("kept", 1, 1), D3: ("added", 1, 0), D4: ("removed", 0, 1)}
    assert rows_of(spark, copy) == rows_of(spark, source) == before
    assert files_of(spark, copy, D2) == kept
    again = report(sync.sync_copy(spark, source, copy, "day", f"{scratch}/work-2"))
    assert again == {D1: ("kept", 3, 3), D2: ("kept", 1, 1), D3: ("kept", 1, 1)}


@pytest.mark.parametrize("changed", [
    ("a", None, [("x", None)], NOON, D1),  # null for an empty text
    (None, "a", [("x", None)], NOON, D1),  # the same values in other columns
    ("a", "", [(None, "x")], NOON, D1),
    ("a", "", [("x", "null")], NOON, D1),
    ("a", "", [("x", None)], NOON.replace(microsecond=2), D1),
    ("b", None, None, None, D1),  # another row repeated instead
])
def test_one_changed_row_changes_the_fingerprint(spark, changed):
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (SOURCE, [changed, *SOURCE[1:]], SOURCE[::-1])]
    a, b, c = ({r["day"]: r for r in sync.partition_fingerprints(t, "day").collect()} for t in tables)
    assert a == c and a[D1] != b[D1] and a[D2] == b[D2]


def test_a_missing_copy_is_made(spark, scratch):
    source = write(spark, SOURCE, f"{scratch}/source")
    assert {r[0] for r in report(sync.sync_copy(spark, source, f"{scratch}/copy", "day", f"{scratch}/work")).values()} == {"added"}
    assert rows_of(spark, f"{scratch}/copy") == rows_of(spark, source)


@pytest.mark.parametrize("step", ["replace_partitions", "rename"])
def test_a_stopped_job_is_completed_with_a_full_report(spark, scratch, monkeypatch, step):
    source = write(spark, SOURCE, f"{scratch}/source")
    copy = write(spark, [*SOURCE[1:4], ("e", "old", None, None, D4)], f"{scratch}/copy")
    with monkeypatch.context() as m:
        where = sync if step == "replace_partitions" else storage
        real = getattr(where, step)

        def stop(*args):
            real(*args)
            raise RuntimeError("stopped")

        m.setattr(where, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            sync.sync_copy(spark, source, copy, "day", f"{scratch}/work")
    found = report(sync.sync_copy(spark, source, copy, "day", f"{scratch}/work"))
    assert found == {D1: ("replaced", 3, 2), D2: ("kept", 1, 1), D3: ("added", 1, 0), D4: ("removed", 0, 1)}
    assert rows_of(spark, copy) == rows_of(spark, source)


def test_a_write_that_loses_rows_is_noticed(spark, scratch, monkeypatch):
    source = write(spark, SOURCE, f"{scratch}/source")
    real = sync.replace_partitions
    monkeypatch.setattr(sync, "replace_partitions", lambda df, path, col: real(df.dropDuplicates(), path, col))
    with pytest.raises(RuntimeError, match="2024-03-01$"):
        sync.sync_copy(spark, source, f"{scratch}/copy", "day", f"{scratch}/work")


def test_tables_with_other_columns_are_refused(spark, scratch):
    source = write(spark, SOURCE, f"{scratch}/source")
    spark.read.parquet(source).withColumnRenamed("note", "remark").write.partitionBy("day").parquet(f"{scratch}/copy")
    with pytest.raises(ValueError, match="note, remark"):
        sync.sync_copy(spark, source, f"{scratch}/copy", "day", f"{scratch}/work")
