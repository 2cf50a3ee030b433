"""Jobs that rewrite stored tables, with stops between partitions; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.operators import rewrite
from daylake.plans import drift, erasure
from daylake.schemas import CSV_LOAD_DATE_COL, JSON_LOAD_DATE_COL

D1, D2, D3 = (dt.date(2024, 3, d) for d in (1, 2, 3))


def rows_of(df):
    return sorted(map(repr, df.collect()))


def stop_at(monkeypatch, call: int):
    """Let the given replacing write fail after it has destroyed the first partition it was to replace."""
    real, calls = rewrite.replace_partitions, []

    def replace(df, path, col):
        calls.append(path)
        if len(calls) == call:
            first = df.agg(F.min(col)).first()[0]
            df.limit(0).drop(col).write.mode("overwrite").parquet(f"{path}/{col}={first}")
            raise RuntimeError("stopped")
        real(df, path, col)

    monkeypatch.setattr(rewrite, "replace_partitions", replace)


def raw_tables(spark, root):
    invoices = [(1, ("gone",), D1), (2, ("here",), D1), (2, ("here",), D1), (3, None, D2), (4, ("gone",), D3), (4, ("gone",), D3)]
    events = [("gone", "d1", "a1", "ip", "open", D1), (None, "d2", "a2", "ip", "open", D1), ("here", "d3", "a3", "ip", "buy", D2),
              ("Gone", "d4", "a4", "ip", "buy", D3)]
    members = [("x", "gone", D1), ("x", "gone", D1), ("y", "here", D2), ("z", None, D2), ("y", "here", D3), ("w", "gone too", D2)]
    paths = {n: f"{root}/{n}" for n in erasure.TABLES}
    spark.createDataFrame(invoices, f"number int, customer struct<loyalty_id: string>, {JSON_LOAD_DATE_COL} date").write.partitionBy(
        JSON_LOAD_DATE_COL).parquet(paths["invoice_docs"])
    spark.createDataFrame(events, "Customer_User_ID string, Device_ID string, Advertising_ID string, IP string, Event_Name string, "
                          f"{CSV_LOAD_DATE_COL} date").write.partitionBy(CSV_LOAD_DATE_COL).parquet(paths["app_events"])
    spark.createDataFrame(members, f"_id string, loyalty_id string, {CSV_LOAD_DATE_COL} date").write.partitionBy(
        CSV_LOAD_DATE_COL).parquet(paths["member_snapshots"])
    return paths


ERASED = [("app_events", D1, 1), ("invoice_docs", D1, 1), ("invoice_docs", D3, 2), ("member_snapshots", D1, 2), ("member_snapshots", D2, 1)]


@pytest.mark.parametrize("stopped_at", [None, 1, 2, 3])
def test_members_who_left_are_erased(spark, scratch, monkeypatch, stopped_at):
    paths = raw_tables(spark, scratch)
    if stopped_at:
        with monkeypatch.context() as m:
            stop_at(m, stopped_at)
            with pytest.raises(RuntimeError):
                erasure.erase_members(spark, paths, f"{scratch}/work")
    report = erasure.erase_members(spark, paths, f"{scratch}/work")
    assert sorted(map(tuple, report.collect())) == ERASED
    after = {n: spark.read.parquet(p) for n, p in paths.items()}
    assert sorted((r.number, r.customer and r.customer.loyalty_id) for r in after["invoice_docs"].collect()) == [
        (1, None), (2, "here"), (2, "here"), (3, None), (4, None), (4, None)]
    assert {tuple(r)[:5] for r in after["app_events"].collect()} == {
        (None, None, None, None, "open"), (None, "d2", "a2", "ip", "open"), ("here", "d3", "a3", "ip", "buy"), ("Gone", "d4", "a4", "ip", "buy")}
    assert sorted(r._id for r in after["member_snapshots"].collect()) == ["y", "y", "z"]
    assert erasure.erase_members(spark, paths, f"{scratch}/again").count() == 0


WANTED = T.StructType([T.StructField("id", T.LongType()), T.StructField("total", T.DoubleType()), T.StructField("note", T.StringType()),
                       T.StructField("lines", T.ArrayType(T.StructType([T.StructField("n", T.LongType()), T.StructField("tax", T.DoubleType())])))])


def write_drifted(spark, path):
    days = {D1: ([(1, 2.5, [(1, 0.5)])], "id long, total double, lines array<struct<n: long, tax: double>>"),
            D2: ([(1, " 1234,50 ", "7", [("3", 2)]), (2, "N/A", None, [("3.5", None)]), (3, None, " x ", None)],
                 "id int, total string, note string, lines array<struct<n: string, tax: int>>"),
            D3: ([("12", 7, ["odd"]), ("1.5", None, [])], "id string, total long, lines array<string>")}
    for day, (rows, schema) in days.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/day={day}")


@pytest.mark.parametrize("stopped", [False, True])
def test_drifted_partitions_get_one_schema(spark, scratch, monkeypatch, stopped):
    path = f"{scratch}/table"
    write_drifted(spark, path)
    if stopped:
        with monkeypatch.context() as m:
            stop_at(m, 1)
            with pytest.raises(RuntimeError):
                drift.repair_drifted_table(spark, path, WANTED, "day", f"{scratch}/work")
    table, lost = drift.repair_drifted_table(spark, path, WANTED, "day", f"{scratch}/work")
    expected = [(1, 2.5, None, [(1, 0.5)], D1), (1, 1234.5, "7", [(3, 2.0)], D2), (2, None, None, [(None, None)], D2),
                (3, None, " x ", None, D2), (12, 7.0, None, [None], D3), (None, None, None, [], D3)]
    got = [(*r[:3], r.lines and [x and tuple(x) for x in r.lines] if r.lines else r.lines, r.day) for r in table.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert {tuple(r) for r in lost.collect()} == {(D2, "total", "N/A"), (D2, "lines.n", "3.5"), (D3, "id", "1.5"), (D3, "lines", "odd")}
    again, lost = drift.repair_drifted_table(spark, path, WANTED, "day", f"{scratch}/again")
    assert rows_of(again) == rows_of(table) and lost.count() == 0
    assert spark.read.parquet(path).count() == len(expected)
