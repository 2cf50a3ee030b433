import datetime as dt
import os
import re

import pytest

from daylake.functions.dates import parse_iso_local
from daylake.plans import landing as ld
from daylake.session import read_table
from tests import landing_bruteforce as ref
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

SCALES = ["odd", "sf0.01"]
ISO = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [(ld.run_landing_inventory, ld.LANDING_INVENTORY_SQL),
                                     (ld.run_missing_landing_days, ld.MISSING_LANDING_DAYS_SQL),
                                     (ld.run_relanded_keys, ld.RELANDED_KEYS_SQL)],
                         ids=["inventory", "missing_days", "relanded"])
def test_matches_reference_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("scale", SCALES)
def test_csv_scan_and_header_check(spark, scale):
    d = data_dir(scale)
    cur = ref.current_landings(d, {"app_org_events"})
    expected = [tuple((rec + [None] * 19)[:19]) for r in cur for rec in ref.csv_records(r[4])]
    expected = sorted((tuple(v if v != "" else None for v in t) for t in expected), key=str)
    got = sorted((tuple(r) for r in ld.run_scan_csv_schema(spark, d).collect()), key=str)
    assert got == expected
    heads = {r[0]: ref.header_ok(r[4]) for r in ref.current_landings(d, {"app_org_events", "app_installs"})}
    got_h = {r.file_id: (r.first_line, r.header_ok) for r in ld.run_csv_header_check(spark, d).collect()}
    assert got_h == heads


def _valid_time(s):
    if s is None or not ISO.fullmatch(s):
        return False
    try:
        dt.datetime.fromisoformat(s)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("scale", SCALES)
def test_csv_row_validation(spark, scale):
    d = data_dir(scale)
    expected = set()
    for r in ref.current_landings(d, {"app_org_events"}):
        for i, rec in enumerate(ref.csv_records(r[4]), start=1):
            fields = [v if v != "" else None for v in (rec + [None] * 19)[:19]]
            lat = (fields[17] or "").strip().lower() if fields[17] is not None else None
            if len(rec) != 19:
                expected.add((r[0], i, "field_count"))
            elif not _valid_time(fields[1]):
                expected.add((r[0], i, "bad_event_time"))
            elif lat not in ("true", "false", "1", "0"):
                expected.add((r[0], i, "bad_is_lat"))
    got = {tuple(r) for r in ld.run_csv_row_validation(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_and_scan_json(spark, scale, scratch):
    d = data_dir(scale)
    cur = ref.current_landings(d, {"invoice_detail"})
    probs = {r[0]: ref.first_value(r[4]) for r in cur}
    expected = {(r[0], r[2], r[3], probs[r[0]][0]) for r in cur if probs[r[0]][0]}
    got = {tuple(r) for r in ld.run_quarantine_bad_files(spark, d).collect()}
    assert got == expected
    n_rows = sum(len(v) if isinstance(v, list) else 1 for p, v in probs.values() if p not in ("not_utf8", "not_json"))
    landed = read_table(spark, d, "export_files")
    assert ld.scan_and_report_json(landed, f"{scratch}/unreadable").count() == n_rows
    unreadable = {r[2] for r in cur if probs[r[0]][0] in ("not_utf8", "not_json")}
    assert {r.object_key for r in spark.read.parquet(f"{scratch}/unreadable").collect()} == unreadable


@pytest.mark.parametrize("scale", SCALES)
def test_schema_drift_and_type_conflicts(spark, scale):
    d = data_dir(scale)
    per_day, kinds = {}, {}
    for fid, _, _, day, body in ref.current_landings(d, {"invoice_detail"}):
        p, v = ref.first_value(body)
        if p in ("not_utf8", "not_json"):
            continue
        objs = v if isinstance(v, list) else [v]
        for o in objs:
            if isinstance(o, dict):
                per_day.setdefault(day, set()).update(o.keys())
                for k, x in o.items():
                    if x is None:
                        continue
                    kind = ("boolean" if isinstance(x, bool) else "number" if isinstance(x, (int, float))
                            else "string" if isinstance(x, str) else "array" if isinstance(x, list) else "object")
                    kinds.setdefault(k, {}).setdefault(kind, set()).add(fid)
    prev, expected = None, {}
    for day in sorted(per_day):
        f = per_day[day]
        expected[day] = (sorted(f), sorted(f - prev) if prev is not None else [], sorted(prev - f) if prev is not None else [])
        prev = f
    got = {r.export_date: (r.fields, r.added, r.removed) for r in ld.run_schema_drift_report(spark, d).collect()}
    assert got == expected
    exp_c = {}
    for k, by_kind in kinds.items():
        if len(by_kind) >= 2:
            top = sorted(by_kind, key=lambda kd: (-len(by_kind[kd]), kd))[0]
            files = set().union(*(fs for kd, fs in by_kind.items() if kd != top))
            exp_c[k] = (sorted(by_kind), len(files))
    got_c = {r.field: (r.kinds, r.files) for r in ld.run_json_type_conflicts(spark, d).collect()}
    assert got_c == exp_c


def test_land_clean_text_round_trip_and_rerun(spark, scratch):
    d = data_dir("odd")
    landed = spark.read.parquet(f"{d}/export_files.parquet")
    expected = {}
    for fid, ds, key, day, body in ref.current_landings(d):
        try:
            t = body.decode("utf-8")
        except UnicodeDecodeError:
            continue
        t = t.replace("b'A", "A")
        expected[key] = (ds, day, t if t.endswith("\n") else t + "\n")
    got = ld.land_clean_text(spark, landed, f"{scratch}/text", f"{scratch}/bad")
    assert {r.object_key: (r.dataset, r.export_date, r.text) for r in got.collect()} == expected
    again = ld.land_clean_text(spark, landed, f"{scratch}/text", f"{scratch}/bad")
    assert again.count() == len(expected)
    days = [folder for folder, _, files in os.walk(f"{scratch}/text") if any(f.startswith("key=") for f in files)]
    assert days and all(os.path.basename(folder).startswith("export_date=") for folder in days)


def test_ingest_lag_quantile_ranks(spark):
    d = data_dir("sf0.01")
    got = {r.dataset: r for r in ld.run_approx_ingest_lag_quantiles(spark, d).collect()}
    lags = {}
    for r in spark.read.parquet(f"{d}/export_files.parquet").select("dataset", ld.ingest_lag_hours().alias("h")).collect():
        lags.setdefault(r.dataset, []).append(r.h)
    for ds, vs in lags.items():
        vs.sort()
        n = len(vs)
        assert got[ds].landings == n
        for p, q in ((0.5, got[ds].p50), (0.95, got[ds].p95), (0.99, got[ds].p99)):
            assert any(abs(i + 1 - p * n) <= 0.01 * n + 1 for i, v in enumerate(vs) if abs(v - q) < 1e-9)


def test_schema_union_reads_every_file(spark):
    d = data_dir("odd")
    row = ld.run_json_schema_union(spark, d).collect()[0]
    from pyspark.sql import types as T
    schema = T._parse_datatype_string(row.schema)
    assert isinstance(schema, T.StructType) and "access_key" in schema.fieldNames()
    assert row.files > 0


def test_strict_local_time(spark):
    df = spark.createDataFrame([("2024-03-01 10:00:00",), ("2024-03-01 10:00:60",), ("2024-02-30 10:00:00",)], "s string")
    assert [r[0] is not None for r in df.select(parse_iso_local(df.s)).collect()] == [True, False, False]
