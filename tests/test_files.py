import datetime as dt
import os

import pytest

from daylake.plans import files
from daylake.schemas import APP_EVENT_HEADER, APP_EVENT_SCHEMA


def _land(root, day, name, text):
    """Write a made-up export file into the day's landing folder."""
    folder = os.path.join(root, f"{day:%Y%m%d}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _csv(*apps):
    return APP_EVENT_HEADER + "\r\n" + "".join(a + "," * 18 + "\r\n" for a in apps)


def test_csv_files_daily_and_backfill_agree(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for i in range(1, 5):
        _land(landing, dt.date(2024, 3, i), "p1.csv", _csv(f"a{i}", f"b{i}"))
    _land(landing, dt.date(2024, 3, 2), "p2.csv", _csv('"q,""x"""'))
    template = landing + "/{}/"
    for run in ["2/3/2024", "3/3/2024", "4/3/2024", "5/3/2024"]:
        files.ingest_files_daily(spark, "csv", template, f"{scratch}/daily", run, APP_EVENT_SCHEMA)
    files.backfill_files(spark, "csv", template, f"{scratch}/bulk", "2/3/2024", "5/3/2024", APP_EVENT_SCHEMA)
    def read(p):
        return sorted((r.App_ID, r.data_atualizacao) for r in spark.read.parquet(p).collect())
    assert read(f"{scratch}/daily") == read(f"{scratch}/bulk")
    assert ('q,"x"', dt.date(2024, 3, 2)) in read(f"{scratch}/bulk")
    assert len(read(f"{scratch}/bulk")) == 9


def test_backfill_missing_day_fails_or_is_skipped(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, dt.date(2024, 3, 1), "p.csv", _csv("a"))
    _land(landing, dt.date(2024, 3, 3), "p.csv", _csv("c"))
    template = landing + "/{}/"
    with pytest.raises(FileNotFoundError):
        files.backfill_files(spark, "csv", template, f"{scratch}/t", "2/3/2024", "4/3/2024", APP_EVENT_SCHEMA)
    got = files.backfill_files(spark, "csv", template, f"{scratch}/t", "2/3/2024", "4/3/2024", APP_EVENT_SCHEMA,
                               on_missing="skip")
    assert sorted((r.App_ID, r.data_atualizacao) for r in got.collect()) == [("a", dt.date(2024, 3, 1)),
                                                                             ("c", dt.date(2024, 3, 3))]


def test_json_files_daily_reads_one_document_per_file(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, dt.date(2024, 3, 1), "s1.json", '[\n {"z": 1, "it": [{"q": 1}, {"q": 2.5}]},\n {"z": 2}\n]\n')
    _land(landing, dt.date(2024, 3, 1), "s2.json", '{"data": [{"i": 1}, {"i": 2}]}')
    got = files.ingest_files_daily(spark, "json", landing + "/{}/", f"{scratch}/t", "2/3/2024",
                                   load_col="DATA_ATUALIZACAO")
    assert got.count() == 3
    assert dict((f.name, f.dataType.simpleString()) for f in got.schema.fields)["it"] == "array<struct<q:double>>"


def test_json_backfill_finds_the_day_in_file_names(spark, scratch):
    for day, n in ((1, 3), (2, 1)):
        _land(os.path.join(scratch, "20230101"), dt.date(2024, 3, day), f"x_2024030{day}.json", str([{"z": i} for i in range(n)]).replace("'", '"'))
    schema = spark.range(0).selectExpr("0L AS z").schema
    template = os.path.join(scratch, "20230101", "20240301", "x_{}.json")
    got = files.backfill_files(spark, "json", template, f"{scratch}/t", "2/3/2024", "2/3/2024", schema)
    assert [(r.z, r.data_atualizacao) for r in got.orderBy("z").collect()] == [(i, dt.date(2024, 3, 1)) for i in range(3)]
