"""From export request to raw table; all exports are made up for the tests."""

import datetime as dt
import os

import pytest
from daylake.plans import fetching
from daylake.schemas import APP_EVENT_COLUMNS, CSV_LOAD_DATE_COL

HEADER = ",".join(APP_EVENT_COLUMNS).encode()
D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def requests(spark, root, exports):
    os.makedirs(f"{root}/service", exist_ok=True)
    for name, (_, body) in exports.items():
        if body is not None:
            with open(f"{root}/service/{name}", "wb") as f:
                f.write(body)
    rows = [("app_org_events", day, f"app/{name}_{day:%Y%m%d}.csv", f"file://{root}/service/{name}")
            for name, (day, _) in exports.items()]
    return spark.createDataFrame(rows, "dataset string, load_date date, landing_key string, api_url string")


def events(table):
    return sorted((r.App_ID, r.Event_Time, r[CSV_LOAD_DATE_COL]) for r in table.collect())


def test_due_runs_are_fetched_once(spark, scratch):
    for name in ("one", "two"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(name)
    runs = spark.createDataFrame([(1, "one", "prd", "2/3/2024", None), (2, "one", "prd", "02/03/2024", None), (3, "two", "prd", "3/3/2024", None)],
                                 "run_id long, dataset string, env string, run_date string, triggered_at timestamp")
    catalog = spark.createDataFrame([(d, 0, True, f"in/{d}/{{}}/", "raw", f"file://{scratch}/{d}") for d in ("one", "two", "three")],
                                    "dataset string, end_lag_days int, active boolean, landing_template string, table_template string, url_template string")
    landed = spark.createDataFrame([("two", D2)], "dataset string, export_date date")

    def run():
        return fetching.fetch_and_land(spark, runs, catalog, landed, f"{scratch}/zone", f"{scratch}/record", allow_file=True).collect()

    assert [(r.event, r.landing_key, r.n_bytes) for r in run()] == [("landed", "in/one/20240301/one_20240301.txt", 4)]
    with open(f"{scratch}/zone/in/one/20240301/one_20240301.txt") as f:
        assert f.read() == "one\n"
    assert run() == []
