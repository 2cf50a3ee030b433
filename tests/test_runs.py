import datetime as dt

import pytest

from daylake.functions.dates import parse_dmy
from daylake.operators import requests as rq
from daylake.plans import runs as rn
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (rq.run_build_requests, rq.BUILD_REQUESTS_SQL),
    (rq.run_filter_unlanded, rq.FILTER_UNLANDED_SQL),
    (rn.run_run_param_validation, rn.RUN_PARAM_VALIDATION_SQL),
    (rn.run_catalog_run_plan, rn.CATALOG_RUN_PLAN_SQL),
    (rn.run_dataset_daily_status, rn.DATASET_DAILY_STATUS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_day_first_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["08/01/2022", "1/3/2024", "01/01/2022", "31/02/2022",
                                              " 8/3/2024", "2024-03-08", "1/13/2024", None]], "s string")
    got = [r[0] for r in df.select(parse_dmy(df.s)).collect()]
    assert got == [dt.date(2022, 1, 8), dt.date(2024, 3, 1), dt.date(2022, 1, 1), None, None, None, None, None]


def test_adding_landed_files_only_removes_requests(spark):
    d = data_dir("sf0.01")
    runs = spark.read.parquet(f"{d}/run_params.parquet")
    landed = spark.read.parquet(f"{d}/export_files.parquet")
    full = {tuple(r) for r in rq.unlanded_requests(runs, landed.limit(0)).collect()}
    part = {tuple(r) for r in rq.unlanded_requests(runs, landed).collect()}
    assert part <= full


def test_existing_landing_can_raise(spark):
    req = spark.createDataFrame([("a", dt.date(2024, 3, 1))], "dataset string, load_date date")
    landed = spark.createDataFrame([("a", dt.date(2024, 3, 1))], "dataset string, export_date date")
    with pytest.raises(FileExistsError):
        rq.filter_unlanded(req, landed, on_existing="error")
