import pytest

from daylake.plans import app_events as ae
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (ae.run_normalize_app_events, ae.NORMALIZE_APP_EVENTS_SQL),
    (ae.run_dedup_app_events, ae.DEDUP_APP_EVENTS_SQL),
    (ae.run_late_events_report, ae.LATE_EVENTS_REPORT_SQL),
    (ae.run_events_daily_by_name, ae.EVENTS_DAILY_BY_NAME_SQL),
    (ae.run_distinct_devices_daily, ae.DISTINCT_DEVICES_DAILY_SQL),
    (ae.run_event_revenue_daily, ae.EVENT_REVENUE_DAILY_SQL),
    (ae.run_lat_share_daily, ae.LAT_SHARE_DAILY_SQL),
    (ae.run_device_sessions, ae.DEVICE_SESSIONS_SQL),
    (ae.run_top_devices, ae.TOP_DEVICES_SQL),
    (ae.run_install_cohort_retention, ae.INSTALL_COHORT_RETENTION_SQL),
    (ae.run_partition_row_counts, ae.PARTITION_ROW_COUNTS_SQL),
    (ae.run_load_volume_anomaly, ae.LOAD_VOLUME_ANOMALY_SQL),
    (ae.run_event_name_variants, ae.EVENT_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_approx_distinct_devices_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = {r[0]: r[1] for r in ae.run_distinct_devices_daily(spark, d).collect()}
    approx = {r[0]: r[1] for r in ae.run_approx_distinct_devices_daily(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    from daylake.schemas import APP_EVENT_COLUMNS
    rows = []
    # made-up device events: gap of exactly 30 minutes keeps the session, 31 splits it
    for t in ["2024-03-01 10:00:00", "2024-03-01 10:30:00", "2024-03-01 11:01:00",
              "2024-03-01 11:01:00.5", "01/03/2024 11:20"]:
        r = {c: None for c in APP_EVENT_COLUMNS}
        r.update(Device_ID="dev-1", Event_Time=t, Event_Name="x" + t)
        rows.append(r)
    dup = dict(rows[0])
    rows.append(dup)
    import datetime as dtm
    df = spark.createDataFrame([tuple(r[c] for c in APP_EVENT_COLUMNS) + (dtm.date(2024, 3, 2),) for r in rows],
                               ", ".join(f"{c} string" for c in APP_EVENT_COLUMNS) + ", data_atualizacao date")
    got = sorted((str(r.session_start), str(r.session_end), r.events) for r in ae.device_sessions(df).collect())
    assert got == [("2024-03-01 10:00:00", "2024-03-01 10:30:00", 2),
                   ("2024-03-01 11:01:00", "2024-03-01 11:20:00", 3)]
