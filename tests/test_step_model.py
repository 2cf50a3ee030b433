import datetime as dt
import math

from pyspark.sql import functions as F
from daylake.plans import step_model as sm
from tests.conftest import data_dir

SNAP_SCHEMA = ("snapshot_id long, run_id long, step_id string, step_seq int, step_name string, polled_at timestamp, "
               "state string, start_ts timestamp, end_ts timestamp, failure_details string")
RUN_SCHEMA = "run_id long, dataset string, env string, run_date string, triggered_at timestamp, trigger string"


def _log_loss(rows, p_of):
    eps = 1e-9
    return -sum(r.label * math.log(max(p_of(r), eps)) + (1 - r.label) * math.log(max(1 - p_of(r), eps))
                for r in rows) / len(rows)


def test_held_out_log_loss_no_worse_than_base_rate(spark):
    d = data_dir("sf0.1")
    feats = sm.step_features(spark.read.parquet(f"{d}/step_snapshots.parquet"),
                             spark.read.parquet(f"{d}/run_params.parquet")).where(F.col("terminal"))
    train, test = feats.randomSplit([0.7, 0.3], seed=7)
    base = train.agg(F.avg("label")).collect()[0][0]
    scored = sm.failure_probability(sm.train_failure_model(train), test).select("label", "p_fail").collect()
    assert _log_loss(scored, lambda r: r.p_fail) <= _log_loss(scored, lambda r: base) + 0.01
    mean_p = sum(r.p_fail for r in scored) / len(scored)
    assert abs(mean_p - sum(r.label for r in scored) / len(scored)) < 0.05


def test_planted_signal_is_learned(spark):
    # made-up polls: steps of dataset "flaky" fail four times in five, others rarely
    t0 = dt.datetime(2024, 3, 1, 9, 0, tzinfo=dt.timezone.utc)
    snaps, runs = [], []
    for i in range(400):
        ds = "flaky" if i % 4 == 0 else f"steady{i % 3}"
        fails = (i % 5 != 0) if ds == "flaky" else (i % 37 == 0)
        state = "FAILED" if fails else "COMPLETED"
        runs.append((i, ds, "prd", None, t0 + dt.timedelta(hours=i % 5), "schedule"))
        snaps.append((2 * i, i, f"s{i}", 1, "x", t0, "RUNNING", t0, None, None))
        if i < 360:
            snaps.append((2 * i + 1, i, f"s{i}", 1, "x", t0 + dt.timedelta(minutes=9), state, t0,
                          t0 + dt.timedelta(minutes=8), None))
    s = spark.createDataFrame(snaps, SNAP_SCHEMA)
    r = spark.createDataFrame(runs, RUN_SCHEMA)
    got = {row.step_id: row.p_fail for row in sm.step_failure_classifier(s, r).collect()}
    assert set(got) == {f"s{i}" for i in range(360, 400)}
    flaky = [p for k, p in got.items() if int(k[1:]) % 4 == 0]
    steady = [p for k, p in got.items() if int(k[1:]) % 4 != 0]
    assert min(flaky) > 0.5 > max(steady)
