"""Which cluster steps end FAILED: a logistic model over step and run features.

Training rows are steps with a terminal final state, labelled 1 when that
state is FAILED. Features are known while a step runs: its dataset, trigger
kind, whether the run's environment and run date are well formed, the hour
and weekday it was triggered, its position and the number of steps in its
run. The model then scores the steps that have not reached a terminal state.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.dates import parse_dmy
from daylake.operators.steps import final_snapshots
from daylake.schemas import ENVIRONMENTS
from daylake.session import read_table

CATEGORICAL = ["dataset", "trigger"]
NUMERIC = ["env_ok", "run_date_ok", "hour", "weekday", "step_seq", "n_steps"]


def step_features(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per step: features, final state, whether it is terminal, and the FAILED label."""
    fin = final_snapshots(snapshots)
    n = snapshots.groupBy("run_id").agg(F.count_distinct("step_id").alias("n_steps"))
    r = runs.select(
        "run_id", F.coalesce(F.col("dataset"), F.lit("?")).alias("dataset"),
        F.coalesce(F.col("trigger"), F.lit("?")).alias("trigger"),
        F.coalesce(F.col("env").isin(*ENVIRONMENTS), F.lit(False)).cast("double").alias("env_ok"),
        (F.col("run_date").isNull() | parse_dmy(F.col("run_date")).isNotNull()).cast("double").alias("run_date_ok"),
        F.hour("triggered_at").cast("double").alias("hour"),
        F.dayofweek("triggered_at").cast("double").alias("weekday"))
    return (fin.join(n, "run_id").join(r, "run_id", "left")
            .select("run_id", "step_id", "state", "terminal",
                    F.coalesce(F.col("dataset"), F.lit("?")).alias("dataset"),
                    F.coalesce(F.col("trigger"), F.lit("?")).alias("trigger"),
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
                    (F.col("state") == "FAILED").cast("double").alias("label")))


def failure_model_stages() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1)
    return Pipeline(stages=idx + [ohe, vec, lr])


def train_failure_model(features: DataFrame) -> PipelineModel:
    return failure_model_stages().fit(features.where(F.col("terminal")))


def failure_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("p_fail", vector_to_array("probability")[1])


def step_failure_classifier(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Chance that each step still running will end FAILED, from a model of finished steps."""
    feats = step_features(snapshots, runs).cache()
    model = train_failure_model(feats)
    running = feats.where(~F.col("terminal"))
    return failure_probability(model, running).select("run_id", "step_id", "dataset", F.col("state").alias("last_state"),
                                                      "p_fail")


def run_step_failure_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return step_failure_classifier(read_table(spark, tables_dir, "step_snapshots"),
                                   read_table(spark, tables_dir, "run_params"))
