"""What changes between the daily snapshots of the member collection.

A snapshot is all rows of one load date. Values compare exactly: nulls are
equal to each other and differ from empty texts and lists; a document that was
read twice counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.schemas import CSV_LOAD_DATE_COL
from daylake.session import read_table

LOAD_DATE = CSV_LOAD_DATE_COL


def latest_load_dates(snapshots: DataFrame, n: int = 2) -> list[dt.date]:
    """The n latest load dates, ascending."""
    return sorted(r[0] for r in snapshots.select(LOAD_DATE).distinct().orderBy(F.desc(LOAD_DATE)).limit(n).collect())


def member_snapshot_diff(snapshots: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Members added, removed or changed from one load date to another, with the names of the changed fields.

    A field of a member with several rows in a snapshot is the set of its
    values. Both snapshots are read once and meet in a single shuffle on _id.
    """
    fields = [c for c in snapshots.columns if c not in ("_id", LOAD_DATE)]
    is_after = F.col(LOAD_DATE) == F.lit(after)

    def values(field, side):
        # the struct keeps a null value apart from no row at all
        return F.sort_array(F.collect_set(F.when(side, F.struct(field))))

    sides = (snapshots.where(F.col(LOAD_DATE).isin(before, after)).groupBy("_id")
             .agg(F.max(~is_after).alias("was"), F.max(is_after).alias("is"),
                  *[(values(f, ~is_after) != values(f, is_after)).alias(f"differs_{i}") for i, f in enumerate(fields)]))
    changed = F.filter(F.array(*[F.when(F.col(f"differs_{i}"), F.lit(f)) for i, f in enumerate(fields)]), lambda f: f.isNotNull())
    in_both = F.col("was") & F.col("is")
    return (sides.select("_id", F.when(in_both, "changed").when(F.col("is"), "added").otherwise("removed").alias("change"),
                         F.when(in_both, F.sort_array(changed)).otherwise(F.array().cast("array<string>")).alias("changed_fields"))
            .where("change <> 'changed' OR size(changed_fields) > 0"))


def run_member_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the two latest snapshots; none if there are fewer than two."""
    snapshots = read_table(spark, tables_dir, "member_snapshots")
    dates = latest_load_dates(snapshots)
    if len(dates) < 2:
        return member_snapshot_diff(snapshots.limit(0), dt.date.min, dt.date.max)
    return member_snapshot_diff(snapshots, *dates)


def member_history(snapshots: DataFrame) -> DataFrame:
    """Each version of a member with the first and last load date of every unbroken run of snapshots that hold it.

    Snapshots are numbered from the latest, so a day on which none was taken
    breaks no run. A version's snapshot numbers are gathered with partial
    aggregation: their count is bounded by the number of snapshots.
    """
    version = [c for c in snapshots.columns if c != LOAD_DATE]
    numbered = (snapshots.select(LOAD_DATE).distinct()
                .withColumn("number", F.row_number().over(Window.orderBy(F.desc(LOAD_DATE)))))
    held = (snapshots.join(numbered, LOAD_DATE).groupBy(*version)
            .agg(F.sort_array(F.collect_set(F.struct("number", LOAD_DATE))).alias("held")))
    runs = (held.select(*version, F.posexplode("held").alias("place", "at"))
            .groupBy(*version, (F.col("at.number") - F.col("place")).alias("run")))
    return (runs.agg(F.min(f"at.{LOAD_DATE}").alias("valid_from"), F.max(f"at.{LOAD_DATE}").alias("valid_to"),
                     (F.min("at.number") == 1).alias("is_current")).drop("run"))


def run_member_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_history(read_table(spark, tables_dir, "member_snapshots"))


# DuckDB reference SQL over the raw tables as views.

MEMBER_HISTORY_SQL = """WITH days AS (SELECT d, row_number() OVER (ORDER BY d) AS n
    FROM (SELECT DISTINCT data_atualizacao AS d FROM member_snapshots)),
  seen AS (SELECT DISTINCT * FROM member_snapshots),
  runs AS (SELECT s.*, n - row_number() OVER (PARTITION BY _id, loyalty_id, name, document, email, phones, address,
      opt_ins, tags, created_at, updated_at ORDER BY n) AS run
    FROM seen s JOIN days ON d = data_atualizacao)
SELECT * EXCLUDE (run), valid_to = (SELECT max(d) FROM days) AS is_current
FROM (SELECT * EXCLUDE (data_atualizacao), min(data_atualizacao) AS valid_from, max(data_atualizacao) AS valid_to
      FROM runs GROUP BY ALL)"""
