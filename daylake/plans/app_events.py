"""Reports over the raw app event table (loaded from the CSV export, all text).

Two rows are the same event when all 19 export columns are equal, nulls
equal to nulls. Event time is `Event_Time` read as written (see
`parse_event_time`); event day is its calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.functions.dates import parse_event_time, parse_iso_local
from daylake.functions.text import (decimal_text, empty_as_null, flag_text, is_all_zero_id, nfc,
                                    trim_lower)
from daylake.schemas import APP_EVENT_COLUMNS, CSV_LOAD_DATE_COL
from daylake.session import read_table

LOAD_DATE = CSV_LOAD_DATE_COL
SESSION_GAP_US = 30 * 60 * 1_000_000


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_events")


def event_name(c):
    """Event name trimmed and lower-cased, empty as null."""
    return empty_as_null(trim_lower(c))


def normalize_app_events(events: DataFrame) -> DataFrame:
    """Typed, normalised columns for the trusted zone, one row per raw row."""
    adid = F.col("Advertising_ID")
    return events.select(
        parse_event_time(F.col("Event_Time")).alias("event_time"),
        parse_iso_local(F.col("Install_Time"), allow_fraction=False).alias("install_time"),
        event_name(F.col("Event_Name")).alias("event_name"),
        decimal_text(F.col("Event_Revenue")).alias("revenue"),
        empty_as_null(F.upper(F.trim(F.col("Event_Revenue_Currency")))).alias("currency"),
        flag_text(F.col("Is_LAT")).alias("is_lat"),
        trim_lower(F.col("Platform")).alias("platform"),
        F.col("Device_ID").alias("device_id"),
        F.when(~is_all_zero_id(adid), adid).alias("advertising_id"),
        empty_as_null(F.trim(F.col("Customer_User_ID"))).alias("customer_user_id"),
        nfc(F.trim(F.col("City"))).alias("city"),
        F.col("Country_Code").alias("country_code"),
        F.col(LOAD_DATE),
    )


def run_normalize_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_app_events(_events(spark, tables_dir))


def dedup_app_events(events: DataFrame) -> DataFrame:
    """One row per distinct event with the earliest load date among its copies.

    Grouping on the full row keeps the key spread even when one device sends
    a large share of the rows; partial aggregation folds exact repeats before
    the shuffle.
    """
    return events.groupBy(*APP_EVENT_COLUMNS).agg(F.min(LOAD_DATE).alias(LOAD_DATE))


def run_dedup_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_app_events(_events(spark, tables_dir))


def distinct_events(events: DataFrame) -> DataFrame:
    """Distinct events (load date dropped), with `_time`, `_day` and `_name` added.

    The derived names differ from the export columns also when case is
    ignored, as Spark resolves names.
    """
    t = parse_event_time(F.col("Event_Time"))
    return (events.select(*APP_EVENT_COLUMNS).dropDuplicates(APP_EVENT_COLUMNS)
            .withColumn("_time", t)
            .withColumn("_day", F.to_date("_time"))
            .withColumn("_name", event_name(F.col("Event_Name"))))


def late_events_report(events: DataFrame) -> DataFrame:
    """Rows per load date by days between event day and load date, repeats included."""
    day = F.to_date(parse_event_time(F.col("Event_Time")))
    return (events.select(F.col(LOAD_DATE), day.alias("event_day"))
            .where(F.col("event_day").isNotNull())
            .groupBy(LOAD_DATE, F.datediff(F.col(LOAD_DATE), F.col("event_day")).alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("rows")))


def event_name_variants(events: DataFrame) -> DataFrame:
    """Per normalised event name: the raw spellings seen and rows of each, for mapping checks."""
    return (events.groupBy(event_name(F.col("Event_Name")).alias("event_name"), F.col("Event_Name").alias("raw_name"))
            .agg(F.count(F.lit(1)).alias("rows")))


def run_event_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_name_variants(_events(spark, tables_dir))


def run_late_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_events_report(_events(spark, tables_dir))


def events_daily_by_name(events: DataFrame) -> DataFrame:
    """Distinct events with an event time per event day and normalised name."""
    return (distinct_events(events).where(F.col("_time").isNotNull())
            .groupBy(F.col("_day").alias("event_day"), F.col("_name").alias("event_name"))
            .agg(F.count(F.lit(1)).alias("events")))


def run_events_daily_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_daily_by_name(_events(spark, tables_dir))


def _device_days(events: DataFrame) -> DataFrame:
    return (events.select(F.to_date(parse_event_time(F.col("Event_Time"))).alias("event_day"),
                          F.col("Device_ID"))
            .where(F.col("event_day").isNotNull()))


def distinct_devices_daily(events: DataFrame) -> DataFrame:
    """Distinct non-null devices per event day, exactly."""
    return (_device_days(events).groupBy("event_day")
            .agg(F.count_distinct("Device_ID").alias("devices")))


def run_distinct_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_devices_daily(_events(spark, tables_dir))


def approx_distinct_devices_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per event day (1% standard error)."""
    return (_device_days(events).groupBy("event_day")
            .agg(F.approx_count_distinct("Device_ID", rsd).alias("devices")))


def run_approx_distinct_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_devices_daily(_events(spark, tables_dir))


def event_revenue_daily(events: DataFrame) -> DataFrame:
    """Purchases and revenue per event day and currency over distinct events."""
    revenue = decimal_text(F.col("Event_Revenue"))
    currency = empty_as_null(F.upper(F.trim(F.col("Event_Revenue_Currency"))))
    return (distinct_events(events)
            .where(F.col("_time").isNotNull() & (F.col("_name") == "purchase"))
            .select(F.col("_day").alias("event_day"), currency.alias("currency"), revenue.alias("revenue"))
            .where(F.col("revenue").isNotNull())
            .groupBy("event_day", "currency")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue")))


def run_event_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_revenue_daily(_events(spark, tables_dir))


def lat_share_daily(events: DataFrame) -> DataFrame:
    """Rows with limit ad tracking on, off and unknown per load date, and the on share."""
    flag = flag_text(F.col("Is_LAT"))
    out = events.groupBy(LOAD_DATE).agg(
        F.count(F.when(flag, 1)).alias("lat_on"),
        F.count(F.when(~flag, 1)).alias("lat_off"),
        F.count(F.when(flag.isNull(), 1)).alias("lat_unknown"))
    known = F.col("lat_on") + F.col("lat_off")
    return out.withColumn("lat_share", F.when(known > 0, F.col("lat_on") / known))


def run_lat_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lat_share_daily(_events(spark, tables_dir))


def device_sessions(events: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions per device: a new one starts after more than 30 minutes without events.

    One device may send a large share of all rows, so sessions are first cut
    within (device, hour) pieces, which spreads a hot device over many tasks,
    and then the pieces are joined wherever less than a gap separates them.
    A device has at most one session per gap-length of time, so the second
    step's input per device is bounded by time, not by row count.
    """
    t = parse_event_time(F.col("Event_Time"))
    ev = (events.select(*APP_EVENT_COLUMNS, t.alias("_t"))
          .where(F.col("_t").isNotNull() & F.col("Device_ID").isNotNull())
          .withColumn("_piece", F.date_trunc("hour", F.col("_t")))
          .repartition("Device_ID", "_piece"))
    # One shuffle on (device, hour): the dedup, the per-time counts and the
    # first-stage window all run inside that partitioning.
    per_time = (ev.dropDuplicates(APP_EVENT_COLUMNS + ["_piece"])
                .groupBy("Device_ID", "_piece", "_t").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("Device_ID", "_piece").orderBy("_t")
    gap = F.expr(f"INTERVAL {gap_us} MICROSECONDS")
    prev = F.lag("_t").over(w)
    pieces = (per_time.withColumn("_new", F.when(prev.isNull() | (F.col("_t") > prev + gap), 1).otherwise(0))
              .withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("Device_ID", "_piece", "_sid")
              .agg(F.min("_t").alias("s"), F.max("_t").alias("e"), F.sum("n").alias("n")))
    w2 = Window.partitionBy("Device_ID").orderBy("s")
    prev_end = F.lag("e").over(w2)
    return (pieces.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > prev_end + gap), 1).otherwise(0))
            .withColumn("_gid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("Device_ID", "_gid")
            .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"),
                 F.sum("n").alias("events"))
            .drop("_gid"))


def run_device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_sessions(_events(spark, tables_dir))


def top_devices(events: DataFrame, n: int = 20) -> DataFrame:
    """The n devices with the most rows; ties by Device_ID. Partial counts fold hot keys."""
    top = (events.where(F.col("Device_ID").isNotNull()).groupBy("Device_ID")
           .agg(F.count(F.lit(1)).alias("events"))
           .orderBy(F.col("events").desc(), F.col("Device_ID").asc()).limit(n))
    w = Window.orderBy(F.col("events").desc(), F.col("Device_ID").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def run_top_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_devices(_events(spark, tables_dir))


def install_cohort_retention(events: DataFrame, offsets=(1, 7, 30)) -> DataFrame:
    """Devices per install day and how many are active 1, 7 and 30 days later.

    Install day is the date of a device's smallest `Install_Time`. One scan
    folds the rows to (device, event day) pairs with their smallest install
    time; a hot device then holds at most one row per day, the per-device
    window reuses that partitioning, and only the final per-cohort counts move.
    """
    install = parse_iso_local(F.col("Install_Time"), allow_fraction=False)
    day = F.to_date(parse_event_time(F.col("Event_Time")))
    dd = (events.where(F.col("Device_ID").isNotNull())
          .groupBy("Device_ID", day.alias("event_day")).agg(F.min(install).alias("_inst")))
    per_device = Window.partitionBy("Device_ID")
    flagged = (dd.withColumn("cohort_day", F.to_date(F.min("_inst").over(per_device)))
               .where(F.col("cohort_day").isNotNull())
               .withColumn("k", F.datediff("event_day", "cohort_day")))
    devices = flagged.groupBy("Device_ID", "cohort_day").agg(
        *[F.max((F.col("k") == k).cast("int")).alias(f"_d{k}") for k in offsets])
    return devices.groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("devices"),
        *[F.coalesce(F.sum(f"_d{k}"), F.lit(0)).cast("long").alias(f"active_d{k}") for k in offsets])


def run_install_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return install_cohort_retention(_events(spark, tables_dir))


def partition_row_counts(events: DataFrame) -> DataFrame:
    """Rows, distinct rows (all 20 columns) and distinct devices per load date."""
    base = events.groupBy(LOAD_DATE).agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("Device_ID").alias("devices"))
    distinct_rows = (events.dropDuplicates(APP_EVENT_COLUMNS + [LOAD_DATE])
                     .groupBy(LOAD_DATE).agg(F.count(F.lit(1)).alias("distinct_rows")))
    return base.join(distinct_rows, LOAD_DATE).select(LOAD_DATE, "rows", "distinct_rows", "devices")


def run_partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_row_counts(_events(spark, tables_dir))


def load_volume_anomaly(events: DataFrame, history: int = 7, low: float = 0.5,
                        high: float = 1.5) -> DataFrame:
    """Load dates whose row count departs from the median of the previous seven.

    The window runs over one row per load date, so its single partition holds
    only as many rows as there are load dates.
    """
    counts = events.groupBy(LOAD_DATE).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(LOAD_DATE).rowsBetween(-history, -1)
    out = (counts.withColumn("baseline", F.percentile(F.col("rows").cast("double"), F.lit(0.5)).over(w))
           .withColumn("_prior", F.count(F.lit(1)).over(w))
           .where(F.col("_prior") > 0)
           .withColumn("ratio", F.col("rows") / F.col("baseline")))
    return out.select(LOAD_DATE, "rows", F.col("baseline").cast("double").alias("baseline"), "ratio",
                      ((F.col("ratio") < low) | (F.col("ratio") > high)).alias("anomaly"))


def run_load_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_volume_anomaly(_events(spark, tables_dir))


# DuckDB reference SQL over the raw tables as views. Tests compare each report with it.

EVENT_TIME_SQL = r"""CASE
  WHEN regexp_full_match(Event_Time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(Event_Time, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(Event_Time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}')
    THEN try_strptime(Event_Time, '%Y-%m-%d %H:%M:%S.%f')
  WHEN regexp_full_match(Event_Time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
    THEN try_strptime(Event_Time, '%d/%m/%Y %H:%M')
END"""

EXPORT_COLUMNS_SQL = ", ".join(APP_EVENT_COLUMNS)

DISTINCT_EVENTS_SQL = f"""SELECT *, {EVENT_TIME_SQL} AS ev_time,
  CAST({EVENT_TIME_SQL} AS DATE) AS ev_day,
  nullif(lower(trim(Event_Name)), '') AS ev_name
FROM (SELECT DISTINCT {EXPORT_COLUMNS_SQL} FROM app_events)"""

DEDUP_APP_EVENTS_SQL = f"""SELECT {EXPORT_COLUMNS_SQL}, min(data_atualizacao) AS data_atualizacao
FROM app_events GROUP BY ALL"""

LATE_EVENTS_REPORT_SQL = f"""SELECT data_atualizacao, CAST(data_atualizacao - CAST(t AS DATE) AS INTEGER) AS lag_days,
  count(*) AS rows
FROM (SELECT data_atualizacao, {EVENT_TIME_SQL} AS t FROM app_events) WHERE t IS NOT NULL GROUP BY ALL"""

EVENTS_DAILY_BY_NAME_SQL = f"""SELECT ev_day AS event_day, ev_name AS event_name, count(*) AS events
FROM ({DISTINCT_EVENTS_SQL}) WHERE ev_time IS NOT NULL GROUP BY ALL"""

DISTINCT_DEVICES_DAILY_SQL = f"""SELECT CAST({EVENT_TIME_SQL} AS DATE) AS event_day, count(DISTINCT Device_ID) AS devices
FROM app_events WHERE {EVENT_TIME_SQL} IS NOT NULL GROUP BY ALL"""

EVENT_REVENUE_DAILY_SQL = f"""SELECT ev_day AS event_day, nullif(upper(trim(Event_Revenue_Currency)), '') AS currency,
  count(*) AS purchases, sum(CAST(replace(trim(Event_Revenue), ',', '.') AS DOUBLE)) AS revenue
FROM ({DISTINCT_EVENTS_SQL})
WHERE ev_time IS NOT NULL AND ev_name = 'purchase'
  AND regexp_full_match(trim(Event_Revenue), '(\\d+[.,]?\\d*|[.,]\\d+)')
GROUP BY ALL"""

LAT_SHARE_DAILY_SQL = """SELECT data_atualizacao,
  count(*) FILTER (WHERE f = 'on') AS lat_on, count(*) FILTER (WHERE f = 'off') AS lat_off,
  count(*) FILTER (WHERE f IS NULL) AS lat_unknown,
  CASE WHEN count(f) > 0 THEN (count(*) FILTER (WHERE f = 'on')) / count(f) END AS lat_share
FROM (SELECT data_atualizacao, CASE WHEN lower(trim(Is_LAT)) IN ('true', '1') THEN 'on'
        WHEN lower(trim(Is_LAT)) IN ('false', '0') THEN 'off' END AS f FROM app_events)
GROUP BY ALL"""

DEVICE_SESSIONS_SQL = f"""WITH t AS (
  SELECT Device_ID, ev_time, count(*) AS n FROM ({DISTINCT_EVENTS_SQL})
  WHERE ev_time IS NOT NULL AND Device_ID IS NOT NULL GROUP BY ALL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ev_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY Device_ID ORDER BY ev_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(ev_time) OVER (PARTITION BY Device_ID ORDER BY ev_time) AS prev FROM t))
SELECT Device_ID, min(ev_time) AS session_start, max(ev_time) AS session_end, sum(n) AS events
FROM s GROUP BY Device_ID, sid"""

EVENT_NAME_VARIANTS_SQL = """SELECT nullif(lower(trim(Event_Name)), '') AS event_name, Event_Name AS raw_name, count(*) AS rows
FROM app_events GROUP BY ALL"""

TOP_DEVICES_SQL = """SELECT Device_ID, count(*) AS events,
  CAST(row_number() OVER (ORDER BY count(*) DESC, Device_ID) AS INTEGER) AS rank
FROM app_events WHERE Device_ID IS NOT NULL GROUP BY Device_ID
ORDER BY events DESC, Device_ID LIMIT 20"""

INSTALL_COHORT_RETENTION_SQL = f"""WITH inst AS (
  SELECT Device_ID, CAST(min(try_strptime(Install_Time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS cohort_day
  FROM app_events
  WHERE Device_ID IS NOT NULL AND regexp_full_match(Install_Time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
  GROUP BY Device_ID HAVING cohort_day IS NOT NULL),
act AS (SELECT DISTINCT Device_ID, CAST({EVENT_TIME_SQL} AS DATE) AS d FROM app_events
        WHERE Device_ID IS NOT NULL AND {EVENT_TIME_SQL} IS NOT NULL)
SELECT cohort_day, count(DISTINCT inst.Device_ID) AS devices,
  count(DISTINCT CASE WHEN d = cohort_day + 1 THEN inst.Device_ID END) AS active_d1,
  count(DISTINCT CASE WHEN d = cohort_day + 7 THEN inst.Device_ID END) AS active_d7,
  count(DISTINCT CASE WHEN d = cohort_day + 30 THEN inst.Device_ID END) AS active_d30
FROM inst LEFT JOIN act USING (Device_ID) GROUP BY cohort_day"""

PARTITION_ROW_COUNTS_SQL = f"""SELECT a.data_atualizacao, rows, distinct_rows, devices FROM
  (SELECT data_atualizacao, count(*) AS rows, count(DISTINCT Device_ID) AS devices FROM app_events GROUP BY ALL) a
  JOIN (SELECT data_atualizacao, count(*) AS distinct_rows
        FROM (SELECT DISTINCT {EXPORT_COLUMNS_SQL}, data_atualizacao FROM app_events) GROUP BY ALL) b
  USING (data_atualizacao)"""

LOAD_VOLUME_ANOMALY_SQL = """SELECT data_atualizacao, rows, baseline, rows / baseline AS ratio,
  rows / baseline < 0.5 OR rows / baseline > 1.5 AS anomaly
FROM (SELECT data_atualizacao, rows,
        median(rows) OVER (ORDER BY data_atualizacao ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline,
        count(*) OVER (ORDER BY data_atualizacao ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT data_atualizacao, count(*) AS rows FROM app_events GROUP BY ALL))
WHERE prior > 0"""

NORMALIZE_APP_EVENTS_SQL = f"""SELECT {EVENT_TIME_SQL} AS event_time,
  CASE WHEN regexp_full_match(Install_Time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
       THEN try_strptime(Install_Time, '%Y-%m-%d %H:%M:%S') END AS install_time,
  nullif(lower(trim(Event_Name)), '') AS event_name,
  CASE WHEN regexp_full_match(trim(Event_Revenue), '(\\d+[.,]?\\d*|[.,]\\d+)')
       THEN CAST(replace(trim(Event_Revenue), ',', '.') AS DOUBLE) END AS revenue,
  nullif(upper(trim(Event_Revenue_Currency)), '') AS currency,
  CASE WHEN lower(trim(Is_LAT)) IN ('true', '1') THEN true WHEN lower(trim(Is_LAT)) IN ('false', '0') THEN false END AS is_lat,
  lower(trim(Platform)) AS platform, Device_ID AS device_id,
  CASE WHEN regexp_full_match(regexp_replace(Advertising_ID, '[^0-9]', '', 'g'), '0+') THEN NULL
       ELSE Advertising_ID END AS advertising_id,
  nullif(trim(Customer_User_ID), '') AS customer_user_id, nfc_normalize(trim(City)) AS city,
  Country_Code AS country_code, data_atualizacao
FROM app_events"""
