"""Invoice reports and the trusted invoice table.

A version is a raw invoice row with a non-null access_key. Its update instant
is `updated_at` read as an ISO local date-time with optional offset, no
offset meaning -03:00. An invoice's latest version has the greatest update
instant (nulls lowest), ties to the later load date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake import storage
from daylake.functions.dates import instant_micros
from daylake.functions.text import digits, trim_lower
from daylake.schemas import INVOICE_COLUMNS, JSON_LOAD_DATE_COL
from daylake.session import read_table, work_dir

LOAD_DATE = JSON_LOAD_DATE_COL


def _invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_docs")


def update_instant(c: Column | None = None) -> Column:
    """Epoch microseconds of an invoice update time; null when unreadable."""
    return instant_micros(F.col("updated_at") if c is None else c)


def _version_order(load_date: str = LOAD_DATE):
    # Full-row hash as the last tiebreak so that the pick is repeatable.
    return [update_instant().desc_nulls_last(), F.col(load_date).desc(),
            F.xxhash64(*INVOICE_COLUMNS).desc()]


def latest_versions(invoices: DataFrame) -> DataFrame:
    """One row per access_key: its latest version, all columns unchanged.

    A single shuffle on access_key; invoices have few versions, so no key is hot.
    """
    w = Window.partitionBy("access_key").orderBy(*_version_order())
    return (invoices.where(F.col("access_key").isNotNull())
            .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank"))


def run_latest_invoice_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(_invoices(spark, tables_dir))


def is_authorized(c: Column | None = None) -> Column:
    return F.upper(F.trim(F.col("status") if c is None else c)) == "AUTHORIZED"


def issue_day(c: Column | None = None) -> Column:
    """The date in the first ten characters of issued_at."""
    c = F.col("issued_at") if c is None else c
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def latest_authorized(invoices: DataFrame) -> DataFrame:
    return latest_versions(invoices).where(is_authorized()).withColumn("issue_day", issue_day())


def invoice_daily_totals(invoices: DataFrame) -> DataFrame:
    """Invoices, gross total and item lines per store and issue day."""
    n_items = F.when(F.col("items").isNull(), 0).otherwise(F.size("items"))
    return (latest_authorized(invoices).groupBy("store_id", "issue_day")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("gross"),
                 F.sum(n_items).cast("long").alias("items")))


def run_invoice_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_daily_totals(_invoices(spark, tables_dir))


def invoice_status_daily(invoices: DataFrame) -> DataFrame:
    """Latest invoice versions per store, issue day and status (trimmed, upper-cased)."""
    v = latest_versions(invoices).withColumn("issue_day", issue_day())
    return (v.groupBy("store_id", "issue_day", F.upper(F.trim(F.col("status"))).alias("status"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("amount")))


def run_invoice_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_status_daily(_invoices(spark, tables_dir))


def items_total(items: Column | None = None) -> Column:
    """Sum of item totals in list order; null or empty lists give 0, null totals are skipped."""
    items = F.col("items") if items is None else items
    return F.aggregate(F.coalesce(items, F.array()), F.lit(0.0),
                       lambda acc, x: acc + F.coalesce(x.getField("total"), F.lit(0.0)))


def invoice_total_mismatch(invoices: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Versions whose total differs from item totals minus the invoice discount."""
    w = Window.partitionBy("access_key", "updated_at").orderBy(F.col(LOAD_DATE).asc(),
                                                               F.xxhash64(*INVOICE_COLUMNS))
    v = (invoices.where(F.col("access_key").isNotNull())
         .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
         .withColumn("items_total", items_total())
         .withColumn("_expected", F.col("items_total") - F.coalesce(F.col("discount_total"), F.lit(0.0))))
    diff = F.col("total_amount") - F.col("_expected")
    return (v.where(F.col("total_amount").isNull() | (F.abs(diff) > tolerance))
            .select("access_key", "updated_at", LOAD_DATE, "total_amount", "items_total", diff.alias("diff")))


def run_invoice_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_total_mismatch(_invoices(spark, tables_dir))


def payment_method_mix(invoices: DataFrame) -> DataFrame:
    """Payments and amount per issue day and payment method (trimmed, lower-cased)."""
    p = latest_authorized(invoices).select("issue_day", F.explode("payments").alias("p"))
    return (p.groupBy("issue_day", trim_lower(F.col("p.method")).alias("method"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("p.amount").alias("amount")))


def run_payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_method_mix(_invoices(spark, tables_dir))


def _items_of_latest(invoices: DataFrame) -> DataFrame:
    return (latest_authorized(invoices).select("access_key", "issue_day", F.explode("items").alias("i"))
            .where(F.col("i.sku").isNotNull()))


def sku_daily_sales(invoices: DataFrame) -> DataFrame:
    """Quantity, revenue and invoices per product and issue day."""
    return (_items_of_latest(invoices).groupBy("issue_day", F.col("i.sku").alias("sku"))
            .agg(F.sum("i.quantity").alias("quantity"), F.sum("i.total").alias("revenue"),
                 F.count_distinct("access_key").alias("invoices")))


def run_sku_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sku_daily_sales(_invoices(spark, tables_dir))


def top_skus_by_revenue(invoices: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue; ties by sku."""
    top = (_items_of_latest(invoices).groupBy(F.col("i.sku").alias("sku"))
           .agg(F.sum("i.total").alias("revenue"))
           .orderBy(F.col("revenue").desc_nulls_last(), F.col("sku")).limit(n))
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("sku"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def run_top_skus_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_skus_by_revenue(_invoices(spark, tables_dir))


def flatten_invoice_items(invoices: DataFrame) -> DataFrame:
    """One row per item line carrying the invoice header fields."""
    i = invoices.select("access_key", "store_id", "issued_at", "status", LOAD_DATE,
                        F.explode("items").alias("i"))
    return i.select("access_key", "store_id", "issued_at", "status", LOAD_DATE,
                    *[F.col(f"i.{c}").alias(c) for c in
                      ["line_no", "sku", "description", "quantity", "unit_price", "discount", "total"]],
                    F.col("i.tax.icms_value").alias("icms_value"))


def run_flatten_invoice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_invoice_items(_invoices(spark, tables_dir))


def mask_invoice_pii(invoices: DataFrame) -> DataFrame:
    """Invoices without names or emails; tax documents as a SHA-256 of their digits."""
    keep = [c for c in invoices.columns if c != "customer"]
    return invoices.select(*keep, F.col("customer.loyalty_id").alias("customer_loyalty_id"),
                           F.sha2(digits(F.col("customer.document")), 256).alias("customer_doc_hash"))


def run_mask_invoice_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mask_invoice_pii(_invoices(spark, tables_dir))


def approx_invoice_amount_quantiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: exact invoice count and approximate p50, p90, p99 of totals.

    percentile_approx keeps a bounded sketch per store, so a store holding a
    large share of invoices does not collect its values in one task; the rank
    error is at most 1/accuracy of the count.
    """
    v = latest_versions(invoices).where(is_authorized() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy("store_id").agg(F.count(F.lit(1)).alias("invoices"), q.alias("q"))
            .select("store_id", "invoices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def run_approx_invoice_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_invoice_amount_quantiles(_invoices(spark, tables_dir))


def merge_into_trusted(trusted: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The trusted table after merging raw rows of one or more load dates.

    Within a load date the latest version per access_key is merged. An
    incoming version replaces the stored one when its update instant is not
    earlier, and is inserted when the key is new. Because the survivor is the
    maximum over (update instant, load date), merging several load dates in
    one call gives the table that merging them one at a time in ascending
    order gives, and remerging a load date changes nothing.
    """
    inc = (incoming.where(F.col("access_key").isNotNull())
           .select(*INVOICE_COLUMNS, F.col(LOAD_DATE).alias("last_load_date")))
    both = inc if trusted is None else trusted.select(*INVOICE_COLUMNS, "last_load_date").unionByName(inc)
    w = Window.partitionBy("access_key").orderBy(*_version_order("last_load_date"))
    return both.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


TRUSTED_PART = "key_month"


def key_month(c: Column | None = None) -> Column:
    """Issue year and month (yymm) held in digits 3-6 of a 44-digit invoice access key.

    Every version of an invoice shares its key, so this is a stable partition
    for the trusted table; keys of another shape go to partition `other`. The
    leading letter makes readers take the partition value as text.
    """
    c = F.col("access_key") if c is None else c
    return F.when(c.rlike(r"^\d{44}\z"), F.concat(F.lit("m"), F.substring(c, 3, 4))).otherwise(F.lit("other"))


def _trusted_months(raw_day: DataFrame, trusted_path: str, months: list[str]) -> DataFrame:
    """The key months of the trusted table that a day touches; no rows before the first merge."""
    spark = raw_day.sparkSession
    if not storage.has_data(spark, trusted_path):
        return raw_day.withColumnRenamed(LOAD_DATE, "last_load_date").limit(0)
    return spark.read.parquet(trusted_path).where(F.col(TRUSTED_PART).isin(*months)).drop(TRUSTED_PART)


def merge_load_date(spark: SparkSession, raw_day: DataFrame, trusted_path: str, staging_path: str) -> None:
    """Merge one load date's raw rows into the trusted table at `trusted_path`.

    Only the key months present in the day's rows are read and replaced, so a
    daily merge costs the size of the months it touches, not of the history.
    The merged months are staged first, because a job cannot overwrite the
    partitions it reads.
    """
    inc = raw_day.where(F.col("access_key").isNotNull()).withColumn(TRUSTED_PART, key_month())
    months = [r[0] for r in inc.select(TRUSTED_PART).distinct().collect()]
    if not months:
        return
    merged = merge_into_trusted(_trusted_months(raw_day, trusted_path, months), inc.drop(TRUSTED_PART)).withColumn(TRUSTED_PART, key_month())
    merged.write.mode("errorifexists").partitionBy(TRUSTED_PART).parquet(staging_path)
    (spark.read.parquet(staging_path).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(TRUSTED_PART).parquet(trusted_path))


def merge_changes(trusted: DataFrame, raw_day: DataFrame) -> DataFrame:
    """The keys that merging a load date inserts into or replaces in the trusted table: access_key, action."""
    new = (raw_day.where(F.col("access_key").isNotNull()).groupBy("access_key")
           .agg(F.max(update_instant()).alias("new")))
    old = trusted.select("access_key", update_instant().alias("old"), F.lit(True).alias("stored"))
    action = (F.when(F.col("stored").isNull(), "inserted")
              .when(F.col("old").isNull() | (F.col("new") >= F.col("old")), "replaced"))
    return new.join(old, "access_key", "left").select("access_key", action.alias("action")).where("action IS NOT NULL")


def merge_invoices_trusted_daily(spark: SparkSession, raw_day: DataFrame, trusted_path: str, work_path: str) -> DataFrame:
    """Merge one load date into the stored trusted table; returns the keys it inserted or replaced.

    The changes are written before the merge, because they compare the day
    with the table as it was.
    """
    months = [r[0] for r in raw_day.where(F.col("access_key").isNotNull()).select(key_month()).distinct().collect()]
    merge_changes(_trusted_months(raw_day, trusted_path, months), raw_day).write.mode("errorifexists").parquet(f"{work_path}/changes")
    merge_load_date(spark, raw_day, trusted_path, f"{work_path}/merged")
    return spark.read.parquet(f"{work_path}/changes")


def merge_invoices_trusted(spark: SparkSession, raw: DataFrame, trusted_path: str, load_dates,
                           work_path: str) -> DataFrame:
    """Merge the raw rows of `load_dates` into the trusted table, one load date at a time, ascending.

    Rerunning the merge of a load date leaves the table unchanged. Returns
    the trusted table (without its partition column).
    """
    for i, d in enumerate(sorted(load_dates)):
        merge_load_date(spark, raw.where(F.col(LOAD_DATE) == F.lit(d)), trusted_path,
                        f"{work_path.rstrip('/')}/merge-{i:05d}")
    return spark.read.parquet(trusted_path).drop(TRUSTED_PART)


# DuckDB reference SQL over the raw tables as views.

UPDATE_INSTANT_SQL = r"""epoch_us(CASE
  WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
    THEN try_strptime(updated_at, '%Y-%m-%dT%H:%M:%S%z')
  WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
    THEN try_strptime(updated_at || '-03:00', '%Y-%m-%dT%H:%M:%S%z') END)"""

LATEST_INVOICE_VERSION_SQL = f"""SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY access_key
    ORDER BY {UPDATE_INSTANT_SQL} DESC NULLS LAST, DATA_ATUALIZACAO DESC) AS rk
  FROM invoice_docs WHERE access_key IS NOT NULL) WHERE rk = 1"""

LATEST_AUTHORIZED_SQL = f"""SELECT *, try_strptime(substr(issued_at, 1, 10), '%Y-%m-%d')::DATE AS issue_day
FROM ({LATEST_INVOICE_VERSION_SQL}) WHERE upper(trim(status)) = 'AUTHORIZED'"""

INVOICE_DAILY_TOTALS_SQL = f"""SELECT store_id, issue_day, count(*) AS invoices, sum(total_amount) AS gross,
  sum(coalesce(len(items), 0)) AS items FROM ({LATEST_AUTHORIZED_SQL}) GROUP BY ALL"""

INVOICE_STATUS_DAILY_SQL = f"""SELECT store_id, try_strptime(substr(issued_at, 1, 10), '%Y-%m-%d')::DATE AS issue_day,
  upper(trim(status)) AS status, count(*) AS invoices, sum(total_amount) AS amount
FROM ({LATEST_INVOICE_VERSION_SQL}) GROUP BY ALL"""

INVOICE_TOTAL_MISMATCH_SQL = """SELECT access_key, updated_at, DATA_ATUALIZACAO, total_amount, items_total,
  total_amount - (items_total - coalesce(discount_total, 0)) AS diff
FROM (SELECT *, coalesce(list_sum(list_transform(items, lambda x: coalesce(x.total, 0.0))), 0.0) AS items_total,
        row_number() OVER (PARTITION BY access_key, updated_at ORDER BY DATA_ATUALIZACAO) AS rk
      FROM invoice_docs WHERE access_key IS NOT NULL)
WHERE rk = 1 AND (total_amount IS NULL
  OR abs(total_amount - (items_total - coalesce(discount_total, 0))) > 0.01)"""

PAYMENT_METHOD_MIX_SQL = f"""SELECT issue_day, lower(trim(p.method)) AS method, count(*) AS payments,
  sum(p.amount) AS amount FROM (SELECT issue_day, unnest(payments) AS p FROM ({LATEST_AUTHORIZED_SQL}))
GROUP BY ALL"""

SKU_DAILY_SALES_SQL = f"""SELECT issue_day, i.sku AS sku, sum(i.quantity) AS quantity, sum(i.total) AS revenue,
  count(DISTINCT access_key) AS invoices
FROM (SELECT access_key, issue_day, unnest(items) AS i FROM ({LATEST_AUTHORIZED_SQL}))
WHERE i.sku IS NOT NULL GROUP BY ALL"""

TOP_SKUS_BY_REVENUE_SQL = f"""SELECT sku, revenue, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, sku) AS INTEGER) AS rank
FROM (SELECT i.sku AS sku, sum(i.total) AS revenue
      FROM (SELECT unnest(items) AS i FROM ({LATEST_AUTHORIZED_SQL})) WHERE i.sku IS NOT NULL GROUP BY ALL)
ORDER BY revenue DESC NULLS LAST, sku LIMIT 10"""

FLATTEN_INVOICE_ITEMS_SQL = """SELECT access_key, store_id, issued_at, status, DATA_ATUALIZACAO,
  i.line_no, i.sku, i.description, i.quantity, i.unit_price, i.discount, i.total, i.tax.icms_value AS icms_value
FROM (SELECT *, unnest(items) AS i FROM invoice_docs)"""

MASK_INVOICE_PII_SQL = """SELECT * EXCLUDE (customer), customer.loyalty_id AS customer_loyalty_id,
  CASE WHEN regexp_replace(customer.document, '[^0-9]', '', 'g') <> ''
       THEN sha256(regexp_replace(customer.document, '[^0-9]', '', 'g')) END AS customer_doc_hash
FROM invoice_docs"""

MERGE_INVOICES_TRUSTED_SQL = f"""SELECT * EXCLUDE (DATA_ATUALIZACAO), DATA_ATUALIZACAO AS last_load_date
FROM ({LATEST_INVOICE_VERSION_SQL})"""


def run_merge_invoices_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the trusted invoice table from every load date of the raw table.

    A catch-up run merges all load dates in one pass, which gives the table
    that merging them one at a time in ascending order gives; daily runs call
    `merge_load_date`. The table is partitioned by the access key's month.
    """
    out = work_dir(spark, "trusted-invoices")
    (merge_into_trusted(None, _invoices(spark, tables_dir)).withColumn(TRUSTED_PART, key_month())
     .write.mode("errorifexists").partitionBy(TRUSTED_PART).parquet(out))
    return spark.read.parquet(out).drop(TRUSTED_PART)


def run_merge_invoices_trusted_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trusted table of all earlier load dates, then merge the latest one into it."""
    raw, root = _invoices(spark, tables_dir), work_dir(spark, "trusted-invoices-daily")
    latest = F.lit(raw.agg(F.max(LOAD_DATE)).collect()[0][0]).cast("date")
    (merge_into_trusted(None, raw.where(F.col(LOAD_DATE) < latest)).withColumn(TRUSTED_PART, key_month())
     .write.mode("errorifexists").partitionBy(TRUSTED_PART).parquet(f"{root}/trusted"))
    return merge_invoices_trusted_daily(spark, raw.where(F.col(LOAD_DATE) == latest), f"{root}/trusted", root)


MERGE_INVOICES_TRUSTED_DAILY_SQL = f"""WITH v AS (SELECT access_key, DATA_ATUALIZACAO AS d, {UPDATE_INSTANT_SQL} AS u
    FROM invoice_docs WHERE access_key IS NOT NULL),
  l AS (SELECT max(DATA_ATUALIZACAO) AS d FROM invoice_docs),
  new AS (SELECT access_key, max(u) AS u FROM v WHERE d = (SELECT d FROM l) GROUP BY ALL),
  old AS (SELECT access_key, max(u) AS u FROM v WHERE d < (SELECT d FROM l) GROUP BY ALL)
SELECT new.access_key, CASE WHEN old.access_key IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM new LEFT JOIN old USING (access_key) WHERE old.u IS NULL OR new.u >= old.u"""
