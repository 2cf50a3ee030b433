"""Products that are often bought on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.plans.invoices import LATEST_AUTHORIZED_SQL, latest_authorized
from daylake.session import read_table, work_dir


def products_bought_together(spark: SparkSession, invoices: DataFrame, work_path: str, min_percent: float = 1) -> DataFrame:
    """Pairs of skus found together in at least `min_percent` of the baskets, with their lift over chance.

    A pair can only be that frequent if both of its skus are, so baskets are
    first reduced to their frequent skus. That bounds the pairs a basket can
    give, however long its item list, and counts combine before the shuffle.
    """
    skus = F.array_distinct(F.filter(F.transform("items", lambda i: i["sku"]), lambda s: s.isNotNull()))
    (latest_authorized(invoices).select("access_key", skus.alias("skus")).where(F.size("skus") > 0)
     .write.mode("errorifexists").parquet(work_path))
    baskets = spark.read.parquet(work_path)
    total = baskets.count()
    lines = baskets.select("access_key", F.explode("skus").alias("sku"))
    frequent = (lines.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") * 100 >= F.lit(total * min_percent)))
    kept = lines.join(frequent, "sku").groupBy("access_key").agg(F.sort_array(F.collect_list(F.struct("sku", "n"))).alias("s"))
    pairs = (kept.select("s", F.posexplode("s").alias("at", "a"))
             .select("a", F.explode(F.slice("s", F.col("at") + 2, F.size("s"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") * 100 >= F.lit(total * min_percent)))
    lift = F.col("baskets") * F.lit(float(total)) / (F.col("a.n").cast("double") * F.col("b.n"))
    return pairs.select(F.col("a.sku").alias("sku_a"), F.col("b.sku").alias("sku_b"), "baskets", lift.alias("lift"))


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(spark, read_table(spark, tables_dir, "invoice_docs"), work_dir(spark, "baskets"))


# DuckDB reference SQL over the raw tables as views.

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH lines AS (SELECT DISTINCT access_key, i.sku AS sku
    FROM (SELECT access_key, unnest(items) AS i FROM ({LATEST_AUTHORIZED_SQL})) WHERE i.sku IS NOT NULL),
  n AS (SELECT count(DISTINCT access_key) AS total FROM lines),
  per AS (SELECT sku, count(*) AS c FROM lines GROUP BY sku),
  pairs AS (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets
    FROM lines a JOIN lines b ON a.access_key = b.access_key AND a.sku < b.sku GROUP BY ALL)
SELECT sku_a, sku_b, baskets, baskets * total::DOUBLE / (pa.c::DOUBLE * pb.c) AS lift
FROM pairs, n, per pa, per pb WHERE pa.sku = sku_a AND pb.sku = sku_b AND baskets * 100 >= total"""
