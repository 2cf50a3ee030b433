"""Bottom-k sketches of documents.

A document's sketch is the k smallest distinct 64-bit hashes of its five-word
shingles. Sketches of parts merge into the sketch of the whole, and two
sketches estimate how much two documents resemble or contain each other and how
many distinct shingles they hold. Everything stays in built-in expressions.

A text of one to four words has one shingle, all its words. Null and empty texts
have the empty sketch; two empty sketches are alike (1.0), an empty and a filled
one are not (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.llm.common import SHINGLE_WORDS, WHITE_SPACE, bind, tasks
from daylake.session import read_table

SKETCH_SIZE = 128


def words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The sorted k smallest shingle hashes of a text."""

    def shingles(h: Column) -> Column:
        # past the end `get` gives null, which the hash skips: short texts make one shingle
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(SHINGLE_WORDS)]))

    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    return bind(hashes, lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>"))
                .otherwise(F.slice(F.sort_array(F.array_distinct(shingles(h))), 1, k)))


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of either document that both have."""
    return bind(merge(a, b, k), lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(a, b), u)) / F.size(u)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    kth = (F.get(a, F.lit(k - 1)).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / kth)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1.0 for an empty a."""
    na, nb, r = distinct_shingles(a, k), distinct_shingles(b, k), resemblance(a, b, k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), r * (na + nb) / (1 + r) / na))


def as_text(a: Column) -> Column:
    """A sketch as text, 16 hex digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(df: DataFrame, key: str, ties: list[str], carry, n_ranges: int) -> DataFrame:
    """Add column `next`: `carry` of the row that follows in descending key order; the last row gets the first.

    Rows are dealt into key ranges of about equal size and ordered inside them.
    The first row of each range also goes to the end of the range before it, so
    no task orders the whole table. Null keys come last.
    """
    bounds = sorted(set(df.approxQuantile(key, [i / n_ranges for i in range(1, n_ranges)], 0.2 / n_ranges)))
    at = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(key))) if bounds else F.lit(0)
    ranged = df.withColumn("_range", F.when(F.col(key).isNull(), -1).otherwise(at)).withColumn("_guest", F.lit(0))
    # One row a range: its first key, and the range above, whose end it follows; the highest range's head follows the lowest.
    heads = ranged.groupBy("_range").agg(F.max(key).alias("_head"))
    up = Window.partitionBy(F.lit(0)).orderBy("_range")
    heads = heads.withColumn("_above", F.coalesce(F.lead("_range").over(up), F.first("_range").over(up)))
    order = [F.desc_nulls_last(key), *ties]
    first = Window.partitionBy("_range").orderBy(*order)
    guests = (ranged.join(F.broadcast(heads), "_range").where(F.col(key).eqNullSafe(F.col("_head")))
              .withColumn("_nth", F.row_number().over(first)).where("_nth = 1")
              .withColumn("_range", F.col("_above")).withColumn("_guest", F.lit(1)).drop("_nth", "_head", "_above"))
    both = ranged.unionByName(guests).repartition(tasks(df.sparkSession), "_range").withColumn("_carry", carry)
    here = Window.partitionBy("_range").orderBy("_guest", *order)
    return (both.withColumn("next", F.lead("_carry").over(here)).where("_guest = 0")
            .drop("_range", "_guest"))


def run_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version whose second half comes from the next document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = F.struct("text", sketch(F.col("text")).alias("sketch"))
    rows = with_next(docs, "doc_id", ["text"], own, 3 * tasks(spark))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.col("next.text"), F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"),
                       F.col("_carry.sketch").alias("own"), F.col("next.sketch").alias("following"))
    rows = rows.withColumn("changed", sketch(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("following")).alias("near_next"),
        distinct_shingles(F.col("own")).alias("n_shingles"),
        containment(F.col("own"), F.col("changed")).alias("kept_share"))
