"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.session import work_dir

# The six ASCII white-space characters separate words; everything else belongs to a word.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5
FILTER_BITS = 1 << 25  # 4 MB


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the session's shared checkpoint folder and read it back.

    Cuts the lineage with files that every executor can reach, so a lost
    executor costs no recomputation, and gives the planner real sizes.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tasks(spark: SparkSession) -> int:
    """Number of shuffle partitions the session asks for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bind(value: Column, use) -> Column:
    """Evaluate `value` once per row and hand it to `use`, also inside nested lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shipped(spark: SparkSession, file: str) -> str:
    """Hand a file to all executors; returns its name, for `SparkFiles.get`."""
    name = os.path.basename(file)
    if name not in {os.path.basename(f) for f in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(file)
    return name


def spread_join(rows: DataFrame, groups: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Join `rows` to `groups` on `keys` without gathering the rows of a frequent key in one task.

    `groups` has one row a key and `n`, the number of its rows among all `n_rows`;
    `n` is dropped. At most 1000 keys can hold a thousandth of the rows each:
    these are broadcast, so their rows stay where they are. The others are shuffled.
    """
    frequent = F.col("n") * 1000 >= n_rows
    top = groups.where(frequent).drop("n")
    return (rows.join(F.broadcast(top), keys)
            .unionByName(rows.join(F.broadcast(top.select(*keys)), keys, "left_anti")
                         .join(groups.where(~frequent).drop("n"), keys)))


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Cut `rows` in two: those whose `key` may be among that of `ids`, and those where it surely isn't.

    A join need then only move the first part, which holds all rows listed and
    about one in sixteen of the others. Hashes of the ids set bits in a table of
    bounded size that every task gets.
    """
    bits = min(max(64, 16 * ids.count()), FILTER_BITS)
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = ids.where(F.col(key).isNotNull()).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left").withColumn(
        "_listed", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)))
    return tuple(marked.where(on).drop("_word", "_bits", "_listed") for on in (F.col("_listed"), ~F.col("_listed")))
