"""Reject documents by simple counts, and by how much of them is lines that their host repeats.

Menus, notices and other boilerplate come back on many pages of one host. Each
line is normalised (lower case, digits as zeros, no white space) and hashed, and
for every host the documents that hold it are counted. Lines in more documents
than a limit are cut, and a document that loses more than half of its
characters with them is rejected as depleted.

Null texts have no words and fail the rules. A null host is a host of its own. A
document's repeated lines are cut together but count once for the host. Rows that
repeat a doc_id with the same text get the same verdict each. Input columns named
like an output column are replaced; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import WHITE_SPACE, bind, spread_join, stored
from daylake.session import read_table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
REPEATED_SHARE = 0.5  # of the words, in three-word windows that come again
HOST_DOCS, HOST_SHARE = 10, 0.01  # a line in more documents of its host than both allow is cut
LEAST_LEFT = 0.5  # of a document's characters once such lines are cut
RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _normal(text: Column) -> Column:
    """The text with its line ends, in which lines that differ only in case, digits or spacing are equal."""
    return F.lower(F.translate(text, "123456789" + WHITE_SPACE.replace("\n", ""), "0" * 9))


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that the text holds at least twice."""

    def among(windows: Column) -> Column:
        def again(here: Column, i: Column) -> Column:
            same = [F.get(windows, i + step)["hash"] == here["hash"] for step in (-1, 1)]
            return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

        return bind(F.transform(F.filter(windows, again), lambda w: w["at"]), lambda at: F.size(F.array_distinct(
            F.concat(at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))))

    def counted(words: Column) -> Column:
        windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                          F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
        return bind(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), among)))

    return bind(words, counted)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of RULES to docs (text, ...)."""
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    filled = F.filter(_lines(text), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    counts = {
        "n_words": F.size(words), "word_chars": F.length(bare),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": bind(F.transform(filled, lambda line: F.xxhash64(line)),
                            lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": _repeat_words(words)}
    return docs.withColumns({name: value.cast("long") for name, value in counts.items()})


def frequent_lines(docs: DataFrame, host_docs: int = HOST_DOCS, host_share: float = HOST_SHARE) -> DataFrame:
    """Where docs (doc_id, text, host) hold lines that too many documents of their host hold.

    Returns doc_id and `cut`, an array of (at, chars): the line's place among the text's
    lines, from 0, and its length without white space.
    """
    # A struct of null joins with its like, unlike a bare null.
    hosts = docs.select("doc_id", "text", F.struct("host").alias("host"))
    lines = F.transform(_lines(_normal(F.coalesce("text", F.lit("")))), lambda line, at: F.struct(
        F.xxhash64(line).alias("line"), at.alias("at"), F.length(line).alias("chars")))
    ordered = F.sort_array(F.filter(lines, lambda line: line["chars"] > 0))
    new = bind(ordered, lambda all_lines: F.transform(all_lines, lambda line, i: F.struct(
        "host", "doc_id", line["line"].alias("line"), line["at"].alias("at"), line["chars"].alias("chars"),
        F.coalesce(F.get(all_lines, i - 1)["line"] != line["line"], F.lit(True)).alias("new"))))
    held = stored(hosts.select(F.explode(new).alias("l")).select("l.*"), "host-lines")
    sizes = stored(docs.groupBy(F.struct("host").alias("host")).agg(F.count(F.lit(1)).alias("n")), "host-sizes")
    often = stored(held.groupBy("host", "line").agg(F.count_if("new").alias("docs"), F.count(F.lit(1)).alias("rows"))
                   .where(F.col("docs") > host_docs), "frequent-lines")
    n_docs = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    limits = sizes.select("host", (F.col("n") * host_share).alias("most"), "n")
    often = stored(spread_join(often, limits, ["host"], n_docs).where("docs > most")
                   .select("host", "line", F.col("rows").alias("n")), "frequent-lines")
    return (spread_join(held.select("host", "line", "doc_id", "at", "chars"), often, ["host", "line"], held.count())
            .groupBy("doc_id").agg(F.collect_set(F.struct("at", "chars")).alias("cut")))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Add to docs (doc_id, text, host, ...) the counts of RULES, base_failed, n_cut_lines, kept_text and kept.

    base_failed tells that a text has too few words or repeats itself too much;
    kept_text is the text without the lines that its host repeats.
    """
    cut = frequent_lines(docs.select("doc_id", "text", F.col(host).alias("host")))
    judged = with_counts(docs.drop("cut")).join(cut, "doc_id", "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > REPEATED_SHARE * F.col("n_words"))
    lost = F.aggregate("cut", F.lit(0), lambda total, line: total + line["chars"])
    left = bind(_lines(F.col("text")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.transform("cut", lambda line: line["at"])),
        lambda at: F.get(lines, at)), "\n"))
    depleted = F.coalesce(lost, F.lit(0)) > (1 - LEAST_LEFT) * F.col("word_chars")
    return (judged.withColumns({"base_failed": failed, "n_cut_lines": F.coalesce(F.size("cut"), F.lit(0)),
                                "kept_text": F.when(F.col("cut").isNull(), F.col("text")).otherwise(left),
                                "kept": ~failed & ~depleted}).drop("cut"))


def run_judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict for every document; its source is its host."""
    judged = judge(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", *RULES, "base_failed", "n_cut_lines", "kept")
