"""Sample documents so that sources, languages and topics meet target shares.

Tokens are summed for every combination of source, language and topic. Iterative
proportional fitting rakes these sums until each source, language and topic has
its target share. The weights are scaled to a token budget, the input's own tokens
by default, and a document is expected as often as its combination's new weight
holds the old one. A combination that is wanted more often than it is there
repeats its documents, so a tiny group never shrinks the others, and the
expected token counts meet the budget and all targets at once.

The draw hashes the doc_id, so a repeated task draws the same documents. Null
sources, languages and topics count as empty names. Documents without tokens
carry no weight and are kept once. Values without a target get no tokens. An empty
table gives an empty result; input columns named like an output column are
replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.llm.common import WHITE_SPACE, stored
from daylake.session import read_table

DIMENSIONS = ["source", "lang", "topic"]
# A document's topic is the first whose pattern it matches; "prose" if none does.
TOPICS = {"table": r"\s\|\s", "legal": r"(?i)copyright|licen[cs]e", "contact": r"\w@\w|\d{7}"}
FLATTEN = 0.9
CLOSE = 1e-3


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    return reduce(lambda rest, t: F.when(text.rlike(t[1]), t[0]).otherwise(rest), reversed(topics.items()), F.lit("prose"))


def n_words(text: Column) -> Column:
    """Words in a text, a stand-in for tokens that costs little."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[ \\t-\\r]+"))).cast("long")


def flattened_targets(cells: DataFrame, power: float = FLATTEN) -> dict[str, DataFrame]:
    """Target shares that favour small groups a little: sums of the cells' tokens, each to a power below 1.

    Summing flattened cells, not flattening sums, gives targets that never
    contradict each other, also where a source has a language to itself.
    """
    return {d: cells.where("tokens > 0").groupBy(d).agg(F.sum(F.col("tokens") ** power).alias("target")) for d in DIMENSIONS}


def rake(cells: DataFrame, targets: dict[str, DataFrame], close: float = CLOSE) -> DataFrame:
    """Add `weight` to cells (source, lang, topic, tokens) so that its sums by each dimension match the targets.

    Starts from the tokens, so the combinations keep their natural proportions as far as the targets allow. Stops when every group is within `close` of its share. Targets that
    contradict the cells (a group that must have tokens but can't) never get
    there: once ten sweeps bring the groups no closer, that is an error.
    """
    dims = list(targets)
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for d in dims:
        whole = F.sum("target").over(Window.partitionBy(F.lit(0)))  # a row for each group
        shares = targets[d].select(d, (F.col("target") / whole).alias(f"{d}_share"))
        cells = cells.join(shares, d, "left").fillna(0.0, [f"{d}_share"])
    cells = stored(cells, "mix-cells")
    past: list[float] = []
    while len(past) <= 10 or past[-1] < 0.99 * past[-11]:
        off = F.lit(0.0)
        for d in dims:
            cells = cells.withColumn("_sum", F.sum("weight").over(Window.partitionBy(d)))
            off = F.abs(F.col("_sum") / F.col(f"{d}_share") - 1)
            cells = cells.withColumn(f"_{d}_off", F.when(F.col(f"{d}_share") > 0, off)).withColumn(
                "weight", F.when(F.col("_sum") > 0, F.col("weight") * F.col(f"{d}_share") / F.col("_sum")).otherwise(0.0))
        cells = stored(cells.drop("_sum"), "mix-cells")
        worst = cells.agg(F.max(F.greatest(*[F.col(f"_{d}_off") for d in dims], F.lit(0.0)))).first()[0] or 0.0
        cells = cells.drop(*[f"_{d}_off" for d in dims])
        if worst <= close:
            return cells.drop(*[f"{d}_share" for d in dims])
        past.append(worst)
    raise ValueError(f"no weights meet all targets: a group is still off by {past[-1]:.1%}")


def mix_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0,
                  budget: float | None = None) -> DataFrame:
    """Sample docs (doc_id, text, source, lang, topic, ...), adding n_tokens, expected_copies and copy.

    A document comes in as many rows as it is drawn, numbered from 1 by `copy`;
    expected_copies is their mean number over all seeds.

    targets: by dimension, a table of its values and their `target` weights;
    flattened natural shares by default.
    budget: tokens to draw; as many as docs holds by default.
    """
    rows = docs.drop("n_tokens", "expected_copies", "copy").withColumn("n_tokens", n_words(F.col("text")))
    name = {d: F.coalesce(d, F.lit("")) for d in DIMENSIONS}
    cells = stored(rows.groupBy(*[name[d].alias(d) for d in DIMENSIONS]).agg(F.sum("n_tokens").alias("tokens")), "mix-cells")
    cells = cells.where("tokens > 0")
    raked = rake(cells, targets or flattened_targets(cells))
    tokens, weight = raked.agg(F.sum("tokens"), F.sum("weight")).first()
    scale = (tokens if budget is None else budget) / weight if weight else 0.0
    factors = raked.select(F.struct(*DIMENSIONS).alias("copy"), (F.col("weight") / F.col("tokens") * scale).alias("expected_copies"))
    drawn = (F.xxhash64("doc_id", F.lit(seed)).cast("double") + 2.0 ** 63) / 2.0 ** 64
    whole = F.floor("expected_copies")
    copies = (whole + (drawn < F.col("expected_copies") - whole).cast("int")).cast("int")
    group = F.struct(*[name[d].alias(d) for d in DIMENSIONS])
    return (rows.withColumn("copy", group).join(factors, "copy", "left").drop("copy")
            .withColumn("expected_copies", F.when(F.col("n_tokens") == 0, 1.0).otherwise(F.coalesce("expected_copies", F.lit(0.0))))
            .where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest(copies, F.lit(1))))))


def run_mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample all documents to flattened shares of source, language and topic."""
    docs = read_table(spark, tables_dir, "documents").withColumn("topic", topic_of(F.col("text")))
    return mix_documents(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "expected_copies", "copy")
