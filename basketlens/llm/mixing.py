"""Mixing sources to target weights by hierarchical budgeting.

Sources are the leaves of a tree, such as domain, language, source. A token budget flows
down from the root: siblings share their parent's budget by weight, and what one of them
cannot fill goes to the others by weight. Only what all siblings together cannot fill is
left to the next level up, whose other branches take it over. Each leaf then fills its
budget with whole epochs of its documents and the first part of one more; every epoch has
its own seeded order.

The budgets are window functions over one row per tree node. Where a leaf's last epoch
ends is found from sums over slices of its order, so no task ever sorts a whole leaf. All
of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.common import WORD_GAP, free_names, read_table, sent_whole_if_small, written_table

#: Shares of languages in a mix; languages that are not listed count 0.05 each.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_WEIGHT = 0.05
#: Most times a document is used.
MOST_EPOCHS = 4
#: Slices of a leaf's order that are summed to find where an epoch ends.
SLICES = 1 << 16
#: Most leaves whose plan is sent to every worker.
MOST_BROADCAST_ROWS = 200_000


def count_words(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for a null or blank text."""
    trimmed = F.btrim(text, F.lit(" \t\n\r\x0b\x0c"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, WORD_GAP))).otherwise(0).cast("long")


def _matched(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where two nulls are equal; the keys appear once."""
    names = dict(zip(keys, free_names(left, *(f"_right_{c}" for c in keys)), strict=True))
    same = [F.col(c).eqNullSafe(F.col(name)) for c, name in names.items()]
    return left.join(right.withColumnsRenamed(names), same or None, how).drop(*names.values())


def _shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Give each of ``nodes`` its part of ``available``, the budget of its parent.

    With parts in proportion to ``weight``, but none above ``supply``, the level to which
    all others are filled is the largest of the levels that result from leaving out the
    scarcest siblings one by one.
    """
    siblings = Window.partitionBy(*parent)
    before = siblings.orderBy("filled_at", "name").rowsBetween(Window.unboundedPreceding, -1)
    scarce = F.coalesce(F.sum("supply").over(before), F.lit(0.0))
    weights = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = nodes.where("weight > 0").withColumn("filled_at", F.col("supply") / F.col("weight"))
    # Weights are sums of doubles: what is left of them is not taken for more than it is.
    left = ranked.withColumn("level", (F.col("available") - scarce) / F.greatest(weights, F.col("weight")))
    level = F.greatest(F.max("level").over(siblings), F.lit(0.0))
    return left.withColumn("budget", F.least("supply", level * F.col("weight"))).drop("filled_at", "level")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, Column], total_tokens: float | None, most_epochs: int) -> DataFrame:
    """``leaves`` (the ``levels`` and ``tokens``) with a ``budget`` of tokens for each.

    ``weights`` has a column expression per level; a level without one has equal weights.
    Nodes with weight 0 get nothing. Without ``total_tokens`` the budget is the size of
    the corpus. It is reached unless all branches together have less to give.
    """
    supply = leaves.withColumn("supply", F.col("tokens") * float(most_epochs))
    total = F.sum("tokens") if total_tokens is None else F.lit(float(total_tokens))
    above = leaves.agg(total.cast("double").alias("available"))
    for depth, level in enumerate(levels):
        parent = levels[:depth]
        nodes = supply.groupBy(*levels[: depth + 1]).agg(F.sum("supply").alias("supply"))
        nodes = nodes.withColumn("weight", weights.get(level, F.lit(1.0)).cast("double")).withColumn("name", F.col(level))
        joined = _matched(nodes, above if parent else F.broadcast(above), parent)
        shared = _shared_out(joined, parent or [F.lit(0)])
        above = shared.select(*levels[: depth + 1], F.col("budget").alias("available"))
    return _matched(leaves, above.withColumnRenamed("available", "budget"), levels)


def _order(epoch: Column, seed: int) -> Column:
    """A document's place in an epoch."""
    return F.xxhash64("doc_id", epoch, F.lit(seed))


def mixing_plan(sizes: DataFrame, levels: list[str], weights: dict[str, Column], total_tokens: float | None = None, most_epochs: int = MOST_EPOCHS, seed: int = 8) -> DataFrame:
    """What to take of each leaf: ``epochs`` whole ones, then documents up to ``last``.

    ``sizes`` has ``doc_id``, the ``levels`` and ``tokens``. ``last`` is the order value and
    id of the last document taken in the part epoch, or null.
    """
    leaves = sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    leaves = written_table(leaves.where("tokens > 0"), "mixing-leaves")
    plan = leaf_budgets(leaves, levels, weights, total_tokens, most_epochs)
    # A budget that meets a whole number of epochs up to rounding has no further part.
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")
    plan = plan.select(*levels, "budget", epochs.alias("epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("rest"))
    plan = written_table(plan, "mixing-budgets")

    part = sent_whole_if_small(plan.where("rest > 0.5"), MOST_BROADCAST_ROWS)
    docs = _matched(sizes, part, levels).withColumn("at", _order(F.col("epochs"), seed))
    docs = docs.withColumn("slice", F.shiftrightunsigned("at", 48).bitwiseXOR(F.lit(SLICES // 2)))
    leaf = Window.partitionBy(*levels)
    earlier = lambda order: F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = docs.groupBy(*levels, "slice").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    slices = slices.withColumn("before", earlier(leaf.orderBy("slice"))).where("before < rest")
    ends = slices.groupBy(*levels).agg(F.max(F.struct("slice", "before")).alias("end"))
    ends = sent_whole_if_small(written_table(ends, "mixing-slices"), MOST_BROADCAST_ROWS)
    edge = _matched(docs, ends.select(*levels, "end.*"), [*levels, "slice"])
    edge = edge.withColumn("before", F.col("before") + earlier(leaf.orderBy("at", "doc_id"))).where("before < rest")
    last = edge.groupBy(*levels).agg(F.max(F.struct("at", "doc_id")).alias("last"))
    return _matched(plan, last, levels, "left")


def mixed_documents(docs: DataFrame, levels: list[str], weights: dict[str, Column], total_tokens: float | None = None, most_epochs: int = MOST_EPOCHS, seed: int = 8) -> DataFrame:
    """``docs`` mixed to the weights: their columns, ``epoch`` (from 0) and ``tokens``.

    A document appears once per epoch it is used in. Nulls in ``levels`` form branches of
    their own. Texts without words and documents with a null id have nothing to add to a
    budget and are left out. A budget is passed by at most one document per leaf. Columns of
    ``docs`` named ``epoch`` or ``tokens`` give way to those of the mix.
    """
    tokens, epochs, last, uses = free_names(docs, "_tokens", "_epochs", "_last", "_uses")
    used = docs.where("doc_id is not null").withColumn(tokens, count_words(F.col("text"))).where(F.col(tokens) > 0)
    sizes = written_table(used.select("doc_id", *levels, F.col(tokens).alias("tokens")), "document-sizes")
    plan = mixing_plan(sizes, levels, weights, total_tokens, most_epochs, seed)
    plan = plan.select(*levels, F.col("epochs").alias(epochs), F.col("last").alias(last))
    joined = _matched(used, sent_whole_if_small(written_table(plan, "mixing-plan"), MOST_BROADCAST_ROWS), levels)
    place = F.struct(_order(F.col(epochs), seed).alias("at"), F.col("doc_id"))
    times = F.col(epochs) + F.when(place <= F.col(last), 1).otherwise(0)  # null without a part epoch
    kept = joined.withColumn(uses, times).where(F.col(uses) > 0)
    epoch = F.explode(F.sequence(F.lit(0), F.col(uses) - 1)).alias("epoch")
    others = (c for c in docs.columns if c.lower() not in ("epoch", "tokens"))
    return kept.select(*others, epoch, F.col(tokens).alias("tokens"))


def mix_by_language(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, lang, source)`` mixed by domain, language and source.

    A source's domain is its name without a closing number. Domains and sources weigh the
    same among their siblings, languages as in ``LANGUAGE_WEIGHTS``. The mix is as large as
    ``docs``.
    """
    known = F.create_map(*(F.lit(x) for pair in LANGUAGE_WEIGHTS.items() for x in pair))
    weights = {"lang": F.coalesce(known[F.coalesce("lang", F.lit(""))], F.lit(OTHER_WEIGHT))}
    (domain,) = free_names(docs, "_domain")
    with_domain = docs.withColumn(domain, F.regexp_replace("source", r"\d+$", ""))
    return mixed_documents(with_domain, [domain, "lang", "source"], weights).drop(domain)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the ``documents`` table: which document is used in which epoch."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return mix_by_language(docs).select("doc_id", "lang", "source", "epoch", "tokens")
