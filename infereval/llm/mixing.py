"""A training mix that meets target weights along a tree of domains, languages and sources.

The token budget flows down the tree: a node's budget is divided among its children by their
weights. A child that cannot use its share (all its documents in every allowed epoch are fewer
tokens) takes what it has; its siblings divide the rest, and only when a whole subtree falls short
does the shortage reach the siblings of its parent. Each leaf then spends its budget on whole
passes over its documents and on a prefix of one more pass, in an order seeded by the epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infereval.functions.hashing import fast_unit
from infereval.llm.storage import stored

#: Documents per hash bucket of a leaf; only one bucket of each leaf is ever sorted.
BUCKET_ROWS = 2000


def word_count(text: str | Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    weight = F.lit(float(weights.get("*", 1.0)))
    for name, value in weights.items():
        if name != "*":
            weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
    return weight


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float, max_epochs: int
) -> DataFrame:
    """Add ``budget`` (tokens) to a table of leaves with their available ``tokens``.

    ``weights`` gives, for a level, the weight of a name among its siblings; ``*`` stands for
    all names not listed, and 1 is the default. A weight of 0 leaves the subtree out.
    """
    tree = leaves
    for level in levels:
        tree = tree.withColumn(f"_w_{level}", _weight(level, weights.get(level, {})))
    usable = F.lit(1.0)
    for level in levels:
        usable = F.when(F.col(f"_w_{level}") <= 0, F.lit(0.0)).otherwise(usable)
    tree = tree.withColumn("_room", F.col("tokens") * max_epochs * usable)
    given = tree.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        parents = list(levels[:depth])
        child = [*parents, level]
        nodes = given.groupBy(*child).agg(
            F.sum("_room").alias("_cap"), F.first(f"_w_{level}").alias("_weight"), F.first("budget").alias("_given")
        )
        ordered = Window.partitionBy(*parents).orderBy(F.col("_cap") / F.col("_weight"), level)
        siblings = Window.partitionBy(*parents)
        # Children in the order in which a rising level of tokens per weight exhausts them.
        level_here = (
            F.col("_given") - F.coalesce(F.sum("_cap").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        ) / F.sum("_weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.where("_weight > 0").withColumn("_full", F.col("_cap") <= level_here * F.col("_weight"))
        left = F.col("_given") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(siblings)
        share = F.when(F.col("_full"), F.col("_cap")).otherwise(left * F.col("_weight") / open_weight)
        given = given.drop("budget").join(nodes.select(*child, share.alias("budget")), child)
    return given.select(*leaves.columns, "budget")


def mix_sources(
    docs: DataFrame,
    *,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float,
    max_epochs: int = 1,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    epoch: str | None = "epoch",
) -> DataFrame:
    """The documents of the mix, once per epoch in which they are used.

    ``levels`` names the levels of the tree from the top, each with the expression that gives a
    document's node; null counts as the empty name. The budget is ``budget_share`` of all words of
    ``docs``. With ``epoch`` set, a column of that name numbers the uses of a document from 0;
    other columns stay as they are. The last, partial pass of a leaf ends where its words come closest to
    the budget: the document that crosses it enters if at least half of it fits. Rows that repeat a
    key stand next to each other in that order and are told apart by their text.
    """
    names = [f"_level_{name}" for name in levels]
    by_name = dict(zip(names, levels))
    rows = docs.select(
        "*",
        *[F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in zip(names, levels.values())],
        word_count(text).alias("_words"),
    )
    # The tree's tables are stored: their sizes are then known, and where they are small, as for
    # any usual number of sources, Spark sends them to the documents instead of moving texts.
    leaves = rows.groupBy(*names).agg(F.sum("_words").alias("tokens"), F.count("*").alias("_rows"))
    leaves = stored(leaves, "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, {n: weights.get(by_name[n], {}) for n in names}, budget_share * total, max_epochs)
    tokens = F.greatest(F.col("tokens"), F.lit(1))
    plan = budgets.select(
        *names,
        F.floor(F.col("budget") / tokens + 1e-9).alias("_passes"),
        F.ceil(F.col("_rows") / BUCKET_ROWS).alias("_buckets"),
        "tokens",
        "budget",
    ).withColumn("_rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("_passes") * F.col("tokens")))
    plan = stored(plan.drop("tokens", "budget"), "mix-plan")

    place = fast_unit(seed, F.col("_passes"), F.col(key))
    placed = rows.join(plan, names).withColumn("_place", F.coalesce(place, F.lit(0.0)))
    placed = placed.withColumn("_bucket", F.floor(F.col("_place") * F.col("_buckets")))
    sums = placed.groupBy(*names, "_bucket").agg(F.sum("_words").alias("_sum"), F.first("_rest").alias("_limit"))
    running = Window.partitionBy(*names).orderBy("_bucket")
    sums = sums.withColumn("_end", F.sum("_sum").over(running))
    # The first bucket that does not fit whole is the only one whose documents need an order.
    cut = (
        sums.where(F.col("_end") > F.col("_limit"))
        .groupBy(*names)
        .agg(F.min("_bucket").alias("_cut"), F.min(F.col("_end") - F.col("_sum")).alias("_before"))
    )
    placed = placed.join(stored(cut, "mix-cuts"), names, "left")
    whole = placed.where(F.col("_cut").isNull() | (F.col("_bucket") != F.col("_cut")))
    whole = whole.withColumn("_used", F.col("_passes") + F.when(F.col("_bucket") < F.coalesce("_cut", F.col("_buckets") + 1), 1).otherwise(0))
    order = Window.partitionBy(*names).orderBy("_place", key, F.xxhash64(text)).rowsBetween(Window.unboundedPreceding, 0)
    edge = placed.where(F.col("_bucket") == F.col("_cut"))
    fits = F.col("_before") + F.sum("_words").over(order) - F.col("_words") / 2 <= F.col("_rest")
    edge = edge.withColumn("_used", F.col("_passes") + F.when(fits, 1).otherwise(0))
    used = whole.unionByName(edge).where("_used > 0")
    epochs = F.explode(F.sequence(F.lit(0), (F.col("_used") - 1).cast("int")))
    if epoch is None:
        return used.select(*docs.columns, epochs.alias("_epoch")).drop("_epoch")
    return used.select(*[c for c in docs.columns if c != epoch], epochs.alias(epoch))
