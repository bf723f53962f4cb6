"""Mix the sources of a corpus to target weights.

Sources form a tree, for example domain, language, source.  A budget of tokens
is handed down: at each node it is divided among the children by weight, and
what a child cannot supply goes to its siblings first.  Only if all of them
are exhausted does the shortage reach the parent's siblings, since a node is
never given more than its whole subtree holds.  Each source then supplies its
budget in passes over its documents; the last pass, which may end early, takes
them in a seeded order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.llm.tables import sized, stored

BUCKET_BITS = 12


def _weight(weights: Mapping[tuple[str, ...], float], path: list[Column]) -> Column:
    """The weight of the node ``path`` among its siblings, 1 if not given."""
    found = F.lit(1.0)
    for node, weight in weights.items():
        if len(node) == len(path):
            same = F.lit(True)
            for column, name in zip(path, node):
                same = same & column.eqNullSafe(F.lit(name))
            found = F.when(same, F.lit(float(weight))).otherwise(found)
    return found


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], share: float, epochs: int) -> DataFrame:
    """Divide ``share`` of all tokens among ``leaves`` (``levels`` and tokens),
    adding ``budget``.  No leaf gets more than ``epochs`` times its tokens."""
    path = [F.col(c) for c in levels]
    positive = F.lit(True)
    for depth in range(1, len(path) + 1):
        positive = positive & (_weight(weights, path[:depth]) > 0)
    nodes = leaves.withColumn("_room", F.when(positive, F.col("tokens") * epochs).otherwise(0).cast("double"))
    everything = Window.partitionBy(F.lit(0))
    nodes = nodes.withColumn("budget", F.least(F.sum("tokens").over(everything) * share, F.sum("_room").over(everything)))
    for depth in range(1, len(levels) + 1):
        # children by how soon they are exhausted: the budget level at which each has given all it has
        children = (nodes.groupBy(*levels[:depth]).agg(F.sum("_room").alias("_cap"), F.first("budget").alias("_given"))
                    .withColumn("_w", _weight(weights, path[:depth])).where("_cap > 0")
                    .withColumn("_full_at", F.col("_cap") / F.col("_w")))
        siblings = Window.partitionBy(*levels[:depth - 1], F.lit(0)).orderBy("_full_at", *levels[:depth])
        earlier = siblings.rowsBetween(Window.unboundedPreceding, -1)
        later = siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        children = (children.withColumn("_used", F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
                    .withColumn("_left", F.sum("_w").over(later))
                    .withColumn("_open", F.col("_used") + F.col("_full_at") * F.col("_left") > F.col("_given")))
        first_open = F.min(F.when(F.col("_open"), F.struct("_used", ((F.col("_given") - F.col("_used")) / F.col("_left")).alias("v")))).over(
            Window.partitionBy(*levels[:depth - 1], F.lit(0)))["v"]
        children = children.select(*[F.col(c).alias(f"_{c}") for c in levels[:depth]],
                                   F.when(F.col("_open"), first_open * F.col("_w")).otherwise(F.col("_cap")).alias("_budget"))
        same = F.lit(True)
        for c in levels[:depth]:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        nodes = (nodes.join(children, same, "left").withColumn("budget", F.coalesce("_budget", F.lit(0.0)))
                 .drop("_budget", *[f"_{c}" for c in levels[:depth]]))
    return nodes.select(*levels, "tokens", "budget")


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], tokens: Column, weights: Mapping[tuple[str, ...], float],
                share: float = 1.0, epochs: int = 2, seed: int = 0, epoch_column: str = "epoch") -> DataFrame:
    """Choose documents so that sources reach their target weights.

    ``levels`` names the tree's levels from the top and gives the column of
    each; ``tokens`` is a document's size, best an exact count kept as a column.  ``weights`` maps paths such as
    ("web", "en") to a weight among siblings, 1 where missing, 0 for none of
    it.  The result holds ``share`` of all tokens where the sources allow it,
    with every document at most ``epochs`` times.

    Returns the chosen rows of ``docs`` (needs doc_id and text) and
    ``epoch_column``, from 0, which replaces a column of that name.  A source's documents are taken up to the one that reaches its
    budget.  NULL is a source like any other.  Rows equal in doc_id and text
    are taken or left together.  An empty table gives no rows.
    """
    names = list(levels)
    inner = [f"level_{k}" for k in range(len(names))]
    # the row itself stays packed, so that its columns cannot clash with those made here
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != epoch_column]).alias("row"),
                        *[levels[n].cast("string").alias(i) for i, n in zip(inner, names)], tokens.cast("long").alias("size"),
                        F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    leaves = budgets(stored(keyed.groupBy(*inner).agg(F.sum("size").alias("tokens")), "source-tokens"), inner, weights, share, epochs)
    leaves = leaves.where("tokens > 0 and budget > 0").withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    leaves = stored(leaves.select(*[F.col(i).alias(f"of_{i}") for i in inner], "whole",
                                  F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0)).alias("rest")), "source-budgets")
    on = F.lit(True)
    for i in inner:
        on = on & F.col(i).eqNullSafe(F.col(f"of_{i}"))

    # whole passes take all documents; the last one has its own order and ends within one of the order's buckets
    place = F.struct(F.xxhash64("id", F.lit(seed), "whole").alias("order"), "id", "hash")
    sources = [f"of_{i}" for i in inner]
    passed = keyed.join(sized(leaves), on).withColumn("place", place).withColumn("bucket", F.shiftright("place.order", 64 - BUCKET_BITS))
    last = passed.where("rest > 0").drop("row")
    running = Window.partitionBy(*sources).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (last.groupBy(*sources, "rest", "bucket").agg(F.sum("size").alias("held"))
            .withColumn("before", F.coalesce(F.sum("held").over(running), F.lit(0)))
            .where("before < rest and rest <= before + held + 0.5")
            .groupBy(*sources).agg(F.max(F.struct("bucket", "before")).alias("end")))
    ends = sized(stored(ends.select(*[F.col(c).alias(f"end_{c}") for c in sources], F.col("end.bucket").alias("end_bucket"), "end.before"), "last-buckets"))
    within = F.col("bucket") == F.col("end_bucket")
    for c in sources:
        within = within & F.col(c).eqNullSafe(F.col(f"end_{c}"))
    running = Window.partitionBy(*sources).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cut = (last.join(ends, within).groupBy(*sources, "place", "before", "rest").agg(F.sum("size").alias("held"))
           .withColumn("so_far", F.col("before") + F.coalesce(F.sum("held").over(running), F.lit(0))).where("so_far < rest")
           .groupBy(*sources).agg(F.max("place").alias("last_place")))
    cut = sized(stored(cut.select(*[F.col(c).alias(f"cut_{c}") for c in sources], "last_place"), "source-ends"))
    cut_on = F.lit(True)
    for c in sources:
        cut_on = cut_on & F.col(c).eqNullSafe(F.col(f"cut_{c}"))
    again = F.when((F.col("rest") > 0) & (F.col("place") <= F.col("last_place")), 1).otherwise(0)
    return (passed.join(cut, cut_on, "left").withColumn("times", (F.col("whole") + again).cast("int")).where("times > 0")
            .select("row.*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias(epoch_column)))
