"""Mixing sources to target weights by hierarchical budgeting.

A token budget flows down a tree such as domain, language, source. Each node
splits its budget among its children by their weights. What a child can't fill
goes to its siblings first, and to the node's own siblings only when the whole
subtree is exhausted. Each source then gives a prefix of its documents in a
seeded random order, after as many whole epochs as its budget asks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources import storage

#: Target shares of the training mix, by level of the tree; None stands for each value not listed, or none at all.
MIX = {
    "domain": {"crawl": 0.3, "sites": 0.7},
    "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15, None: 0.01},
    "source": {},
}
CRAWL_SOURCES = ("src0",)


def word_count(text: Column) -> Column:
    """Words of a whole text, between ASCII white space; null has none."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))), F.lit(0)).cast("long")


def tree_budgets(leaves: DataFrame, weights: dict[str, dict[str | None, float]], budget: float, epochs: int) -> DataFrame:
    """Each leaf's share of ``budget``: ``leaves`` (the levels that ``weights`` names, tokens) with a column quota.

    A value that its level doesn't list weighs what the level gives for None; by
    default 1 if the level lists none, else 0. No leaf gets more than ``epochs`` times its tokens.
    """
    levels = list(weights)

    def weight(level: str) -> Column:
        listed = weights[level]
        if not listed:
            return F.lit(1.0)
        named = (F.when(F.col(level) == v, F.lit(float(w))) for v, w in listed.items() if v is not None)
        return F.coalesce(*named, F.lit(float(listed.get(None, 0))))

    usable = reduce(lambda a, b: a & b, (weight(level) > 0 for level in levels))
    room = leaves.where(usable & (F.col("tokens") > 0)).withColumn("room", F.col("tokens") * float(epochs))
    quotas = room
    for depth, level in enumerate(levels, 1):
        above, path = levels[: depth - 1], levels[:depth]
        nodes = quotas.groupBy(*path).agg(F.sum("room").alias("room"), F.first("quota").alias("quota") if above else F.lit(float(budget)).alias("quota"))
        siblings = f"over (partition by {', '.join(above) or '0'} order by room / weight, {level} rows between"
        # the level at which the parent's budget stands in its children, once the smaller ones are full
        nodes = nodes.withColumn("weight", weight(level)).selectExpr(
            *path,
            "room",
            "weight",
            f"(quota - coalesce(sum(room) {siblings} unbounded preceding and 1 preceding), 0)) / "
            f"sum(weight) {siblings} current row and unbounded following) as height",
        )
        filled = nodes.selectExpr(
            *path, f"least(room, weight * max(height) over (partition by {', '.join(above) or '0'})) as quota"
        )
        quotas = quotas.drop("quota").join(filled, path)
    return quotas.drop("room")


def mix_documents(
    docs: DataFrame,
    weights: dict[str, dict[str | None, float]],
    levels: dict[str, Column] | None = None,
    budget_share: float = 0.9,
    epochs: int = 4,
    seed: int = 20,
    buckets: int = 4096,
) -> DataFrame:
    """Pick documents so that the mix has the target ``weights``; a document may be picked once an epoch.

    ``weights`` names the tree's levels from the top, each a column of ``docs``
    or an expression in ``levels``. The budget is ``budget_share`` of all words.
    A leaf never exceeds its quota, and misses it by less than one document.
    Returns a row for each pick: doc (all columns of ``docs``), level columns
    and epoch (from 0). A null level value is an empty string, a null text has
    no words, and rows that repeat a doc_id are picked together.
    """
    names = list(weights)
    at = {n: F.coalesce((levels or {}).get(n, F.col(n)).cast("string"), F.lit("")).alias(n) for n in names}
    sizes = storage.written(docs.select("doc_id", word_count(F.col("text")).alias("tokens"), *at.values()), "word-counts")
    leaves = storage.written(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaf-tokens")
    budget = budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    quotas = storage.written(
        tree_budgets(leaves, weights, budget, epochs).selectExpr(
            *names, "int(floor(quota / tokens)) as whole", "quota - tokens * floor(quota / tokens) as rest"
        ),
        "leaf-quotas",
    )
    # the last epoch's order; its prefix ends inside one bucket of the leaf, and only that one is sorted
    order = F.xxhash64(F.lit(seed), "whole", "doc_id")
    ordered = sizes.join(quotas, names).withColumn("place", order).withColumn("bucket", F.expr(f"place div {2**64 // buckets}"))
    before = f"sum(tokens) over (partition by {', '.join(names)} order by bucket)"
    edges = (
        ordered.groupBy(*names, "bucket")
        .agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
        .selectExpr(*names, "bucket", "rest", f"{before} as upto", f"{before} - tokens as before")
    )
    edge = edges.where("before <= rest and upto > rest").select(*names, "bucket", "before")
    edge = storage.written(edge, "leaf-edges")
    inside = ordered.join(edge, [*names, "bucket"]).selectExpr(
        *names, "place", "rest", f"before + sum(tokens) over (partition by {', '.join(names)} order by place) as upto"
    )
    first_out = inside.where("upto > rest").groupBy(*names).agg(F.min("place").alias("first_out"))
    cuts = storage.written(quotas.join(first_out, names, "left"), "leaf-cuts")
    taken = F.col("whole") + F.when((F.col("rest") > 0) & (order < F.col("first_out")), 1).otherwise(0)
    return (
        docs.select(F.struct("*").alias("doc"), "doc_id", *at.values())
        .join(cuts, names)
        .withColumn("taken", taken)
        .where("taken > 0")
        .select("doc", *names, F.explode(F.sequence(F.lit(0), F.col("taken") - 1)).alias("epoch"))
    )


def domain(source: str = "source") -> Column:
    """The top level of the tree: bulk crawls, or single sites."""
    return F.when(F.col(source).isin(*CRAWL_SOURCES), "crawl").otherwise("sites")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix of up to four epochs, with the tree's levels and each pick's epoch."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    picks = mix_documents(docs, MIX, {"domain": domain()})
    return picks.select("doc.doc_id", *MIX, "epoch", word_count(F.col("doc.text")).alias("n_tokens"))
