"""Weighted sampling of a training mixture over a hierarchy of domains, languages and sources.

Implemented entirely in Spark SQL. Texts are scanned but never shuffled, unless the hierarchy is
too large to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from larder.functions.numbers import all_of
from larder.llm.staging import materialize
from larder.operators.joins import lookup_join

WILDCARD = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings for a corpus whose ``levels`` columns form a root-to-leaf path.

    ``weights`` maps paths, such as ``("web", "en")`` or ``(WILDCARD, "en")``, to a node's weight
    relative to its siblings. The matching path with the fewest wildcards takes precedence,
    unmatched nodes default to 1, and 0 excludes a branch. The token budget is ``tokens`` if set,
    otherwise ``size`` times the corpus size. No document is used more than ``max_epochs`` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    levels: tuple[str, ...] = ("domain", "lang", "source")
    tokens: int | None = None
    size: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` segments of ``path``."""
        patterns = [key for key in self.weights if len(key) == depth]
        cases = []
        for key in sorted(patterns, key=lambda key: key.count(WILDCARD)):
            conditions = (
                path[i].eqNullSafe(segment) | lit(segment == WILDCARD)
                for i, segment in enumerate(key)
            )
            cases.append(when(all_of(conditions), float(self.weights[key])))
        return coalesce(*cases, lit(1.0))


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the sampled documents with ``n_tokens`` and a zero-based ``epoch`` added.

    Each leaf fills its budget with full epochs of its documents, then covers the remainder with the
    shortest sufficient prefix of one more epoch, in a seeded order specific to that epoch.
    ``tokens`` defaults to the word count; documents with a zero or null count are never sampled.
    Null is a valid domain, language, source or id. Rows with the same id and text all count toward
    the budget and are sampled or skipped together. Existing ``n_tokens`` and ``epoch`` columns are
    replaced.
    """
    if tokens is None:
        tokens = regexp_count(text, lit(r"\S+"))
    annotated = docs.select(
        struct("*").alias("document"),
        array(*(col(level).cast("string") for level in config.levels)).alias("leaf"),
        xxhash64(doc_id, text).alias("identity"),
        tokens.cast("long").alias("tokens"),
    )
    token_counts = materialize(annotated.drop("document")).filter("tokens > 0")
    leaves = token_counts.groupBy("leaf").agg(
        F.sum("tokens").alias("supply"), count("*").alias("docs")
    )
    plan = materialize(
        _compute_epoch_cutoffs(
            token_counts,
            materialize(allocate_leaf_budgets(materialize(leaves), config)),
            config,
        )
    )

    in_partial_epoch = when(_sampling_key(config) <= col("cutoff"), 1).otherwise(0)
    num_epochs = (col("epochs") + in_partial_epoch).cast("int")
    epochs = when(
        (col("tokens") > 0) & (num_epochs > 0), sequence(lit(0), num_epochs - 1)
    )
    sampled = lookup_join(annotated, plan, ["leaf"]).withColumn(
        "epoch", explode(epochs)
    )
    doc_with_tokens = col("document").withField("n_tokens", col("tokens"))
    return sampled.select(
        doc_with_tokens.withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to each ``leaf`` path given its ``supply``, dropping excluded leaves.

    A node's budget is capped at its capacity, the most tokens its leaves can provide. A leaf's
    shortfall is therefore redistributed to its siblings first, and to an ancestor's siblings only
    once those are exhausted too.
    """
    depths = range(1, len(config.levels) + 1)
    is_included = all_of(config.weight(col("leaf"), depth) > 0 for depth in depths)
    total_budget = (
        F.sum("supply") * config.size if config.tokens is None else lit(config.tokens)
    )
    budgets = leaves.groupBy(F.slice("leaf", 1, 0).alias("parent")).agg(
        total_budget.alias("budget")
    )
    leaves = leaves.filter(is_included)
    for depth in depths:
        nodes = leaves.groupBy(F.slice("leaf", 1, depth).alias("node"))
        nodes = nodes.agg(
            (F.sum("supply") * config.max_epochs).alias("capacity")
        ).withColumns(
            {
                "parent": F.slice("node", 1, depth - 1),
                "weight": config.weight(col("node"), depth),
            }
        )
        budgets = _allocate_child_budgets(nodes.join(budgets, "parent")).toDF(
            "parent", "budget"
        )
    rounded_budgets = budgets.selectExpr(
        "parent AS leaf", "bigint(round(budget)) AS budget"
    )
    return leaves.join(rounded_budgets, "leaf")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split a parent's budget by water-filling: each child gets ``min(capacity, level * weight)``.

    Children saturate in order of capacity per weight. Each child gives a candidate level, assuming
    that all earlier children are saturated and the rest share the remaining budget. The level that
    uses up the budget is the maximum of these candidates.
    """
    ascending_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "node"
    )
    preceding_capacity = F.sum("capacity").over(ascending_window) - col("capacity")
    descending_window = Window.partitionBy("parent").orderBy(
        (col("capacity") / col("weight")).desc(), desc("node")
    )
    candidate_level = (col("budget") - preceding_capacity) / F.sum("weight").over(
        descending_window
    )
    level = F.max("guess").over(Window.partitionBy("parent"))
    allocation = least("capacity", level * col("weight"))
    return children.withColumn("guess", candidate_level).select("node", allocation)


def _sampling_key(config: MixtureConfig) -> Column:
    """Return a document's sort key for the partial epoch that follows its leaf's full ``epochs``."""
    return xxhash64(lit(config.seed), "epochs", "identity")


def _compute_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each ``leaf``, its full ``epochs``, and the sampling key that ends its partial epoch.

    Tokens are first summed into bins of sampling keys, and only the bin where the budget runs out
    is sorted. For a leaf with ``n`` documents, no task sees more than about ``sqrt(n)`` bins or keys.
    """
    plan = budgets.selectExpr(
        "leaf",
        "budget div supply AS epochs",
        "budget % supply AS remainder",
        "ceil(sqrt(docs)) AS bins",
    )
    sampling_key = _sampling_key(config)
    binned = lookup_join(
        token_counts, plan.filter("remainder > 0"), ["leaf"], "inner"
    ).withColumns(
        {
            "draw": sampling_key,
            "bin": floor((sampling_key / 2.0**64 + 0.5) * col("bins")),
        }
    )
    cutoff_bins = materialize(_find_cutoff_step(binned, "bin"))
    cutoff_bin_docs = lookup_join(
        binned.drop("remainder"), cutoff_bins, ["leaf", "bin"], "inner"
    )
    cutoffs = _find_cutoff_step(cutoff_bin_docs, "draw").selectExpr(
        "leaf", "draw AS cutoff"
    )
    return plan.join(cutoffs, "leaf", "left").select("leaf", "epochs", "cutoff")


def _find_cutoff_step(binned: DataFrame, step_col: str) -> DataFrame:
    """Return the ``step_col`` value that exhausts each leaf's remainder, and the amount left before it."""
    steps = binned.groupBy("leaf", step_col, "remainder").agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(step_col)
    ) - col("tokens")
    remaining = steps.withColumn("remainder", col("remainder") - preceding_tokens)
    return remaining.filter("remainder BETWEEN 1 AND tokens").drop("tokens")
