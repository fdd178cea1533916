"""Mix sources to target weights by allocating a token budget over a hierarchy of domain, language and source.

Each node splits its budget among its children by weight. A child with too few tokens is capped at its capacity,
and the excess is redistributed to its siblings; it moves to the parent's siblings only once all children are capped.
Each leaf then samples its documents in seeded order, epoch by epoch, until its quota is met.

The sampling plan reduces each leaf to a number of full epochs and one cutoff. The texts are therefore never sorted,
and are shuffled only if there are too many leaves for Spark to broadcast.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from streetgauge.llm.text import constant, extract_words
from streetgauge.operators.ordered import with_preceding_aggregate
from streetgauge.sources.scratch import Writer, scratch_tables, written

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a training mix.

    ``domains`` maps each source to its domain; unlisted sources belong to ``other``. ``weights`` maps, for each of
    the ``LEVELS``, a name to its weight relative to its siblings; unlisted and null names get
    ``default_weight``. The budget is ``tokens`` if set, otherwise ``share`` times the corpus token count. No
    document is used more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        values = [
            weight
            for level_weights in self.weights.values()
            for weight in level_weights.values()
        ]
        values += [
            self.default_weight,
            self.tokens or 0,
            self.share,
            self.max_epochs - 1,
        ]
        if not all(0 <= value < math.inf for value in values) or not set(
            self.weights
        ) <= set(LEVELS):
            raise ValueError(
                f"a recipe needs an epoch, and a budget and weights for {LEVELS} that are not negative"
            )


def build_training_mix(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per use of each sampled document, with its ``domain`` and zero-based ``epoch``.

    ``tokens`` is the document size and defaults to the word count. Documents are never split, so a leaf may exceed
    its quota by less than one document. The result depends on the ids and the seed, not on partitioning.

    A null language or source is treated as a regular node. Documents with no tokens, such as those with null text,
    are never sampled. Rows in a leaf with duplicate or null ids share a sampling key and are included or excluded
    together. All columns other than the two added pass through; empty input gives empty output.
    """
    tokens = size(extract_words(col("text"))) if tokens is None else tokens
    leaf = struct(
        _lookup_domain(config).alias("domain"),
        *(col(name).cast("string").alias(name) for name in LEVELS[1:]),
    )
    rows = docs.select(
        struct("*").alias("row"),
        "doc_id",
        leaf.alias("leaf"),
        tokens.cast("long").alias("size"),
    )
    with scratch_tables(docs.sparkSession) as write:
        sizes = write(rows.drop("row")).where("size > 0")
        leaf_totals = write(
            sizes.groupBy("leaf")
            .agg(F.sum("size").alias("tokens"))
            .select("leaf.*", "tokens")
        )
        plan = written(
            _compute_epoch_cutoffs(
                sizes, write(allocate_quotas(leaf_totals, config)), config.seed, write
            )
        )

    in_last_epoch = coalesce(_sampling_key(config.seed) <= col("cut"), lit(False))
    with_uses = rows.join(plan, "leaf").withColumn(
        "uses", col("epochs") + in_last_epoch.cast("int")
    )
    exploded = with_uses.where("uses > 0 AND size > 0").withColumn(
        "epoch", explode(expr("sequence(0, uses - 1)"))
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("domain", "epoch")
    ]
    return exploded.select(*input_cols, "leaf.domain", "epoch")


def allocate_quotas(leaf_totals: DataFrame, config: MixConfig) -> DataFrame:
    """Compute a token ``quota``, rounded down, for each row of ``leaf_totals`` (the ``LEVELS`` and ``tokens``).

    If the budget exceeds the corpus capacity, every leaf with a positive weight is allocated its full capacity.
    """
    has_weight = least(*(_lookup_weight(config, level) for level in LEVELS)) > 0
    leaves = leaf_totals.withColumn(
        "capacity", when(has_weight, col("tokens") * config.max_epochs).otherwise(0)
    )
    budget = (
        config.share * (leaf_totals.agg(F.sum("tokens")).first()[0] or 0)
        if config.tokens is None
        else config.tokens
    )

    def get_nodes(depth: int) -> DataFrame:
        nodes = (
            leaves.where("capacity > 0")
            .groupBy(*LEVELS[: depth + 1])
            .agg(F.sum("capacity").alias("capacity"))
        )
        paths = [
            array(*LEVELS[:depth]).alias("parent"),
            array(*LEVELS[: depth + 1]).alias("node"),
        ]
        return nodes.select(
            *paths, "capacity", _lookup_weight(config, LEVELS[depth]).alias("weight")
        )

    def get_budgets(filled: DataFrame) -> DataFrame:
        return filled.selectExpr(
            "node AS parent", "least(capacity, level * weight) AS budget"
        )

    root = _compute_water_fill_levels(
        get_nodes(0).withColumn("budget", lit(float(budget)))
    ).first()
    filled = get_nodes(0).withColumn("level", lit(root.level if root else 0.0))
    for depth in range(1, len(LEVELS)):
        filled = get_nodes(depth).join(
            _compute_water_fill_levels(
                get_nodes(depth).join(get_budgets(filled), "parent")
            ),
            "parent",
        )
    quota = floor(coalesce(F.round("budget", 6), lit(0))).alias("quota")
    return leaves.join(
        get_budgets(filled), array(*LEVELS) == col("parent"), "left"
    ).select(*LEVELS, "tokens", quota)


def _compute_water_fill_levels(children: DataFrame) -> DataFrame:
    """Compute the water-filling ``level`` (tokens per unit of weight) that exhausts each parent's ``budget``.

    Children saturate in order of their capacity-to-weight ratio. Children with equal ratios are pre-aggregated,
    so the window processes only distinct ratios, regardless of the number of sources.
    """
    steps = children.groupBy(
        "parent", "budget", (col("capacity") / col("weight")).alias("full_at")
    ).agg(F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight"))
    asc_window = (
        Window.partitionBy("parent")
        .orderBy("full_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = Window.partitionBy("parent").orderBy(desc("full_at"))
    steps = steps.withColumns(
        {
            "given": F.sum("capacity").over(asc_window),
            "open": F.sum("weight").over(desc_window),
        }
    )
    level = F.max((col("budget") - coalesce("given", lit(0))) / col("open")).alias(
        "level"
    )
    return steps.groupBy("parent").agg(level)


def _compute_epoch_cutoffs(
    sizes: DataFrame, quotas: DataFrame, seed: int, write: Writer
) -> DataFrame:
    """Compute each leaf's number of full ``epochs`` and its ``cut``, the largest sampling key in the partial epoch."""
    leaves = quotas.select(
        struct(*LEVELS).alias("leaf"),
        expr("int(quota div tokens) AS epochs"),
        expr("quota % tokens AS rest"),
    )
    keyed = sizes.join(leaves.where("rest > 0"), "leaf").select(
        "leaf", "size", "rest", _sampling_key(seed).alias("draw")
    )
    cumulative = with_preceding_aggregate(
        write(keyed), ["leaf"], ["draw"], "before", F.sum, col("size")
    )
    cutoffs = (
        cumulative.where("coalesce(before, 0) < rest")
        .groupBy("leaf")
        .agg(F.max("draw").alias("cut"))
    )
    return leaves.join(cutoffs, "leaf", "left").select("leaf", "epochs", "cut")


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within a leaf's last epoch."""
    return xxhash64(lit(seed), "epochs", "doc_id")


def _lookup_domain(config: MixConfig) -> Column:
    domain_map = constant(dict(config.domains), "map<string, string>")
    return coalesce(domain_map[col("source").cast("string")], lit("other"))


def _lookup_weight(config: MixConfig, level: str) -> Column:
    weight_map = constant(dict(config.weights.get(level, {})), "map<string, double>")
    return coalesce(weight_map[col(level)], lit(float(config.default_weight)))
