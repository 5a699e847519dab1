"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is met in two steps. First, all its documents are replicated as many whole times as fit. The
remaining word count is then filled by sampling without replacement: each document gets an inclusion probability
proportional to its priority and is ranked by the odds of a random draw divided by the odds of that probability, and
the lowest ranks are selected. Unlike independent sampling, this comes within half a document of every target.

Sources are never collected to the driver, and all are ranked in a single sort partitioned evenly across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import (
    ROW_STRUCT_COLUMN,
    compute_text_metrics,
    pack_input_columns,
    uniform,
    unpack_input_columns,
    text_or_empty,
)
from blotter.llm.storage import materialize_as_parquet
from blotter.llm.words import Texts
from blotter.operators.ordered import OrderedGroups, with_row_index
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint, store

PLAN_COLUMNS = ("size", "source_size", "target", "taken", "copies", "inclusion")

WeightsFn = Callable[[DataFrame], DataFrame]


def cyclic_weights(*weights: float) -> WeightsFn:
    """Return a function that assigns ``weights`` round-robin to sources, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_row_index(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "position",
        )
        weight = F.get(
            F.lit([float(value) for value in weights]), F.col("position") % len(weights)
        )
        return indexed.withColumn("weight", weight).drop("unnamed", "position")

    return assign_weights


def weights_by_source(weights: dict[str, float], default: float = 0.0) -> WeightsFn:
    """Return a function that looks up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))
    )


def word_count() -> Column:
    """Count the words in the ``text`` column, splitting on ASCII whitespace. Null text counts as 0."""
    return compute_text_metrics(
        lambda texts: {"words": Texts.of(texts).words().counts},
        "words bigint",
        text_or_empty(),
    ).words


def build_mix_plan(
    docs: DataFrame,
    weights_fn: WeightsFn,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row (``doc_id``, ``source``) with its number of ``copies`` in the mix and the other `PLAN_COLUMNS`.

    ``budget`` times the corpus size is allocated to the sources by weight. Each ``target`` is capped at ``max_copies``
    times ``source_size``, and the excess is redistributed to the other sources. ``size`` defaults to `word_count`, and
    ``taken`` is copies times size. ``inclusion`` is the probability of sampling one extra copy. It scales with
    ``priority``, a positive number that by default grows logarithmically with size to down-weight short fragments.

    Null is treated as its own source. Rows with zero or null size get no copies, and a null priority is the lowest.
    Duplicate rows count as separate documents and may differ by one copy. The same rows and seed give the same mix.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    input_priority = F.lit(priority).cast("double")
    rows = pack_input_columns(
        docs,
        key=F.struct("source"),
        doc_id=F.col("doc_id"),
        size=size,
        priority=input_priority,
    )
    effective_priority = (
        F.floor(F.log2(F.col("size") + 1))
        if priority is None
        else F.nanvl("priority", F.lit(0))
    )
    rows = rows.withColumns(
        {
            "priority": F.greatest(effective_priority, F.lit(1e-9)),
            "number": F.monotonically_increasing_id(),
        }
    )
    rows = materialize_as_parquet(
        rows.withColumn("draw", uniform(F.lit(seed), "doc_id", "key", "size")), "mix"
    )
    non_empty_rows = rows.drop(ROW_STRUCT_COLUMN).filter("size > 0")

    sources = _compute_source_targets(rows, weights_fn, budget, max_copies)
    priority_groups = non_empty_rows.groupBy("key", "priority").agg(
        F.sum("size").alias("capacity")
    )
    priority_groups = lookup_join(
        priority_groups.withColumn("weight", F.expr("priority * capacity")),
        sources,
        ["key"],
    )
    levels = _solve_water_filling(
        priority_groups, ["key"], F.col("remainder"), F.col("source_size")
    )
    source_offsets = OrderedGroups.of(sources, [], ["key"]).with_sum_before(
        "start", F.col("source_size")
    )
    sources = store(lookup_join(source_offsets.frame, levels, ["key"], "left"))

    # The sample cutoff is the last document whose midpoint falls within the remaining word count.
    ranked = _with_ranks(lookup_join(non_empty_rows, sources, ["key"])).select(
        "key", "rank", "size", "start", "remainder"
    )
    doc_offsets = OrderedGroups.of(ranked, [], ["key", "rank"]).with_sum_before(
        "before", F.col("size")
    )
    sampled = doc_offsets.frame.filter("before - start + size / 2 <= remainder")
    cutoffs = sampled.groupBy("key").agg(F.max("rank").alias("cut"))

    with_cutoffs = lookup_join(
        _with_ranks(lookup_join(rows, sources, ["key"])), cutoffs, ["key"], "left"
    )
    copies = F.expr("if(size > 0, whole_copies + if(rank <= cut, 1, 0), 0)").cast("int")
    return unpack_input_columns(
        with_cutoffs.withColumns({"copies": copies, "taken": copies * F.col("size")}),
        *PLAN_COLUMNS,
    )


def mix_sources(
    docs: DataFrame,
    weights_fn: WeightsFn,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, with each row replicated unmodified as many times as `build_mix_plan` specifies."""
    required_columns = {name: F.col(name) for name in ("doc_id", "source")}
    plan = build_mix_plan(
        pack_input_columns(docs, **required_columns, words=word_count()),
        weights_fn,
        budget,
        max_copies,
        F.col("words"),
        seed=seed,
    )
    return unpack_input_columns(
        plan.select(ROW_STRUCT_COLUMN, F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _compute_source_targets(
    rows: DataFrame, weights_fn: WeightsFn, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, ``whole_copies`` per document, and ``remainder`` in words."""
    source_sizes = (
        rows.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("key.source"))
    )
    capacity = F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(
        0
    )
    weighted = weights_fn(checkpoint(source_sizes)).withColumn("capacity", capacity)
    sources = store(weighted, corpus=F.sum("source_size"), capacity=F.sum("capacity"))
    target_total = F.lit(budget * (sources.totals["corpus"] or 0))
    total_capacity = F.lit(sources.totals["capacity"] or 0)
    level = (
        _solve_water_filling(
            sources.frame.filter("capacity > 0"), [], target_total, total_capacity
        )
        .first()
        .level
        or 0.0
    )

    targets = sources.frame.withColumn(
        "target", F.least(F.greatest("weight", F.lit(0)) * level, "capacity")
    )
    targets = targets.withColumn(
        "whole_copies", F.expr("floor(target / greatest(source_size, 1))")
    )
    columns = (
        "key",
        "source_size",
        "target",
        "whole_copies",
        "target - whole_copies * source_size AS remainder",
    )
    return checkpoint(targets.selectExpr(*columns))


def _solve_water_filling(
    items: DataFrame, keys: Sequence[str], target_total: Column, total_capacity: Column
) -> DataFrame:
    """Find the ``level`` at which ``least(level * weight, capacity)`` sums to ``target_total``, or all items saturate.

    With items sorted by weight / capacity, each position gives a candidate level by assuming that later items are
    saturated and the others share the remainder. Every incorrect candidate is too low, so the maximum is the solution.
    """
    with_ratios = items.withColumns(
        {"fills": F.expr("weight / capacity"), "item": F.monotonically_increasing_id()}
    )
    prefix_sums = OrderedGroups.of(with_ratios, keys, ["fills", "item"])
    for name in ("weight", "capacity"):
        prefix_sums = prefix_sums.with_sum_before(f"{name}_before", F.col(name))
    saturated_capacity = total_capacity - F.col("capacity_before") - F.col("capacity")
    candidate_level = (target_total - saturated_capacity) / (
        F.col("weight_before") + F.col("weight")
    )
    return prefix_sums.frame.groupBy(*keys).agg(F.max(candidate_level).alias("level"))


def _with_ranks(rows: DataFrame) -> DataFrame:
    """Add ``inclusion`` and the Pareto ``rank``. Probability 1 ranks first; row number breaks ties among duplicates."""
    inclusion = F.when(
        F.col("size") > 0, F.least(F.col("level") * F.col("priority"), F.lit(1.0))
    ).otherwise(0.0)
    odds_ratio = F.try_divide(
        F.col("draw") * (1 - inclusion), (1 - F.col("draw")) * inclusion
    )
    return rows.withColumns(
        {
            "inclusion": inclusion,
            "rank": F.struct(odds_ratio.alias("ratio"), "draw", "number"),
        }
    )
