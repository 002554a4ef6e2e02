"""Mix data sources according to a curriculum whose weights change during training.

A source's schedule gives its weight at evenly spaced times from 0 to 1, linearly interpolated.
The integral of the schedule sets the source's target, and the running integral is its cumulative
demand for words. A source's documents follow a deterministic pseudo-random order, repeated for
each allowed epoch, and each is positioned at the time when the demand reaches its midpoint.
Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    greatest,
    isnan,
    least,
    lit,
    raise_error,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from roadtide.llm.frames import nest_columns, unnest_columns
from roadtide.llm.texts import WORD_PATTERN
from roadtide.runtime import broadcast_if_small, materialize, parallelism, release


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return `source, schedule`, assigned round-robin to sources in code point order, null last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    choices = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("schedule", choices[source_idx % len(schedules)])
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target`, `taken` and `positions` to rows of `doc_id, source, size`.

    `budget` times the total size is allocated to sources in proportion to their schedule
    integrals. Each target is capped at `max_repeats` times its source's size, and the excess is
    redistributed by weight. `positions` holds one time from 0 to 1 for each occurrence of the
    document, and `taken` is its size times the number of occurrences. Documents are never split,
    so a source misses its target by at most half a document. The plan is independent of the input
    partitioning.

    Null is treated as a separate source. A source without a schedule of at least two weights gets
    target 0; one with several schedules uses the greatest. Rows with a null or zero size are never
    sampled. Duplicate rows and rows with a null id are treated like any other.

    A large source is never shuffled to a single partition: its rows are bucketed by hash, and
    windows that span buckets run only over per-bucket and per-source totals.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "the budget cannot be negative, and max_repeats must be at least 1"
        )
    bucket_bits = max(10, (4 * parallelism(docs.sparkSession)).bit_length())
    sort_hash = xxhash64(lit(seed), "doc_id", "size")
    rows = nest_columns(
        docs,
        source=_null_safe_source_key(),
        size=greatest(col("size").cast("long"), lit(0)),
        ticket=sort_hash,
        stretch=shiftright(sort_hash, 64 - bucket_bits),
    )
    bucket_totals = materialize(
        rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    )
    offset = F.sum("words").over(Window.partitionBy("source").orderBy("stretch")) - col(
        "words"
    )
    bucket_offsets = materialize(
        bucket_totals.select("source", "stretch", offset.alias("earlier"))
    )
    source_sizes = bucket_totals.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    weighted_sources = source_sizes.join(
        _integrate_schedules(schedules), "source", "left"
    )
    sources = materialize(_with_targets(weighted_sources, budget, max_repeats))
    release(bucket_totals)

    bucket_window = Window.partitionBy("source", "stretch").orderBy("ticket", "size")
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.withColumn("middle", running_size - col("size") / 2)
    rows = rows.join(broadcast_if_small(bucket_offsets), ["source", "stretch"]).join(
        broadcast_if_small(sources), "source"
    )
    midpoints = transform(
        sequence(lit(0), lit(max_repeats - 1)),
        lambda epoch: epoch * col("source_size") + col("earlier") + col("middle"),
    )
    selected = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    positions = transform(
        selected, lambda midpoint: _time_at_demand_fraction(midpoint / col("target"))
    )
    rows = rows.withColumn("positions", positions)
    rows = rows.withColumn("taken", col("size") * size("positions"))
    return unnest_columns(rows, "source_size", "target", "taken", "positions")


def training_order(plan: DataFrame) -> DataFrame:
    """Return one row per document occurrence, range-partitioned and sorted by `position`."""
    occurrences = plan.withColumn("position", explode("positions")).drop("positions")
    return occurrences.orderBy("position", "doc_id")


def _null_safe_source_key() -> Column:
    """Encode `source` as a non-null join key, so that equi-joins keep the null source."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add `demand`, the cumulative integral at each schedule point, and its total, `weight`."""
    schedule = col("schedule")
    deduplicated = schedules.groupBy(_null_safe_source_key().alias("source")).agg(
        F.max(schedule.cast("array<double>")).alias("schedule")
    )
    num_steps = size(schedule) - 1

    def add_trapezoid(acc: Column, step: Column) -> Column:
        area = (schedule[step - 1] + schedule[step]) / 2 / num_steps
        return array_append(acc, acc[step - 1] + area)

    demand = aggregate(sequence(lit(1), num_steps), array(lit(0.0)), add_trapezoid)
    is_invalid = exists(
        schedule, lambda weight: weight.isNull() | (weight < 0) | isnan(weight)
    )
    validation_error = raise_error(
        "the weights of a schedule must be numbers of 0 or more"
    )
    integrated = deduplicated.filter(num_steps > 0).withColumn(
        "demand", when(is_invalid, validation_error).otherwise(demand)
    )
    return integrated.withColumn("weight", element_at("demand", -1))


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps (water-filling).

    Sources are ordered by when they reach their caps. Each gives a candidate level (`offer`): the
    words per unit weight if all earlier sources were capped. The highest one exhausts the budget.
    """
    weight = coalesce("weight", lit(0.0))
    cap = when(weight > 0, max_repeats * col("source_size")).otherwise(0)
    sort_keys = try_divide(cap, weight), col("source")
    # Spark recomputes an unbounded-following sum for every row, so use a reversed running sum.
    asc_window = Window.orderBy(*sort_keys)
    desc_window = Window.orderBy(*(key.desc() for key in sort_keys))
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    word_budget = budget * F.sum("source_size").over(asc_window.rowsBetween(start, end))
    preceding_caps = F.sum(cap).over(asc_window.rowsBetween(start, 0)) - cap
    candidate_level = try_divide(
        word_budget - preceding_caps,
        F.sum(weight).over(desc_window.rowsBetween(start, 0)),
    )
    level = coalesce(F.max("offer").over(asc_window.rowsBetween(start, end)), lit(0.0))
    with_levels = sources.withColumn("offer", candidate_level)
    return with_levels.withColumn("target", least(cap, level * weight)).drop("offer")


def _time_at_demand_fraction(fraction: Column) -> Column:
    """Return the time when a source's cumulative demand reaches `fraction` (> 0) of its total."""
    schedule = col("schedule")
    demand = col("demand")
    num_steps = size(schedule) - 1
    target_demand = fraction * col("weight")
    step = size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1
    residual = (target_demand - demand[step]) * num_steps
    start = schedule[step]
    slope = schedule[step + 1] - schedule[step]
    # Solve start * x + slope * x^2 / 2 = residual, in a form that is also valid for zero slope.
    offset = (
        2
        * residual
        / (start + sqrt(greatest(start * start + 2 * slope * residual, lit(0.0))))
    )
    return (step + offset) / num_steps
