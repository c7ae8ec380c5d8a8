"""Mix data sources according to target weights that change over the course of training.

A source's schedule is a piecewise linear function, given as weights at evenly spaced knots from the start
of training (0) to the end (1). Its integral determines how many words the source contributes, and its shape
determines when. A document is scheduled where the source's cumulative demand reaches the document's midpoint.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    concat,
    element_at,
    explode,
    floor,
    forall,
    greatest,
    isnull,
    least,
    lit,
    raise_error,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tillhouse.llm.corpus import deduplicate_by_id, hash_to_uniform
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.words import Words
from tillhouse.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    lookup_join,
    get_shuffle_partitions,
)
from tillhouse.operators.running import running_total, with_position
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. `documents` has one row per document, with the training `positions` in [0, 1] of its copies.

    The other columns are `doc_id`, `size` in words, the source's `source_size` and `target`, and `taken`,
    the number of words sampled, which is always a multiple of `size`.
    """

    documents: DataFrame

    def in_training_order(self, docs: DataFrame) -> DataFrame:
        """Return one row of `docs` per sampled copy, globally sorted by position and then by id."""
        samples = self.documents.select(
            "doc_id", explode("positions").alias("position")
        )
        unique_docs = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
        return (
            unique_docs.join(broadcast_if_small(samples), "doc_id")
            .orderBy("position", "doc_id")
            .select("row.*")
        )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    choices = lit([[float(weight) for weight in schedule] for schedule in schedules])
    ranked = with_position(materialize(sources), ["unnamed", "source"])
    return ranked.select(
        "source",
        choices[(col("position") % len(schedules)).cast("int")].alias("schedule"),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add `demand`, the cumulative integral at each knot (with unit-width segments), and the mean `weight`."""
    weights = col("schedule").cast("array<double>")
    is_valid = (size(weights) > 0) & forall(
        weights, lambda weight: weight.between(0, 1e100)
    )
    knots = when(
        is_valid, when(size(weights) == 1, concat(weights, weights)).otherwise(weights)
    )
    knots = knots.otherwise(
        raise_error("a schedule needs at least one weight, and none that is negative")
    )
    schedule = col("schedule")
    num_segments = size("schedule") - 1

    def accumulate_area(areas: Column, index: Column) -> Column:
        return array_append(
            areas, areas[index - 1] + (schedule[index - 1] + schedule[index]) / 2
        )

    demand = aggregate(
        sequence(lit(1), num_segments),
        lit([0.0]).cast("array<double>"),
        accumulate_area,
    )
    integrated = schedules.select("source", knots.alias("schedule")).withColumn(
        "demand", demand
    )
    return integrated.withColumn("weight", element_at("demand", -1) / num_segments)


def _allocate_word_targets(
    sources: DataFrame, ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its limit."""
    limit = max_epochs * col("source_size")
    weight = col("weight")
    budget = ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight > limit
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, limit)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(words_per_weight * weight, limit))
        words_per_weight = next_words_per_weight


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the training position at which a source reaches `fraction` of its total demand.

    The position is the root of a quadratic within one segment of the schedule.
    """
    schedule = col("schedule")
    demand = col("demand")
    area = fraction * element_at(demand, -1)
    segment = size(F.filter(demand, lambda cumulative: cumulative < area)) - 1
    height = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    remainder = area - demand[segment]
    segment_offset = (
        2
        * remainder
        / (height + sqrt(greatest(height * height + 2 * slope * remainder, lit(0))))
    )
    return (segment + least(segment_offset, lit(1))) / (size(schedule) - 1)


def plan_mixture(
    docs: DataFrame,
    schedules: DataFrame,
    ratio: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `ratio` times the word count of `docs`, sampling each document at most `max_epochs` times.

    `schedules` has one row per `source` with its `schedule`; sources without one are excluded. Each
    source is sampled in a deterministic order that depends only on `seed` and the document ids, and
    sampling stops within half a document of its target. Offsets use a two-level running total, so no
    single task has to process an entire source.

    A null source is treated as its own source. Null and empty texts have size 0 and are never sampled.
    Ids are handled by `corpus.deduplicate_by_id`, other columns are ignored, and empty input gives empty output.
    """
    word_count = apply_text_udf(
        docs.sparkSession, lambda texts: pa.array(Words.of(texts).counts), "long"
    )
    sizes = materialize(
        deduplicate_by_id(docs).select("doc_id", "source", word_count.alias("size"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_null_safe(
        sources, _integrate_schedules(schedules), ["source"], "left"
    ).fillna(0.0, "weight")
    sources = _allocate_word_targets(materialize(sources), ratio, max_epochs)

    sort_key = hash_to_uniform("doc_id", lit(seed))
    shuffled = sizes.withColumn("turn", struct(sort_key, "doc_id"))
    offsets = running_total(
        shuffled,
        ["source"],
        "turn",
        floor(sort_key * 8 * get_shuffle_partitions(docs)),
        "size",
    )

    def get_midpoint(epoch: Column) -> Column:
        return epoch * col("source_size") + col("before") + col("size") / 2

    midpoints = transform(lit(list(range(max_epochs))), get_midpoint)
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint <= col("target"))
    )
    positions = transform(
        sampled_midpoints,
        lambda midpoint: _invert_cumulative_demand(midpoint / col("target")),
    )
    scheduled = lookup_join(
        offsets, sources, ["source"], "inner", skew_like=sizes
    ).withColumn("positions", positions)
    sampled_words = (size("positions") * col("size")).alias("taken")
    return Mixture(
        materialize(
            scheduled.select(
                "doc_id", "size", "source_size", "target", sampled_words, "positions"
            )
        )
    )
