"""Quality filtering with a cascade of rules that short-circuits at the first rule to reject a text.

Ordering the rules by rejection rate per unit of cost minimizes the total cost of the cascade
(Hellerstein and Stonebraker, "Predicate Migration", 1993). The order never affects which texts are kept.
"""

import time
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import sample, text_or_empty
from tillhouse.llm.quality_rules import (
    METRIC_COLUMNS,
    RULES,
    Rule,
    fails_base_check,
    measure,
)
from tillhouse.llm.tasks import (
    Batches,
    iter_batch_slices,
    map_batches,
    repartition_if_small,
    apply_text_udf,
)

_VERDICT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in METRIC_COLUMNS),
        "base_failed boolean, kept boolean, rejected_by string",
    ]
)


class RuleProfile(NamedTuple):
    """A rule's CPU seconds per text, and the fraction of texts it rejects when run on its own."""

    rule: Rule
    cost: float
    selectivity: float


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 4000
) -> list[RuleProfile]:
    """Profile each rule on a sample of the documents, and sort by descending rejection rate per unit of cost.

    Only texts that pass the base check are used, since no others reach a rule. Rules that reject nothing
    come last, cheapest first. If no sampled text passes the base check, the input order is preserved.
    """

    def profile_batches(batches: Batches) -> Batches:
        for batch in iter_batch_slices(batches):
            metrics = measure(batch["text"])
            metrics = metrics.filter(~fails_base_check(metrics))
            for index, rule in enumerate(rules if len(metrics) else ()):
                start = time.process_time()
                num_rejected = int(rule.rejects(metrics).sum())
                stats = dict(
                    rule=index,
                    texts=len(metrics),
                    rejected=num_rejected,
                    seconds=time.process_time() - start,
                )
                yield pa.RecordBatch.from_pylist([stats])

    texts = sample(docs.select("doc_id", "text"), sample_size).select(
        text_or_empty().alias("text")
    )
    results = map_batches(
        texts, profile_batches, "rule long, texts long, rejected long, seconds double"
    ).groupBy("rule")
    means = results.agg(
        F.sum("seconds") / F.sum("texts"), F.sum("rejected") / F.sum("texts")
    )
    stats_by_rule = {
        index: (cost, selectivity) for index, cost, selectivity in means.collect()
    }
    profiles = [
        RuleProfile(rule, *stats_by_rule.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.selectivity / max(profile.cost, 1e-12),
            profile.cost,
        ),
    )


def run_cascade(texts: pa.Array, rules: Sequence[Rule]) -> pa.StructArray:
    """Apply the base check and then `rules` in order, returning each text's metrics and filter result."""
    metrics = measure(texts)
    base_failed = fails_base_check(metrics)
    rejected_by = np.where(base_failed, "base", None)
    remaining = np.flatnonzero(~base_failed)
    for rule in rules:
        if not len(remaining):
            break
        is_rejected = rule.rejects(metrics.take(remaining))
        rejected_by[remaining[is_rejected]] = rule.name
        remaining = remaining[~is_rejected]
    reasons = pa.array(rejected_by, pa.string())
    columns = [
        *(metrics[name] for name in METRIC_COLUMNS),
        pa.array(base_failed),
        reasons.is_null(),
        reasons,
    ]
    return pa.StructArray.from_arrays(
        columns, [*METRIC_COLUMNS, "base_failed", "kept", "rejected_by"]
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 4000
) -> DataFrame:
    """Return each row's `doc_id`, the `METRIC_COLUMNS` of its full text, `base_failed`, `kept` and `rejected_by`.

    `rejected_by` is "base" or the name of the first failing rule. If a text fails several rules, the value
    depends on the profiled order and may vary between runs; all other columns are deterministic. Rows are
    evaluated independently, so null and duplicate ids are preserved. Null and empty texts have no words
    and fail the base check. Other columns are ignored, and empty input gives empty output.
    """
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, sample_size)
    ]
    verdict = apply_text_udf(
        docs.sparkSession,
        lambda texts: run_cascade(texts, ordered_rules),
        _VERDICT_SCHEMA,
    )
    evaluated = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", verdict.alias("verdict")
    )
    return evaluated.select("doc_id", "verdict.*")
