"""Buyer clusters refitted at each month end and tracked as named segments by membership overlap."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import count, permutations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    isnotnull,
    lag,
    try_divide,
    zeroifnull,
)

from tillhouse.functions.times import month_of
from tillhouse.ml.clustering import CLUSTERS
from tillhouse.ml.features import (
    BUYER_FEATURES,
    BUYER_Z_SCORE_COLUMNS,
    Scaler,
    features_from_totals,
)
from tillhouse.ml.geometry import as_points, nearest_centre
from tillhouse.ml.kmeans import Clusters, fit_groups
from tillhouse.operators.events import purchases
from tillhouse.operators.months import MonthEnds
from tillhouse.operators.spending import buyer_totals
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

# Minimum share of a segment's buyers that must move to or from another segment to link the two in the lineage.
NOTABLE_SHARE = 0.25

_REPORT_SCHEMA = (
    "month date, segment string, state string, buyers bigint, first_time_buyers bigint, "
    "mean_recency_days double, mean_purchases double, mean_spend double, retained_share double, drift double, "
    "went_to string, split boolean, came_from string, merged boolean"
)


def _features_by_month(events: DataFrame, calendar: MonthEnds) -> DataFrame:
    """Return each buyer's features at every month end (`step`) since their first purchase."""
    running_window = Window.partitionBy("user_id").orderBy("month")
    monthly_totals = buyer_totals(
        purchases(events), month_of("event_time").alias("month")
    )
    totals = monthly_totals.withColumns(
        {name: F.sum(name).over(running_window) for name in ("purchases", "spend")}
    )
    features = features_from_totals(
        calendar.carry_forward(totals, "user_id"), calendar.end(col("step"))
    )
    return features.select("step", "user_id", *BUYER_FEATURES)


def _standardize_by_month(features: DataFrame) -> tuple[DataFrame, dict[int, Scaler]]:
    """Add z-scores within each `step`, using a broadcast table with one row of statistics per month."""
    moments = features.groupBy("step").agg(*Scaler.moments(BUYER_FEATURES)).collect()
    monthly_stats = create_literal_df(
        features.sparkSession,
        moments,
        "step int, means array<double>, deviations array<double>",
    )
    z_scores = {
        z_col: zeroifnull(
            try_divide(col(name) - col("means")[axis], col("deviations")[axis])
        )
        for axis, (name, z_col) in enumerate(BUYER_FEATURES.items())
    }
    scalers = {
        step: Scaler(BUYER_FEATURES, np.array(means), np.array(stddevs))
        for step, means, stddevs in moments
    }
    return (
        features.join(broadcast(monthly_stats), "step").withColumns(z_scores),
        scalers,
    )


def _count_cluster_transitions(
    scaled: DataFrame, fits: dict[int, Clusters], num_months: int
) -> np.ndarray:
    """Return buyer counts indexed by month, previous month's cluster and current cluster."""
    rows = [(step, fit.centres.tolist()) for step, fit in fits.items()]
    monthly_centroids = create_literal_df(
        scaled.sparkSession, rows, "step int, centres array<array<double>>"
    )
    transition_counts = (
        scaled.join(broadcast(monthly_centroids), "step")
        .withColumn(
            "cluster",
            nearest_centre(
                BUYER_Z_SCORE_COLUMNS, [get("centres", k) for k in range(CLUSTERS)]
            ),
        )
        .withColumn(
            "before", lag("cluster").over(Window.partitionBy("user_id").orderBy("step"))
        )
        .where(isnotnull("before"))
        .groupBy("step", "before", "cluster")
        .count()
    )
    transitions = np.zeros((num_months, CLUSTERS, CLUSTERS), dtype=np.int64)
    for step, prev_cluster, cluster, num_buyers in transition_counts.collect():
        transitions[step, prev_cluster, cluster] = num_buyers
    return transitions


def match_clusters(overlap: np.ndarray) -> dict[int, int]:
    """Match clusters one-to-one to their predecessors, maximizing the number of buyers who keep their segment.

    A match is dropped if its overlap is empty or below `NOTABLE_SHARE` of the smaller cluster.
    """
    clusters = range(len(overlap))
    best_matching = max(
        permutations(clusters),
        key=lambda predecessors: overlap[predecessors, clusters].sum(),
    )
    return {
        cluster: prev_cluster
        for cluster, prev_cluster in enumerate(best_matching)
        if overlap[prev_cluster, cluster]
        >= max(
            1,
            NOTABLE_SHARE * min(overlap[prev_cluster].sum(), overlap[:, cluster].sum()),
        )
    }


def _notable_segments(counts: np.ndarray, names: Mapping[int, str]) -> list[str]:
    """Return the names of segments with at least `NOTABLE_SHARE` of the buyers in `counts`."""
    return sorted(
        name
        for cluster, name in names.items()
        if counts[cluster] >= max(1, NOTABLE_SHARE * counts.sum())
    )


def _build_report_row(
    heirs: Sequence[str] = (), sources: Sequence[str] = (), **fields
) -> dict:
    lineage = {
        "went_to": ", ".join(heirs) or None,
        "came_from": ", ".join(sources) or None,
    }
    return {**fields, **lineage, "split": len(heirs) > 1, "merged": len(sources) > 1}


def _generate_report_rows(
    calendar: MonthEnds,
    fits: dict[int, Clusters],
    scalers: dict[int, Scaler],
    transitions: np.ndarray,
) -> Iterator[dict]:
    new_names = (f"segment {number}" for number in count(1))
    prev_names, prev_means = {}, None
    for step, fit in sorted(fits.items()):
        month, overlap, means = (
            calendar.months[step],
            transitions[step],
            scalers[step].unscale(fit.means),
        )
        predecessors = match_clusters(overlap)
        clusters_by_spend = means[:, -1].argsort().tolist()
        names = {
            c: prev_names[predecessors[c]] if c in predecessors else next(new_names)
            for c in clusters_by_spend
        }

        for cluster, name in names.items():
            state_fields = {"state": "born"}
            if (prev_cluster := predecessors.get(cluster)) is not None:
                state_fields = {
                    "state": "continued",
                    "retained_share": overlap[prev_cluster, cluster]
                    / overlap[prev_cluster].sum(),
                    "drift": np.linalg.norm(
                        fit.means[cluster]
                        - scalers[step].scale(prev_means[prev_cluster])
                    ),
                    "heirs": _notable_segments(overlap[prev_cluster], names),
                }
            yield _build_report_row(
                month=month,
                segment=name,
                buyers=int(fit.sizes[cluster]),
                first_time_buyers=int(fit.sizes[cluster] - overlap[:, cluster].sum()),
                sources=_notable_segments(overlap[:, cluster], prev_names),
                **{
                    f"mean_{feature}": mean
                    for feature, mean in zip(BUYER_FEATURES, means[cluster])
                },
                **state_fields,
            )
        for prev_cluster in prev_names.keys() - predecessors.values():
            yield _build_report_row(
                _notable_segments(overlap[prev_cluster], names),
                month=month,
                segment=prev_names[prev_cluster],
                state="ended",
                buyers=0,
            )
        prev_names, prev_means = names, means


def track_clusters_monthly(events: DataFrame) -> DataFrame:
    """Return one row per month and segment, covering all users with a purchase by that month's end.

    Months are fitted independently but share passes over the data. A cluster matched to a segment from
    the previous month keeps its name and has `state` "continued". Unmatched clusters get a new name and
    are marked "born"; segments with no successor are marked "ended".

    `retained_share` is the fraction of last month's members still in the segment, and `drift` is how
    far its mean moved, in standard deviations. `went_to` lists the segments that received at least
    `NOTABLE_SHARE` of last month's members, and `came_from` those that supplied that share of this
    month's returning members. Multiple entries set `split` or `merged`, respectively.
    """
    calendar = MonthEnds.of(events)
    scaled, scalers = _standardize_by_month(
        materialize(_features_by_month(events, calendar))
    )
    num_months = len(calendar.months)
    group_fits = fit_groups(
        as_points(scaled, BUYER_Z_SCORE_COLUMNS, group="step"), num_months, [CLUSTERS]
    )
    fits = {step: fit for (step, _), fit in group_fits.items()}
    rows = _generate_report_rows(
        calendar, fits, scalers, _count_cluster_transitions(scaled, fits, num_months)
    )
    return create_literal_df(events.sparkSession, rows, _REPORT_SCHEMA)
