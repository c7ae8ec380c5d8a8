"""K-means that updates multiple runs in each pass over the data.

Model selection needs ten initializations for each of up to ten values of k. MLlib would fit these
sequentially, taking thousands of passes in total, and does not accept initial centres. Here each task
assigns its points for all runs at once and emits only per-cluster partial sums, which Spark aggregates.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct

from tillhouse.ml.geometry import as_points, squared_distance_matrix
from tillhouse.ml.seeding import grids

SEED = 42
NUM_STARTS = 10

_MAX_ITERATIONS = 1000
# A run has converged when updating its centres to the cluster means would reduce its cost by less than this fraction.
_TOLERANCE = 1e-4
# Squared distance below which two standardized points are considered equal.
_SQUARED_DISTANCE_EPSILON = 1e-24

# Identifies a model to fit: (group, k).
FitKey = tuple[int, int]


@dataclass(frozen=True)
class Clusters:
    """The result of assigning every point to its nearest centre.

    `centres`, `sizes`, `means` and `costs` (sums of squared distances to the centre) have one entry per
    cluster. `farthest` is the point farthest from its centre, or None if every point coincides with its centre.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray
    farthest: np.ndarray | None

    @classmethod
    def from_sums(cls, centres: np.ndarray, rows: Sequence[Row]) -> "Clusters":
        sizes, costs, offsets = (
            np.array([row[name] for row in rows]) for name in ("size", "cost", "offset")
        )
        means = centres + offsets / np.where(sizes > 0, sizes, 1)[:, None]
        return cls(
            centres,
            sizes,
            means,
            costs,
            (
                np.array(rows[0].farthest)
                if rows[0].reach > _SQUARED_DISTANCE_EPSILON
                else None
            ),
        )

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @property
    def scatter(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its mean."""
        return np.maximum(
            self.costs - self.sizes * ((self.means - self.centres) ** 2).sum(axis=1), 0
        )


def _compute_partial_sums(
    points: DataFrame, runs: Sequence[tuple[int, np.ndarray]]
) -> DataFrame:
    """Sum weight, cost and offset from the centre per partition, run and cluster; track each run's farthest point."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(centres), 2 + centres.shape[1])) for _, centres in runs]
        farthest_by_run = [(0.0, centres[0].tolist()) for _, centres in runs]
        for batch in batches:
            matrix = np.column_stack([column.to_numpy() for column in batch.columns])
            by_group = {
                group: np.asfortranarray(matrix[matrix[:, 0] == group])
                for group in np.unique(matrix[:, 0])
            }
            for run, (group, centres) in enumerate(runs):
                if group not in by_group:
                    continue
                weights = by_group[group][:, 1]
                x = by_group[group][:, 2:]
                distances = squared_distance_matrix(x, centres)
                labels = distances.argmin(axis=0)
                min_distances = distances.min(axis=0)
                for column, values in enumerate(
                    [1, min_distances, *(x - centres[labels]).T]
                ):
                    sums[run][:, column] += np.bincount(
                        labels, weights * values, len(centres)
                    )
                farthest_by_run[run] = max(
                    farthest_by_run[run],
                    (min_distances.max(), x[min_distances.argmax()].tolist()),
                )
        rows = [
            dict(
                run=run,
                cluster=cluster,
                size=size,
                cost=cost,
                offset=offset,
                reach=max_distance,
                farthest=farthest,
            )
            for run, (max_distance, farthest) in enumerate(farthest_by_run)
            for cluster, (size, cost, *offset) in enumerate(sums[run].tolist())
        ]
        yield pa.RecordBatch.from_pylist(rows)

    sums_schema = (
        "run long, cluster long, size double, cost double, offset array<double>"
    )
    return points.mapInArrow(
        aggregate_partition, f"{sums_schema}, reach double, farthest array<double>"
    )


def assign_points(
    points: DataFrame, runs: Sequence[tuple[int, np.ndarray]]
) -> list[Clusters]:
    """Perform the assignment step for every (group, centres) run in a single pass over the `as_points` output."""
    offset = array(
        *(F.sum(col("offset")[dim]) for dim in range(len(points.columns) - 2))
    )
    totals = (
        _compute_partial_sums(points, runs)
        .groupBy("run", "cluster")
        .agg(
            F.sum("size").alias("size"),
            F.sum("cost").alias("cost"),
            offset.alias("offset"),
            F.max(struct("reach", "farthest")).alias("peak"),
        )
        .select("run", "cluster", "size", "cost", "offset", "peak.*")
    )
    by_run = groupby(sorted(totals.collect()), key=lambda row: row.run)
    return [Clusters.from_sums(runs[run][1], list(rows)) for run, rows in by_run]


def _update_centres(result: Clusters, k: int) -> np.ndarray | None:
    """Return the centres for the next iteration, or None if the run has converged.

    A run with fewer than k non-empty clusters first gets a new centre at its farthest point. The other
    centres are unchanged in that iteration, so they keep their members and cluster ids.
    """
    non_empty = result.sizes > 0
    if non_empty.sum() < k and result.farthest is not None:
        new_idx = len(non_empty) if non_empty.all() else non_empty.argmin()
        return np.vstack(
            [result.centres[:new_idx], result.farthest, result.centres[new_idx + 1 :]]
        )
    cost_reduction = result.cost - result.scatter.sum()
    return (
        None
        if non_empty.all()
        and cost_reduction <= _TOLERANCE * result.cost + _SQUARED_DISTANCE_EPSILON
        else result.means[non_empty]
    )


def run_lloyd(
    points: DataFrame,
    initial_centres: Mapping[FitKey, Sequence[np.ndarray]],
    max_passes: int = _MAX_ITERATIONS,
) -> dict[FitKey, Clusters]:
    """Run Lloyd's algorithm from each initialization and return the lowest-cost result per (group, k).

    Every run iterates to convergence; raises `RuntimeError` if any needs more than `max_passes`. Fewer
    than k clusters are returned only if there are fewer than k distinct points.
    """
    active_runs = [
        (fit_key, centres)
        for fit_key, candidates in initial_centres.items()
        for centres in candidates
    ]
    best_results, num_passes = {}, 0
    while active_runs:
        if num_passes == max_passes:
            raise RuntimeError(
                f"{len(active_runs)} k-means runs have not converged after {num_passes} passes"
            )
        fit_keys = [fit_key for fit_key, _ in active_runs]
        results = assign_points(
            points, [(group, centres) for (group, _), centres in active_runs]
        )
        active_runs, num_passes = [], num_passes + 1
        for fit_key, result in zip(fit_keys, results):
            centres = _update_centres(result, k=fit_key[1])
            if centres is not None:
                active_runs.append((fit_key, centres))
            elif (
                fit_key not in best_results or result.cost < best_results[fit_key].cost
            ):
                best_results[fit_key] = result
    return best_results


def fit_groups(
    points: DataFrame,
    num_groups: int,
    k_values: Iterable[int],
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
) -> dict[FitKey, Clusters]:
    """Return the best of `num_starts` runs for each k and each of up to `num_groups` groups from `as_points`."""
    group_grids = grids(points, num_groups).items()
    return run_lloyd(
        points,
        {
            (group, k): grid.starts(k, num_starts, seed)
            for k in k_values
            for group, grid in group_grids
        },
    )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int],
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
    weight: str | None = None,
) -> dict[int, Clusters]:
    """Fit k-means on standardized features and return the best of `num_starts` runs for each k.

    Returns an empty dict if `df` is empty.
    """
    models = fit_groups(as_points(df, features, weight), 1, k_values, num_starts, seed)
    return {k: models[group, k] for group, k in sorted(models)}
