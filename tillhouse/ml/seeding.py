"""K-means centroid initialization on a bounded-size grid that summarizes all points."""

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, col, rint

from tillhouse.ml.geometry import squared_distance_matrix

_MAX_CELLS = 4096
_MAX_POLISH_STEPS = 100


@dataclass(frozen=True)
class Grid:
    """The non-empty cells of one group, with the mean and total weight of the points in each."""

    means: np.ndarray
    weights: np.ndarray

    def starts(self, k: int, n_init: int, seed: int) -> list[np.ndarray]:
        """Return the distinct centroid sets from `n_init` runs. Each has fewer than k if the grid has fewer cells."""
        rng = np.random.default_rng(seed)
        centroid_sets = (self._polish(self._spread_out(k, rng)) for _ in range(n_init))
        return list(
            {centroids.tobytes(): centroids for centroids in centroid_sets}.values()
        )

    def _spread_out(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
        centroids = rng.choice(self.means, 1, p=self.weights / self.weights.sum())
        min_sq_dists = squared_distance_matrix(self.means, centroids)[0]
        while len(centroids) < k and min_sq_dists.any():
            candidates = rng.choice(
                self.means,
                2 + int(log(k)),
                p=self.weights * min_sq_dists / (self.weights @ min_sq_dists),
            )
            candidate_sq_dists = np.minimum(
                squared_distance_matrix(self.means, candidates), min_sq_dists
            )
            best_index = (candidate_sq_dists @ self.weights).argmin()
            centroids = np.vstack([centroids, candidates[best_index]])
            min_sq_dists = candidate_sq_dists[best_index]
        return centroids

    def _polish(self, centroids: np.ndarray) -> np.ndarray:
        """Refine centroids with Lloyd's algorithm on the cells; each iteration saves a pass over the full data."""
        for _ in range(_MAX_POLISH_STEPS):
            labels = squared_distance_matrix(self.means, centroids).argmin(axis=0)
            sizes = np.bincount(labels, self.weights)
            sums = np.column_stack(
                [np.bincount(labels, self.weights * values) for values in self.means.T]
            )
            prev_centroids = centroids
            centroids = sums[sizes > 0] / sizes[sizes > 0, None]
            if np.array_equal(prev_centroids, centroids):
                break
        return np.unique(centroids, axis=0)


def grids(points: DataFrame, num_groups: int) -> dict[int, Grid]:
    """Bin `as_points` output for up to `num_groups` groups, coarsening the grid until it fits the cell limit.

    Cells widen with distance from 0, so the grid represents both the bulk of the data and extreme outliers.
    """
    axes, weight = points.columns[2:], col("weight")
    max_cells, resolution = _MAX_CELLS * num_groups, _MAX_CELLS ** (1 / len(axes)) / 3
    mean = array(*(F.sum(weight * col(axis)) / F.sum(weight) for axis in axes))
    while True:
        cell_keys = [rint(asinh(axis) * resolution).cast("long") for axis in axes]
        cells = (
            points.groupBy("group", *cell_keys)
            .agg(mean.alias("mean"), F.sum(weight).alias("weight"))
            .take(max_cells + 1)
        )
        if len(cells) <= max_cells:
            break
        resolution /= 2

    cells_by_group = {}
    for row in sorted(cells):
        cells_by_group.setdefault(row.group, []).append((row.mean, row.weight))
    return {
        group: Grid(*map(np.array, zip(*rows)))
        for group, rows in cells_by_group.items()
    }
