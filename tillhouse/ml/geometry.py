"""Distances between points and centres, as columns and for NumPy inside tasks.

Both forms add up the same terms in the same order, so they agree to the last bit on which centre is nearest.
"""

import sys
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    lit,
    raise_error,
)

# Tasks get this module's code with their closure, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Centre = Sequence[float] | Column


def squared_distance_matrix(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, with a row per centre and a column per point."""
    return sum(
        (points[:, axis] - centres[:, [axis]]) ** 2 for axis in range(points.shape[1])
    )


def squared_distance(features: Sequence[str], centre: Centre) -> Column:
    offsets = [col(name) - centre[axis] for axis, name in enumerate(features)]
    return sum(offset * offset for offset in offsets)


def nearest_centre(features: Sequence[str], centres: Iterable[Centre]) -> Column:
    """The zero-based number of the nearest centre; the lowest on a tie."""
    distances = array(*(squared_distance(features, centre) for centre in centres)).cast(
        "array<double>"
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def get_matrix_row(matrix: np.ndarray, number: Column) -> Column:
    """A row of a small matrix, such as the centre of a cluster."""
    return array(*map(lit, matrix.tolist())).cast("array<array<double>>")[number]


def as_points(
    rows: DataFrame,
    features: Sequence[str],
    weight: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """The layout that k-means reads: `group`, `weight`, then one double per feature.

    Points of different groups are clustered independently of each other.
    """
    return rows.select(
        (col(group) if group else lit(0)).cast("int").alias("group"),
        (col(weight) if weight else lit(1)).cast("double").alias("weight"),
        *(
            _require_non_null(name).alias(f"x{axis}")
            for axis, name in enumerate(features)
        ),
    )


def _require_non_null(feature: str) -> Column:
    return coalesce(
        col(feature).cast("double"),
        raise_error(f"cannot cluster rows without a {feature}"),
    )
