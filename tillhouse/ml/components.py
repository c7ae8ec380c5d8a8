"""Principal component analysis (PCA) for plotting clusters in two dimensions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, covar_pop, zeroifnull


def add_principal_components(
    df: DataFrame, features: Sequence[str], num_components: int = 2
) -> DataFrame:
    """Add `pc1`, `pc2`, ... by projecting already centred features onto the axes of largest variance.

    Each component's sign is chosen so that its largest-magnitude weight is positive, which keeps
    plots from flipping between runs.
    """
    covariances = df.agg(
        *(zeroifnull(covar_pop(a, b)) for a in features for b in features)
    ).first()
    _, eigenvectors = np.linalg.eigh(
        np.reshape(covariances, (len(features), len(features)))
    )
    scores = {}
    for i, component in enumerate(eigenvectors.T[::-1][:num_components], start=1):
        weights = component * np.sign(component[np.abs(component).argmax()])
        scores[f"pc{i}"] = sum(
            col(name) * weight for name, weight in zip(features, weights.tolist())
        )
    return df.withColumns(scores)
