"""Deterministic k-means clustering of series profiles.

Spark's built-in k-means initializes from a sample that depends on partitioning. Here the initial
centroids come from a coarse histogram of all profiles and sums use decimals, so the result does not
depend on row order. The initialization is good enough that only a few full passes are needed.
"""

import numpy as np
from pyspark.sql import DataFrame, Row

from statcube.functions.sql import named_columns
from statcube.sources.storage import checkpoint

# Percentages add up to 100, so a bin width of 10 gives at most 8,008 histogram bins for six bands.
_HISTOGRAM_STEP = 10
_RESTARTS = 8
_CONVERGENCE_THRESHOLD = 0.005


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, max_passes: int = 1000
) -> DataFrame:
    """Add each profile's ``cluster_no`` and its ``distance`` to the cluster's centroid.

    Clusters are numbered by ascending share of the last band. Iteration stops once at most 0.5% of
    the profiles are closer to another cluster's centroid. Fewer clusters are returned only if there
    are fewer distinct profiles. Raises ``ArithmeticError`` if k-means does not converge within
    ``max_passes``.
    """
    profiles = checkpoint(profiles)
    first_row = profiles.first()
    if first_row is None:
        return profiles.selectExpr(
            "*", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        )
    n_bands = len(first_row.profile)

    bin_sql = f"transform(profile, share -> int(share / {_HISTOGRAM_STEP}))"
    centroids = prev_centroids = _init_centroids(
        _summarise_clusters(profiles, n_bands, bin_sql), clusters
    )
    labels_comparable = False
    for _ in range(max_passes):
        groups = _summarise_clusters(
            profiles,
            n_bands,
            _nearest_centroid_sql(centroids),
            was=_nearest_centroid_sql(prev_centroids),
        )
        reassigned_ratio = sum(group.moved for group in groups) / sum(
            group.size for group in groups
        )
        if labels_comparable and reassigned_ratio <= _CONVERGENCE_THRESHOLD:
            break
        split_centroids = (
            _split_cluster(profiles, centroids) if len(groups) < clusters else None
        )
        labels_comparable = split_centroids is None
        prev_centroids = centroids[[group.label for group in groups]]
        centroids = _compute_centroids(groups) if labels_comparable else split_centroids
    else:
        raise ArithmeticError(
            f"the clusters have not settled after {max_passes} passes"
        )

    # ``prev_centroids`` now defines the assignments, and ``centroids`` holds the cluster means.
    cluster_numbers = np.argsort(np.argsort(centroids[:, -1], kind="stable")) + 1
    return profiles.selectExpr(
        "*", f"{_nearest_centroid_sql(prev_centroids)} AS label"
    ).selectExpr(
        "* EXCEPT (label)",
        f"array({', '.join(map(str, cluster_numbers))})[label] AS cluster_no",
        f"sqrt({_squared_distances_sql(centroids)}[label]) AS distance",
    )


def _summarise_clusters(
    profiles: DataFrame, n_bands: int, label_sql: str, was: str = "label"
) -> list[Row]:
    """Collect each label's size, per-band sums and number of reassigned profiles.

    ``was`` is the SQL expression for a profile's previous label.
    """
    sums_sql = ", ".join(
        f"sum(CAST(profile[{i}] AS decimal(18, 15)))" for i in range(n_bands)
    )
    grouped = profiles.selectExpr("profile", f"{label_sql} AS label").groupBy("label")
    aggregations = named_columns(
        size="count(*)", sums=f"array({sums_sql})", moved=f"count_if(label <> {was})"
    )
    return sorted(grouped.agg(*aggregations).collect())


def _compute_centroids(groups: list[Row]) -> np.ndarray:
    return np.array(
        [[float(total / group.size) for total in group.sums] for group in groups]
    )


def _init_centroids(bins: list[Row], clusters: int) -> np.ndarray:
    """Return the best centroids from several runs of weighted k-means++ on the histogram bins."""
    points = _compute_centroids(bins)
    weights = np.array([row.size for row in bins], float)
    if len(points) <= clusters:
        return points
    rng, runs = np.random.default_rng(0), []
    for _ in range(_RESTARTS):
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < clusters:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * ((points[:, None] - centroids) ** 2).sum(
                axis=2
            ).min(axis=1)
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            for label in np.unique(labels):
                centroids[label] = np.average(
                    points, axis=0, weights=weights * (labels == label)
                )
        runs.append((weights @ squared_distances.min(axis=1), centroids))
    return min(runs, key=lambda run: run[0])[1]


def _split_cluster(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray | None:
    """Pick actual profiles as new centroids, with one more than there are non-empty clusters.

    Returns ``None`` if every cluster contains only identical profiles.
    """
    grouped = profiles.groupBy(*named_columns(label=_nearest_centroid_sql(centroids)))
    bounds = sorted(
        grouped.agg(*named_columns(low="min(profile)", high="max(profile)")).collect()
    )
    candidates = [group.high for group in bounds if group.high != group.low]
    return (
        np.array([*(group.low for group in bounds), candidates[0]])
        if candidates
        else None
    )


def _squared_distances_sql(centroids: np.ndarray) -> str:
    squared_distances = (
        " + ".join(
            f"pow(profile[{i}] - {share!r}D, 2)" for i, share in enumerate(centroid)
        )
        for centroid in centroids.tolist()
    )
    return f"array({', '.join(squared_distances)})"


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    squared_distances = _squared_distances_sql(centroids)
    return (
        f"int(array_position({squared_distances}, array_min({squared_distances})) - 1)"
    )
