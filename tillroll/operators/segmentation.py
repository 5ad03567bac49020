"""Customer segmentation: k-means on the scaled RFM features, and its summaries.

MLlib's ``KMeans`` is fitted from several seeded starts (``seed``, ``seed + 1``, ...)
and the fit with the lowest within-cluster sum of squares is kept. Where there are many
customers, the starts are fitted on weighted cells of close customers, whose number hardly
grows with that of customers; the kept fit then goes on over all customers.

Its centres are then polished with Lloyd steps expressed as DataFrame work, until no
customer changes cluster: each customer is assigned to the nearest centre by a
generated column expression (k is at most 8, so the centres are literals inside
whole-stage codegen, not a join), and the new centres are one grouped average
returning k rows. Clusters are numbered by descending mean monetary value. So
centroids are member means and every customer sits in the cluster with the nearest
centroid (ties to the lower number).
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import Z_FEATURES, require_columns
from ..session import cut_lineage

MAX_POLISH_STEPS = 300
MAX_K = 8
CONCURRENT_FITS = 8
ROWS_PER_PARTITION = 200_000

#: Width of a cell of close customers, in standard deviations of each feature.
CELL = 0.1

#: Customers from which on the starts are fitted on cells, and the fewest cells that do for it.
MANY_CUSTOMERS = 20_000
ENOUGH_CELLS = 1_000

#: Centres that move less than this in a step have settled.
TOLERANCE = 1e-4


def assemble(features: DataFrame, output: str = "features") -> DataFrame:
    """Add the three z columns as one MLlib vector column."""
    require_columns(features, Z_FEATURES, "k-means")
    return VectorAssembler(inputCols=Z_FEATURES, outputCol=output).transform(features)


def close_customers(features: DataFrame) -> DataFrame:
    """Customers in the same cell of the feature space as one row: their mean features and number (``weight``)."""
    cells = features.groupBy(*[F.floor(F.col(z) / CELL).alias(f"{z}_cell") for z in Z_FEATURES])
    return cells.agg(F.count("*").cast("double").alias("weight"), *[F.avg(z).alias(z) for z in Z_FEATURES])


def fit_starts(features: DataFrame, ks, n_init: int = 10, seed: int = 42, max_iter: int = 300) -> dict:
    """The centres of the best of ``n_init`` seeded k-means fits for each k in ``ks``.

    The best has the lowest within-cluster sum of squares. The fits are independent Spark
    jobs over the same persisted vectors, ``CONCURRENT_FITS`` at a time. Of many customers,
    close ones enter as one weighted vector. With fewer than k distinct points there are
    fewer centres.
    """
    ks = [int(k) for k in ks]
    if not all(2 <= k <= MAX_K for k in ks):
        raise ValueError("k must be between 2 and 8")
    n = features.count()
    points = features.withColumn("weight", F.lit(1.0))
    if n >= MANY_CUSTOMERS:
        cells = cut_lineage(close_customers(features))
        n_cells = cells.count()
        if n_cells >= ENOUGH_CELLS:
            points, n = cells, n_cells
    # each fit passes over the vectors dozens of times: no more tasks than the data needs
    vectors = assemble(points).select("features", "weight").coalesce(max(1, -(-n // ROWS_PER_PARTITION))).persist()

    def fit(start):
        k, i = start
        return KMeans(k=k, maxIter=max_iter, seed=seed + i, weightCol="weight").fit(vectors)

    starts = [(k, i) for k in ks for i in range(n_init)]
    try:
        with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
            models = list(zip(starts, pool.map(fit, starts)))
    finally:
        vectors.unpersist()
    best = {k: min((m for (own, _), m in models if own == k), key=lambda m: m.summary.trainingCost) for k in ks}
    return {k: [list(map(float, c)) for c in model.clusterCenters()] for k, model in best.items()}


def nearest_centre(centres) -> F.Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    dists = [
        sum((F.col(z) - F.lit(float(c[j]))) ** 2 for j, z in enumerate(Z_FEATURES))
        for c in centres
    ]
    closest = F.least(*dists) if len(dists) > 1 else dists[0]
    choice = F.when(dists[0] == closest, F.lit(0))
    for i in range(1, len(dists)):
        choice = choice.when(dists[i] == closest, F.lit(i))
    return choice


def polish_clusters(features: DataFrame, centres, k: int):
    """Lloyd steps from ``centres`` until no customer changes cluster.

    Returns the member means of the final clusters, highest mean monetary value first.
    Raises when a cluster ends up empty, or when customers still move after
    ``MAX_POLISH_STEPS`` steps.
    """
    before, current = None, [list(map(float, c)) for c in centres]
    for _ in range(MAX_POLISH_STEPS):
        moved = F.lit(True) if before is None else nearest_centre(before) != nearest_centre(current)
        clusters = (
            features.groupBy(nearest_centre(current).alias("cluster"))
            .agg(F.count_if(moved).alias("moved"), F.avg("monetary").alias("value"), *[F.avg(z).alias(z) for z in Z_FEATURES])
            .orderBy("cluster").collect()
        )
        if len(clusters) < k:
            raise ValueError(f"k-means left {k - len(clusters)} cluster(s) empty; use a smaller k")
        if not any(c.moved for c in clusters):
            return [current[c.cluster] for c in sorted(clusters, key=lambda c: (-c.value, c.cluster))]
        before, current = current, [[float(c[z]) for z in Z_FEATURES] for c in clusters]
    raise RuntimeError(f"k-means: customers still change cluster after {MAX_POLISH_STEPS} steps")


def kmeans_segments(
    features: DataFrame,
    k: int = 3,
    n_init: int = 10,
    seed: int = 42,
    max_iter: int = 300,
):
    """Label each customer with its k-means cluster.

    ``features`` needs ``customer_id``, the three z columns and ``monetary``
    (persist or checkpoint it: fitting reads it many times). Returns
    ``(labelled, centres, cost)`` where ``labelled`` is ``features`` plus an
    int ``cluster`` column and ``cost`` the within-cluster sum of squares.
    """
    require_columns(features, ["customer_id", "monetary", *Z_FEATURES], "kmeans_segments")
    start = fit_starts(features, [k], n_init, seed, max_iter)[k]
    if len(start) < k:
        raise ValueError("k-means needs at least k distinct customers' feature points")
    centres = polish_clusters(features, start, k)
    labelled = features.withColumn("cluster", nearest_centre(centres).cast("int"))
    return labelled, centres, within_cluster_cost(labelled, centres)


def within_cluster_cost(labelled: DataFrame, centres) -> float:
    """Sum of squared Euclidean distances of customers to their cluster's centre."""
    dist = F.lit(0.0)
    for j, z in enumerate(Z_FEATURES):
        centre_j = F.lit(float(centres[0][j]))
        for i in range(1, len(centres)):
            centre_j = F.when(F.col("cluster") == i, F.lit(float(centres[i][j]))).otherwise(centre_j)
        dist = dist + (F.col(z) - centre_j) ** 2
    return float(labelled.agg(F.sum(dist)).first()[0] or 0.0)


def settled_cost(features: DataFrame, centres, max_iter: int = 300) -> float:
    """Within-cluster sum of squares about the member means, once Lloyd steps from ``centres`` hardly move them."""
    spread = sum(F.count("*") * F.var_pop(z) for z in Z_FEATURES)
    for _ in range(max_iter):
        clusters = (
            features.groupBy(nearest_centre(centres).alias("cluster"))
            .agg(spread.alias("cost"), *[F.avg(z).alias(z) for z in Z_FEATURES]).collect()
        )
        means = {c.cluster: [c[z] for z in Z_FEATURES] for c in clusters}
        after = [means.get(i, centre) for i, centre in enumerate(centres)]
        moved = max(math.dist(a, b) for a, b in zip(after, centres))
        centres = after
        if moved <= TOLERANCE:
            break
    return sum(c.cost for c in clusters)


def kmeans_k_sweep(features: DataFrame, ks=range(2, 9), n_init: int = 10, seed: int = 42):
    """k-means cost for each k: the lowest within-cluster sum of squares over the starts.

    The cost is taken over all customers, about the member means of the best fit; only one
    number per k reaches the result.
    """
    best = fit_starts(features, ks, n_init, seed)
    points = features.select(*Z_FEATURES).persist()
    try:
        with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
            costs = list(pool.map(lambda centres: settled_cost(points, centres), best.values()))
    finally:
        points.unpersist()
    return features.sparkSession.createDataFrame(list(zip(best, costs)), "k int, cost double")


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Customers per cluster, in cluster order."""
    return (
        labelled.groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("cluster")
    )


def cluster_profiles(labelled: DataFrame) -> DataFrame:
    """Mean unscaled recency, frequency and monetary value per cluster, 2 decimals (half-even)."""
    return (
        labelled.groupBy("cluster")
        .agg(
            F.bround(F.avg(F.col("recency").cast("double")), 2).alias("mean_recency"),
            F.bround(F.avg(F.col("frequency").cast("double")), 2).alias("mean_frequency"),
            F.bround(F.avg(F.col("monetary").cast("double")), 2).alias("mean_monetary"),
        )
        .orderBy("cluster")
    )


def principal_axes(features: DataFrame, n: int = 2):
    """The first ``n`` principal axes of the z features and the feature means.

    MLlib's ``PCA`` gives unit eigenvectors of the covariance matrix by
    descending eigenvalue; each axis is flipped so that its loading of
    largest absolute value is positive. Only a 3 x n matrix reaches the driver.
    """
    model = PCA(k=n, inputCol="features", outputCol="pca").fit(assemble(features).select("features"))
    axes = np.array(model.pc.toArray())
    for j in range(axes.shape[1]):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] = -axes[:, j]
    means = features.agg(*[F.avg(z) for z in Z_FEATURES]).first()
    return axes, [float(m) for m in means]


def pca_projection(labelled: DataFrame, n: int = 2) -> DataFrame:
    """Each customer's centred z vector on the first two principal axes, with its cluster."""
    axes, means = principal_axes(labelled, n)
    comps = []
    for j in range(n):
        comps.append(
            sum((F.col(z) - F.lit(means[i])) * F.lit(float(axes[i, j])) for i, z in enumerate(Z_FEATURES))
            .alias(f"pc{j + 1}")
        )
    return labelled.select("customer_id", *comps, F.col("cluster").cast("int"))
