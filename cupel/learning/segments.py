"""Segment customers by purchasing behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, lit, stddev_pop

from cupel.functions.money import clamped_log1p
from cupel.sources.scratch import materialize

_MIN_SPREAD = 1e-9


def segment(
    rows: DataFrame, feature_cols: Sequence[str], num_segments: int, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment``, numbered from 0 by ascending centroid of the last feature.

    Features are log-transformed and scaled to unit variance, so that neither their units nor a
    few very large accounts dominate the clustering. Constant features are ignored.
    """
    log_features = {name: clamped_log1p(name) for name in feature_cols}
    rows = materialize(rows)
    stddevs = rows.agg(
        *(stddev_pop(feature).alias(name) for name, feature in log_features.items())
    ).first()
    scaled_features = [
        log_features[name] / stddevs[name]
        for name in feature_cols
        if (stddevs[name] or 0) > _MIN_SPREAD
    ]
    if not scaled_features:
        return rows.withColumn("segment", lit(0))
    features_df = rows.withColumn("features", array_to_vector(array(*scaled_features)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    centroids = [centroid[-1] for centroid in model.clusterCenters()]
    sorted_clusters = sorted(range(len(centroids)), key=centroids.__getitem__)
    cluster_to_segment = lit(
        [sorted_clusters.index(cluster) for cluster in range(len(centroids))]
    )
    segment_id = get(cluster_to_segment, "prediction").alias("segment")
    return model.transform(features_df).select(*rows.columns, segment_id)
