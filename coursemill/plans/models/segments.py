"""Learner segmentation using k-means clustering on engagement measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.kmeans import kmeans
from coursemill.plans.badges.features import MEASURES
from coursemill.schemas import LEARNER_KEY
from coursemill.sources.scratch import materialize_and_measure


def learner_segments(
    features: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each learner's `segment`, numbered by increasing engagement, and `distance` from its centroid.

    The measures are long-tailed and have different units, so they are log-transformed and scaled to unit
    standard deviation before clustering.
    """
    log_features = features.withColumns({name: F.log1p(name) for name in MEASURES})
    stddevs = {
        name: F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in MEASURES
    }
    log_features, stddevs = materialize_and_measure(
        log_features, "log-features", **stddevs
    )
    # The last digits of a stddev depend on summation order; round them to keep seeded initialization deterministic.
    scales = {
        name: 1 / float(f"{stddev:.8g}") if stddev else 0.0
        for name, stddev in stddevs.items()
    }
    scaled_features = log_features.withColumns(
        {name: F.col(name) * scale for name, scale in scales.items()}
    )
    clustered = kmeans(scaled_features, MEASURES, num_segments, seed)
    return clustered.select(*LEARNER_KEY, F.col("cluster").alias("segment"), "distance")
