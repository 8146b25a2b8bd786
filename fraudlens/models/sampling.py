"""Reproduce the seeded row sampling, feature sampling and split thresholds of ``GBTClassifier``.

Packed boosting reuses them so that a given seed produces the same trees with either implementation. PySpark has no
wrapper for threshold selection or Spark's random number generator, so both are called directly on the JVM.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, rand

from fraudlens.schemas import FEATURES


def row_subsample_mask(classifier: GBTClassifier) -> Column:
    """Return one flag per tree for whether the row is sampled. Depends on the row's position in its partition."""
    seed = classifier.getSeed()
    subsampling_rate = classifier.getSubsamplingRate()
    return array(
        *(
            rand(seed + tree_no + 1) < subsampling_rate
            for tree_no in range(classifier.getMaxIter())
        )
    )


def feature_draws(
    spark: SparkSession, classifier: GBTClassifier, tree_no: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of feature indices for each successive node of the tree."""
    subset_size = math.ceil(
        float(classifier.getFeatureSubsetStrategy()) * len(FEATURES)
    )
    seed_rng = getattr(spark._jvm, "java.util.Random")(classifier.getSeed() + tree_no)
    rng_class = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")
    while True:
        reservoir = list(range(subset_size))
        rng = rng_class(seed_rng.nextLong())
        for feature in range(subset_size, len(FEATURES)):
            if (slot := int(rng.nextDouble() * (feature + 1))) < subset_size:
                reservoir[slot] = feature
        yield reservoir


def thresholds(
    classifier: GBTClassifier, instances: DataFrame
) -> dict[int, np.ndarray]:
    """Return candidate split thresholds by numeric feature index. Validates parameters and labels as ``fit`` does."""
    jvm = instances.sparkSession._jvm

    def get_ml_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

    classifier._transfer_params_to_java()
    rows = get_ml_object("util.DatasetUtils").extractInstances(
        classifier._java_obj, instances._jdf, jvm.scala.Option.apply(2)
    )
    features_field = instances._jdf.schema().apply(classifier.getFeaturesCol())
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(classifier.getMaxBins())
    strategy.setCategoricalFeaturesInfo(
        get_ml_object("util.MetadataUtils").getCategoricalFeatures(features_field)
    )
    metadata = get_ml_object("tree.impl.DecisionTreeMetadata").buildMetadata(
        rows, strategy
    )
    splits = get_ml_object("tree.impl.RandomForest").findSplits(
        rows, metadata, classifier.getSeed()
    )
    numeric_features = filter(metadata.isContinuous, range(len(FEATURES)))
    return {
        feature: np.array([split.threshold() for split in splits[feature]])
        for feature in numeric_features
    }
