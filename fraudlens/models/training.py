"""Train class-weighted gradient-boosted trees and export them as a node table for scoring."""

import json
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from fraudlens.frames import extend, melt
from fraudlens.functions.literals import double_literal, text_literal
from fraudlens.models import sampling
from fraudlens.models.packed_boosting import TrainingSpec, Tree, fit_boosted_trees
from fraudlens.schemas import CATEGORICAL_FEATURES, FEATURES
from fraudlens.session import resolve_output_dir, ensure_shared_dir

# MLlib rejects missing values. These bounds are just outside the float32 range, so nulls fall below every threshold.
_BELOW_ALL, _ABOVE_ALL = "-1e39", "1e39"
# MLlib keeps per-category statistics for every node it splits, and the model lists the categories.
MAX_CATEGORIES = 1_000_000
# Sentinel for infinities, which a node's category list cannot hold. No float32 has this value.
_NON_INTEGER_SENTINEL = 2**40 + 1
# Boosting runs several short Spark jobs per tree, so scheduling overhead would dominate with small partitions.
_ROWS_PER_PARTITION = 10_000
# Packed blocks are much cheaper per row than MLlib, but their Python tasks have a higher startup cost.
MIN_PACKED_ROWS = 250_000
# Above this many bins, a block's histograms would be larger than the block itself.
MAX_PACKED_BINS = 2**16

_MLLIB_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)

CategoryCodes = dict[str, list[int | None]]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``bins`` is raised to the highest categorical cardinality if that is larger.

    MLlib does not shrink the values of small leaves, so ``min_leaf_rows`` regularises instead. It does not drop rows.
    """

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    column_sampling: float = 0.8
    seed: int = 42
    bins: int = 256
    min_leaf_rows: int = 20


def fit_trees(
    train_df: DataFrame, version: str, config: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train on rows of ``example_id``, ``features`` and a 0/1 ``label``, and return the model's node table.

    ``train_df`` is scanned several times, so materialize it first. Small tables use MLlib and large ones use packed
    blocks. Both produce the same trees, except where rounding breaks ties between equally good splits.
    """
    codes = category_codes(train_df)
    size = train_df.count()
    if size >= MIN_PACKED_ROWS and _max_bins(codes, config) <= MAX_PACKED_BINS:
        return _fit_packed(train_df, size, version, codes, config)
    return export_nodes(
        train_df.sparkSession, fit_classifier(train_df, codes, config), version, codes
    )


def with_feature_vector(rows: DataFrame, codes: CategoryCodes) -> DataFrame:
    """Convert ``features`` to an MLlib vector, encoding categories as nominal indices into ``codes``."""
    attrs = {"numeric": [], "nominal": []}
    feature_exprs = []
    indexed = rows
    for index, name in enumerate(FEATURES):
        if name in codes:
            mapping = pa.table(
                {
                    "_code": pa.array(codes[name], pa.int64()),
                    f"_slot{index}": range(len(codes[name])),
                }
            )
            lookup = broadcast(rows.sparkSession.createDataFrame(mapping))
            indexed = indexed.join(lookup, expr(f"{_code(name)} <=> _code")).drop(
                "_code"
            )
            attrs["nominal"].append(
                {"idx": index, "name": name, "num_vals": max(2, len(codes[name]))}
            )
            feature_exprs.append(f"double(_slot{index})")
        else:
            attrs["numeric"].append({"idx": index, "name": name})
            feature_exprs.append(
                f"least(greatest(double(features.{name}), {_BELOW_ALL}), {_ABOVE_ALL})"
            )
    vector = array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    features_col = vector.alias(
        "features", metadata={"ml_attr": {"attrs": attrs, "num_attrs": len(FEATURES)}}
    )
    return indexed.select(
        *(column for column in rows.columns if column != "features"), features_col
    )


def fit_classifier(
    train_df: DataFrame, codes: CategoryCodes, config: BoostingConfig
) -> GBTClassificationModel:
    """Fit an MLlib GBT classifier, weighting the positive class by the ratio of negatives to positives."""
    instances, _ = _weighted_instances(train_df, codes)
    ensure_shared_dir(train_df.sparkSession)
    return _build_classifier(codes, config).fit(instances)


def _fit_packed(
    train_df: DataFrame,
    size: int,
    version: str,
    codes: CategoryCodes,
    config: BoostingConfig,
) -> DataFrame:
    spark = train_df.sparkSession
    classifier = _build_classifier(codes, config)
    instances, positive_weight = _weighted_instances(train_df, codes)
    thresholds = sampling.thresholds(classifier, instances)
    bin_counts = [
        len(codes[name]) if name in codes else len(thresholds[i]) + 1
        for i, name in enumerate(FEATURES)
    ]
    tree_weights = [1.0] + [config.learning_rate] * (config.trees - 1)
    spec = TrainingSpec(
        size,
        bin_counts,
        thresholds,
        positive_weight,
        tree_weights,
        config.depth,
        config.min_leaf_rows,
    )

    subsample_mask = sampling.row_subsample_mask(classifier).alias("drawn")
    examples = instances.select(
        vector_to_array("features").alias("features"), "label", subsample_mask
    )
    trees = fit_boosted_trees(
        examples, spec, partial(sampling.feature_draws, spark, classifier)
    )
    mllib_nodes = [
        (tree_no, node)
        for tree_no, tree in enumerate(trees)
        for node in _to_mllib_nodes(spec, tree)
    ]
    return _build_node_table(
        spark.createDataFrame(mllib_nodes, _MLLIB_NODE_SCHEMA),
        tree_weights,
        version,
        codes,
    )


def _to_mllib_nodes(
    spec: TrainingSpec, tree: Tree, node_index: int = 0, mllib_id: int = 0
) -> list[tuple]:
    """Convert a subtree to MLlib's saved node format, assigning ids in depth-first order."""
    node = tree[node_index]
    if node.feature is None:
        return [(mllib_id, float(node.value), -1, -1, (-1, [], -1))]
    left = _to_mllib_nodes(spec, tree, 2 * node_index + 1, mllib_id + 1)
    right = _to_mllib_nodes(spec, tree, 2 * node_index + 2, mllib_id + 1 + len(left))
    if node.ranks is None:
        split = (
            node.feature,
            [float(spec.thresholds[node.feature][node.last_left])],
            -1,
        )
    else:
        split = (
            node.feature,
            np.flatnonzero(node.ranks <= node.last_left).astype(float).tolist(),
            len(node.ranks),
        )
    return [
        (mllib_id, float(node.value), mllib_id + 1, mllib_id + 1 + len(left), split),
        *left,
        *right,
    ]


def _weighted_instances(
    train_df: DataFrame, codes: CategoryCodes
) -> tuple[DataFrame, float]:
    """Return a DataFrame of ``features``, ``label`` and ``weight``, along with the positive class weight."""
    negatives, positives = train_df.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    if not (negatives and positives):
        raise ValueError(
            f"Training needs both classes, but there are {negatives} negatives and {positives} positives"
        )

    # Subsampling depends on row position, so deterministic partitioning and ordering make training reproducible.
    num_partitions = min(
        math.ceil((negatives + positives) / _ROWS_PER_PARTITION),
        _max_partitions(train_df),
    )
    vectors = with_feature_vector(train_df, codes)
    partitioned = vectors.repartition(
        num_partitions, "example_id"
    ).sortWithinPartitions("example_id")
    weight = expr(
        f"IF(label = 1, {double_literal(negatives / positives)}, 1D) AS weight"
    )
    return partitioned.select("features", "label", weight), negatives / positives


def _build_classifier(codes: CategoryCodes, config: BoostingConfig) -> GBTClassifier:
    return GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        subsamplingRate=config.row_sampling,
        featureSubsetStrategy=str(float(config.column_sampling)),
        maxBins=_max_bins(codes, config),
        minInstancesPerNode=config.min_leaf_rows,
        weightCol="weight",
        seed=config.seed,
    )


def _max_bins(codes: CategoryCodes, config: BoostingConfig) -> int:
    return max(config.bins, *map(len, codes.values()))


def _max_partitions(train_df: DataFrame) -> int:
    return max(
        train_df.rdd.getNumPartitions(),
        train_df.sparkSession.sparkContext.defaultParallelism,
    )


def category_codes(train_df: DataFrame) -> CategoryCodes:
    """Collect all distinct codes of each categorical feature, including rare ones, with None for missing values.

    Raises ``ValueError`` if there are more than ``MAX_CATEGORIES`` in total.
    """
    code_exprs = {name: {"code": _code(name)} for name in CATEGORICAL_FEATURES}
    rows = (
        melt(train_df, [], "feature", code_exprs)
        .distinct()
        .limit(MAX_CATEGORIES + 1)
        .toArrow()
        .sort_by("code")
        .to_pylist()
    )
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(
            f"The training rows have more than {MAX_CATEGORIES} categories"
        )
    return {
        name: [row["code"] for row in rows if row["feature"] == name]
        for name in CATEGORICAL_FEATURES
    }


def _code(name: str) -> str:
    return f"IF(features.{name} IS NULL, NULL, coalesce(try_cast(features.{name} AS bigint), {_NON_INTEGER_SENTINEL}L))"


def export_nodes(
    spark: SparkSession,
    fitted: GBTClassificationModel,
    version: str,
    codes: CategoryCodes,
) -> DataFrame:
    """Save a fitted MLlib model and convert its nodes to the node table schema."""
    model_path = f"{resolve_output_dir(spark)}/boosted_trees"
    fitted.write().save(model_path)
    return _build_node_table(
        spark.read.parquet(f"{model_path}/data"), fitted.treeWeights, version, codes
    )


def _build_node_table(
    mllib_nodes: DataFrame,
    tree_weights: list[float],
    version: str,
    codes: CategoryCodes,
) -> DataFrame:
    names_expr = f"array({', '.join(map(text_literal, FEATURES))})"
    codes_expr = f"from_json('{json.dumps([codes.get(name, []) for name in FEATURES])}', 'array<array<bigint>>')"
    weights_expr = f"array({', '.join(map(double_literal, tree_weights))})"

    nodes = mllib_nodes.selectExpr(
        "treeID AS tree_no",
        "nodeData.*",
        "nodeData.split.leftCategoriesOrThreshold AS test",
        "CASE WHEN nodeData.leftChild < 0 THEN 'leaf' WHEN nodeData.split.numCategories < 0 THEN 'number' "
        "ELSE 'category' END AS node_kind",
    )
    # Codes unseen in training are in no category list, so they go right. Swap the children where infinities go left.
    left_codes = f"transform(test, slot -> {codes_expr}[split.featureIndex][int(slot)])"
    nodes = extend(
        nodes, going_left=f"IF(node_kind = 'category', {left_codes}, array())"
    )
    nodes = extend(
        nodes, swapped=f"array_contains(going_left, {_NON_INTEGER_SENTINEL}L) IS TRUE"
    )
    nodes = extend(
        nodes,
        going_left=f"IF(swapped, array_except({codes_expr}[split.featureIndex], going_left), going_left)",
    )
    return nodes.selectExpr(
        f"{text_literal(version)} AS model_version",
        "tree_no",
        "id AS node_no",
        "node_kind",
        f"coalesce(get({names_expr}, split.featureIndex), '') AS feature",
        # MLlib sends values <= threshold left, so add an epsilon smaller than the gap between adjacent float32 values.
        "IF(node_kind = 'number', test[0] + greatest(abs(test[0]) * 1e-12, 1e-60), 0D) AS threshold",
        "sort_array(array_compact(going_left)) AS categories",
        "node_kind = 'number' OR exists(going_left, code -> code IS NULL) AS missing_left",
        "IF(swapped, rightChild, leftChild) AS left_no",
        "IF(swapped, leftChild, rightChild) AS right_no",
        # MLlib's probability is the logistic function of twice its weighted sum of trees.
        f"IF(node_kind = 'leaf', 2 * {weights_expr}[tree_no] * prediction, 0D) AS leaf_value",
    )
