"""Convert fitted trees to MLlib models for scoring, using MLlib's model persistence format."""

import json
from collections.abc import Iterator, Mapping, Sequence
from uuid import uuid4

from pyspark.ml import Model
from pyspark.sql import SparkSession

from holdshort.models.bins import Bins
from holdshort.models.levels import Tree
from holdshort.sources.scratch import workspace
from holdshort.sources.small import create_local_df

_NODE_SCHEMA = (
    "treeID INT, id INT, prediction DOUBLE, leftChild INT, rightChild INT, "
    "featureIndex INT, threshold DOUBLE"
)

# Node statistics are not used for scoring, so they are set to zero.
_NODE_DATA_SQL = """struct(
    id, prediction, 0D AS impurity, array(0D, 0D, 0D) AS impurityStats, 0L AS rawCount, 0D AS gain,
    leftChild, rightChild,
    struct(featureIndex, array(threshold) AS leftCategoriesOrThreshold, -1 AS numCategories) split
) AS nodeData"""


def _to_mllib_nodes(tree: Tree, bins: Bins) -> Iterator[tuple]:
    """Yield MLlib node rows. MLlib routes lower values left, so rows with an indicator set go right."""
    nodes = zip(tree.mean.tolist(), tree.code.tolist(), tree.child.tolist())
    for node_id, (mean, code, child) in enumerate(nodes):
        if child == node_id:
            yield node_id, mean, -1, -1, -1, 0.0
            continue
        feature, threshold = bins.decode(code)
        if threshold is None:
            yield node_id, mean, child + 1, child, feature, 0.5
        else:
            yield node_id, mean, child, child + 1, feature, threshold


def _metadata(
    spark: SparkSession, name: str, params: Mapping[str, int], **extra: int
) -> str:
    identity = {"class": f"org.apache.spark.{name}", "uid": uuid4().hex, "timestamp": 0}
    settings = {"paramMap": {"impurity": "variance", **params}, "defaultParamMap": {}}
    return json.dumps({**identity, "sparkVersion": spark.version, **settings, **extra})


def ensemble(
    spark: SparkSession,
    model_class: type[Model],
    trees: Sequence[Tree],
    weights: Sequence[float],
    bins: Bins,
) -> Model:
    """Build an MLlib model of type ``model_class``, which must be a regression tree ensemble."""
    name = f"{model_class.__module__.removeprefix('pyspark.')}.{model_class.__name__}"
    params = {"numTrees": len(trees)} if hasattr(model_class, "numTrees") else {}
    metadata = _metadata(
        spark, name, params, numFeatures=bins.feature_count, numTrees=len(trees)
    )
    tree_rows = [
        (
            tree_id,
            _metadata(spark, "ml.regression.DecisionTreeRegressionModel", {}),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [
        (tree_id, *node)
        for tree_id, tree in enumerate(trees)
        for node in _to_mllib_nodes(tree, bins)
    ]
    with workspace(spark, "ensemble") as temp_dir:
        create_local_df(spark, [(metadata,)], "value STRING").write.text(
            f"{temp_dir.url}/metadata"
        )
        trees_df = create_local_df(
            spark, tree_rows, "treeID INT, metadata STRING, weights DOUBLE"
        )
        trees_df.coalesce(1).write.parquet(f"{temp_dir.url}/treesMetadata")
        nodes_df = create_local_df(spark, nodes, _NODE_SCHEMA).selectExpr(
            "treeID", _NODE_DATA_SQL
        )
        nodes_df.coalesce(1).write.parquet(f"{temp_dir.url}/data")
        return model_class.read().session(spark).load(temp_dir.url)
