"""Convert histogram-based trees to an MLlib model through MLlib's persistence format."""

import json
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.models.histogram_trees import Levels, Node, flatten_tree
from riskloom.operators.columns import create_literal_table
from riskloom.sources import files
from riskloom.sources.scratch import temporary_location

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


def _node_data(node_id: int, left_id: int, node: Node) -> tuple:
    """Serialise a node. Sum of squares and variance are NaN; scores and importances ignore them."""
    impurity_stats = [node.n_rows, node.n_rows * node.mean, math.nan]
    base_fields = (node_id, node.mean, math.nan, impurity_stats, int(node.n_rows))
    if node.gain:
        return (
            *base_fields,
            node.gain,
            left_id,
            left_id + 1,
            (node.feature, [node.threshold], -1),
        )
    return (*base_fields, -1.0, -1, -1, (-1, [], -1))


def as_mllib_model(
    spark: SparkSession,
    estimator: Estimator,
    trees: Sequence[Levels],
    weights: Sequence[float],
    n_features: int,
) -> GBTClassificationModel:
    """Convert weighted trees to a ``GBTClassificationModel`` with the estimator's parameters."""

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        header = {"timestamp": 0, "sparkVersion": spark.version, "uid": estimator.uid}
        state = {"paramMap": params, "defaultParamMap": {}, **sizes}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{class_name}", **header, **state}
        )

    def build_node_table(tree_id: int) -> pa.Table:
        nodes = [
            _node_data(i, *pair) for i, pair in enumerate(flatten_tree(trees[tree_id]))
        ]
        return pa.table({"treeID": [tree_id] * len(nodes), "nodeData": nodes}, schema)

    schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": n_features, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = build_metadata(
        "regression.DecisionTreeRegressionModel", {"maxDepth": params["maxDepth"]}
    )
    tree_rows = [
        (tree_id, tree_metadata, float(weight))
        for tree_id, weight in enumerate(weights)
    ]
    tables = {
        "treesMetadata": create_literal_table(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
        "data": spark.createDataFrame(
            pa.concat_tables(map(build_node_table, range(len(trees))))
        ),
    }
    with temporary_location(spark) as model_dir:
        files.create_text(spark, f"{model_dir}/metadata/part-00000", model_metadata)
        for name, df in tables.items():
            df.write.parquet(f"{model_dir}/{name}")
        return GBTClassificationModel.read().session(spark).load(model_dir)
