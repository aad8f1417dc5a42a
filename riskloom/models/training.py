"""Feature assembly, model training and scoring for encoded payments."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import SENTINEL
from riskloom.functions.sql_text import array_of, quoted
from riskloom.models.block_boosting import fit_in_blocks
from riskloom.models.learners import ForestParams, Learner
from riskloom.operators.columns import require_columns, exclude_columns
from riskloom.operators.sampling import sample_rows
from riskloom.operators.steps import FittedStep
from riskloom.schema import KEY, LABEL
from riskloom.sources.scratch import materialize

FEATURES_COLUMN = "features"
DECISION_THRESHOLD = 0.5

ROWS_PER_TASK_SETTING = "spark.riskloom.training.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 25_000

MAX_TASKS_SETTING = "spark.riskloom.training.maxTasks"

BLOCK_ROWS_SETTING = "spark.riskloom.training.minRowsForBlocks"
DEFAULT_BLOCK_ROWS = 200_000

_MIN_ROWS_PER_TASK = 2_000
# Assume at least this many cores so all smaller clusters get the same partitioning and model.
_MIN_CORES = 12

# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def feature_names(encoded_df: DataFrame) -> list[str]:
    """Return all column names except the key and the label."""
    return exclude_columns(encoded_df.columns, [KEY, LABEL])


@dataclass(eq=False)
class AssembleFeatures(FittedStep):
    """Replace the columns in ``names`` with a single ``features`` vector, in that order.

    Nulls are filled with the sentinel. Values are rounded to single precision to remove
    floating-point noise from distributed sums, which could otherwise change a tree between runs.
    """

    names: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.names)
        values = array_of(f"CAST({quoted(name)} AS float)" for name in self.names)
        sentinel = F.lit(SENTINEL).cast("float")
        # The lambda stops whole-stage codegen from fusing all features and upstream joins into
        # one method, which would be too large for the JVM to compile.
        vector = array_to_vector(
            F.transform(values, lambda value: F.coalesce(value, sentinel))
        )
        features = vector.alias(
            FEATURES_COLUMN, metadata={"ml_attr": {"num_attrs": len(self.names)}}
        )
        return dataset.select("*", features).drop(*self.names)


def _task_count(rows: DataFrame, core_share: float) -> int:
    """Choose the number of training tasks from the row count and the available cores.

    Each task shuffles full split statistics per tree level, so tiny or excess tasks only add cost.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    max_tasks = round(core_share * int(spark.conf.get(MAX_TASKS_SETTING, str(cores))))
    target_tasks = max(
        math.isqrt(n_rows // _MIN_ROWS_PER_TASK), math.ceil(n_rows / rows_per_task)
    )
    return max(1, min(target_tasks, max_tasks))


def prepare_training_set(rows: DataFrame, core_share: float = 1.0) -> DataFrame:
    """Repartition and checkpoint assembled rows for the hundreds of passes made in training.

    MLlib samples per partition, so rows are partitioned and sorted by key: the same rows, seed and
    task count then give the same model. The checkpoint truncates the lineage for every pass, and
    lets partitions be reread instead of recomputed after an executor is lost.
    """
    # Assembled values are already single precision, so float32 halves their size without loss.
    packed_df = rows.select(
        KEY, LABEL, vector_to_array(FEATURES_COLUMN, "float32").alias(FEATURES_COLUMN)
    )
    partitioned_df = packed_df.repartition(
        _task_count(rows, core_share), KEY
    ).sortWithinPartitions(KEY)
    return materialize(partitioned_df.drop(KEY)).select(
        F.col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        array_to_vector(F.col(FEATURES_COLUMN)).alias(
            FEATURES_COLUMN, metadata=rows.schema[FEATURES_COLUMN].metadata
        ),
    )


def fit(learner: Learner, rows: DataFrame, seed: int, core_share: float = 1.0) -> Model:
    """Train a model on assembled, labelled rows.

    ``core_share`` is the fraction of cluster cores to use, for concurrent fits. Boosting aggregates
    large datasets in binned blocks; on small ones, MLlib's lower job overhead makes it faster.
    """
    spark = rows.sparkSession
    if isinstance(learner, ForestParams):
        rows = sample_rows(rows, KEY, learner.max_fit_rows, seed)
    elif rows.count() >= int(
        spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    ):
        cores = math.ceil(core_share * spark.sparkContext.defaultParallelism)
        return fit_in_blocks(learner, rows, FEATURES_COLUMN, seed, max(cores, 1))
    return learner.estimator(seed).fit(prepare_training_set(rows, core_share))


def with_prediction(scores_df: DataFrame) -> DataFrame:
    """Add a 0/1 ``prediction`` column by thresholding the fraud ``probability``."""
    return scores_df.withColumn(
        "prediction", (F.col("probability") > DECISION_THRESHOLD).cast("int")
    )


def score(model: Model, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns with each row's fraud ``probability`` and 0/1 ``prediction``."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return with_prediction(model.transform(rows).select(*keep, probability))
