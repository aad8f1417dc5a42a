"""Cross-validation, model comparison and random search.

MLlib's ``CrossValidator`` reports one metric from binned scores and runs its folds sequentially.
Here all fits use the same folds, boosting fits run in parallel, and the out-of-fold scores are
combined into one DataFrame from which every metric is computed exactly.
"""

import random
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.models.fold_fits import FOLD, boosted_fold_scores
from riskloom.models.learners import MAX_FIT_ROWS, BoostingParams, Learner
from riskloom.models.training import fit, score, with_prediction
from riskloom.operators.columns import create_literal_table, union_all
from riskloom.operators.metrics import CONFUSION_CELLS, label_metrics, roc_auc
from riskloom.operators.sampling import with_folds
from riskloom.schema import KEY, LABEL
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize

# Boosting hyperparameter grid for random search, and the number of candidates to sample.
SEARCH_GRID = {
    "n_rounds": [100, 200, 300, 500],
    "max_depth": [3, 5, 7, 10],
    "learning_rate": [0.01, 0.05, 0.1, 0.2],
    "row_share": [0.6, 0.8, 1.0],
    "feature_share": [0.6, 0.8, 1.0],
}
SEARCH_CANDIDATES = 20

# Fold counts for model selection and for evaluating the selected model.
SELECTION_FOLDS = 3
EVALUATION_FOLDS = 5

FOLD_FIT_ROWS_SETTING = "spark.riskloom.validation.maxFitRows"


def out_of_fold_scores(
    learners: Sequence[Learner],
    rows: DataFrame,
    n_folds: int,
    seed: int,
    shuffle: bool = True,
) -> DataFrame:
    """Score every row with each learner, holding out that row's fold from training.

    Returns ``(learner_no, fold, is_fraud, probability, prediction)``. Without ``shuffle``, folds
    follow key order, which is roughly chronological. Boosted trees are fitted in one task per
    fold, with training rows capped by ``FOLD_FIT_ROWS_SETTING``. The input is scanned several
    times, so pass a materialized DataFrame.
    """
    spark, fold = rows.sparkSession, F.col(FOLD)
    folds_df = with_folds(rows, KEY, LABEL, {FOLD: n_folds}, seed if shuffle else None)
    boosting = {
        i: learner
        for i, learner in enumerate(learners)
        if isinstance(learner, BoostingParams)
    }
    forests = [i for i in range(len(learners)) if i not in boosting]

    def score_boosting() -> DataFrame:
        max_fit_rows = int(spark.conf.get(FOLD_FIT_ROWS_SETTING, str(MAX_FIT_ROWS)))
        scores_df = boosted_fold_scores(boosting, folds_df, n_folds, seed, max_fit_rows)
        return materialize(with_prediction(scores_df))

    def score_forest(learner_no: int, k: int) -> DataFrame:
        model = fit(learners[learner_no], folds_df.filter(fold != k), seed)
        scores_df = score(model, folds_df.filter(fold == k), [FOLD, LABEL])
        return materialize(scores_df.select(F.lit(learner_no).alias("learner_no"), "*"))

    def score_forests() -> DataFrame:
        # MLlib builds the whole forest in driver memory, so score and release each model
        # before training the next.
        return union_all(
            score_forest(*pair) for pair in product(forests, range(n_folds))
        )

    jobs = [
        job
        for job, group in ((score_boosting, boosting), (score_forests, forests))
        if group
    ]
    return union_all(run_concurrently(spark, jobs))


def score_metrics(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``label_metrics`` from predictions and ``auc`` from probabilities, per group."""
    auc_df = roc_auc(scores_df, LABEL, "probability", by).select(*by, "auc")
    return label_metrics(scores_df, LABEL, "prediction", by).join(auc_df, list(by))


def cross_validate(
    learner: Learner, rows: DataFrame, seed: int, n_folds: int = EVALUATION_FOLDS
) -> DataFrame:
    """Return confusion counts, accuracy, F1 and AUC per fold, plus a ``mean`` summary row."""
    metrics_df = score_metrics(
        out_of_fold_scores([learner], rows, n_folds, seed), ["fold"]
    )
    rollup_df = metrics_df.rollup("fold").agg(
        F.lit(rows.count()).cast("long").alias("n_fit"),
        *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
        F.avg("accuracy").alias("accuracy"),
        F.avg("f1_score").alias("f1"),
        F.avg("auc").alias("auc"),
    )
    return rollup_df.withColumn(
        "fold", F.coalesce(F.col("fold").cast("string"), F.lit("mean"))
    )


def _fold_aucs(scores_df: DataFrame, n_folds: int) -> DataFrame:
    """Return each learner's scored row count, per-fold AUCs and mean of the non-null AUCs.

    Folds are summed in a fixed order so that learners with equal AUCs tie exactly.
    """
    fold_aucs = [
        F.max(F.when(F.col("fold") == k, F.col("auc"))) for k in range(n_folds)
    ]
    auc_sum = sum(F.coalesce(auc, F.lit(0.0)) for auc in fold_aucs)
    return (
        roc_auc(scores_df, LABEL, "probability", ["learner_no", "fold"])
        .groupBy("learner_no")
        .agg(
            F.sum(F.col("n_positive") + F.col("n_negative")).alias("n_rows"),
            *(auc.alias(f"auc_fold_{k}") for k, auc in enumerate(fold_aucs)),
            F.try_divide(auc_sum, F.count("auc")).alias("mean_auc"),
        )
    )


def compare_learners(
    learners: Mapping[str, Learner],
    rows: DataFrame,
    seed: int,
    n_folds: int = SELECTION_FOLDS,
) -> DataFrame:
    """Rank named learners by mean AUC, rounded to four decimals, on the same unshuffled folds."""
    scores_df = out_of_fold_scores(
        list(learners.values()), rows, n_folds, seed, shuffle=False
    )
    rank = F.row_number().over(Window.orderBy(F.desc("mean_auc"), "model_name"))
    return (
        _fold_aucs(scores_df, n_folds)
        .select(F.lit(list(learners))[F.col("learner_no")].alias("model_name"), "*")
        .withColumn("mean_auc", F.bround("mean_auc", 4))
        .withColumn("model_rank", rank)
        .drop("learner_no")
    )


def draw_candidates(
    seed: int, grid: Mapping[str, Sequence] = SEARCH_GRID, n: int = SEARCH_CANDIDATES
) -> list[BoostingParams]:
    """Sample up to ``n`` hyperparameter combinations uniformly, without replacement."""
    candidates = [
        BoostingParams(**dict(zip(grid, values))) for values in product(*grid.values())
    ]
    return random.Random(seed).sample(candidates, min(n, len(candidates)))


def search(
    candidates: Sequence[BoostingParams],
    rows: DataFrame,
    seed: int,
    n_folds: int = SELECTION_FOLDS,
) -> tuple[DataFrame, BoostingParams]:
    """Cross-validate candidates; return their results and the parameters with the best mean AUC."""
    scores_df = out_of_fold_scores(candidates, rows, n_folds, seed)
    auc_df = materialize(
        _fold_aucs(scores_df, n_folds).withColumn(
            "candidate_no", F.col("learner_no") + 1
        )
    )
    best = auc_df.orderBy(F.desc("mean_auc"), "candidate_no").first()
    params_df = create_literal_table(
        rows.sparkSession,
        [
            (
                candidate_no,
                best.n_rows,
                *(getattr(candidate, name) for name in SEARCH_GRID),
            )
            for candidate_no, candidate in enumerate(candidates, 1)
        ],
        "candidate_no int, n_fit bigint, n_rounds int, max_depth int, "
        "learning_rate double, row_share double, feature_share double",
    )
    results_df = params_df.join(auc_df.drop("learner_no", "n_rows"), "candidate_no")
    is_best = F.col("candidate_no") == best.candidate_no
    return results_df.withColumn("is_best", is_best), candidates[best.learner_no]
