"""Stage 4: tune, evaluate and apply gradient-boosted trees on the encoded tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.diagnostics import loss_curve, top_features
from riskloom.models.learners import (
    BASE_LEARNERS,
    DEEP_BOOSTING,
    DEFAULT_SEED,
    BoostingParams,
    Learner,
)
from riskloom.models.training import AssembleFeatures, feature_names, fit, score
from riskloom.models.validation import (
    SEARCH_GRID,
    compare_learners,
    cross_validate,
    draw_candidates,
    score_metrics,
    search,
)
from riskloom.operators.columns import create_literal_table, union_all
from riskloom.operators.metrics import classification_report
from riskloom.operators.sampling import FIT, SUBSET, VALID, with_holdout
from riskloom.schema import KEY, LABEL
from riskloom.session import run_concurrently
from riskloom.sources.csv_tables import write_scores
from riskloom.sources.outputs import read_splits, read_table, write_tables
from riskloom.sources.scratch import materialize, materialize_vectors
from riskloom.splits import Splits

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = "section string, item_no int, item string, value double"


class Holdout(NamedTuple):
    """Assembled train rows with a random 25% held out for validation, and their feature names."""

    rows: DataFrame
    feature_names: list[str]
    seed: int

    @classmethod
    def of(cls, encoded_train: DataFrame, seed: int = DEFAULT_SEED) -> "Holdout":
        """Assemble feature vectors and assign each row to the training or validation subset."""
        feature_columns = feature_names(encoded_train)
        df = with_holdout(
            AssembleFeatures(feature_columns).transform(encoded_train), KEY, seed
        )
        return cls(materialize_vectors(df), feature_columns, seed)

    @property
    def fit_rows(self) -> DataFrame:
        """The training subset."""
        return self.rows.filter(F.col(SUBSET) == FIT)

    @property
    def valid_rows(self) -> DataFrame:
        """The held-out validation subset."""
        return self.rows.filter(F.col(SUBSET) == VALID)

    def fit(self, learner: Learner) -> Model:
        """Fit a model on the training subset only."""
        return fit(learner, self.fit_rows, self.seed)

    def scores(self, model: Model) -> DataFrame:
        """Return the model's probability and prediction for every row, with its label and subset."""
        return score(model, self.rows, [KEY, LABEL, SUBSET])


def compare_on_holdout(
    holdout: Holdout, learners: Mapping[str, Learner], output: str
) -> dict[str, DataFrame]:
    """Publish each learner's ``settings``, and its ``metrics`` and ``classes`` on both subsets."""
    spark = holdout.rows.sparkSession
    group_columns = ["model_name", SUBSET]

    def fit_and_score(name: str) -> DataFrame:
        scores = holdout.scores(holdout.fit(learners[name]))
        return materialize(scores.withColumn("model_name", F.lit(name)))

    scores = union_all(
        run_concurrently(spark, [partial(fit_and_score, name) for name in learners])
    )
    metrics = materialize(score_metrics(scores, group_columns))
    settings = [(name, repr(learner)) for name, learner in learners.items()]
    log.info("compared %s", settings)
    reports = {
        "settings": create_literal_table(
            spark, settings, "model_name string, settings string"
        ),
        "metrics": metrics,
        "classes": classification_report(metrics, group_columns),
    }
    return write_tables(reports, output)


def _score_test(encoded: Splits, learner: Learner, seed: int) -> DataFrame:
    """Fit a model on all labelled rows and score the test split."""
    assembled = encoded.map(AssembleFeatures(feature_names(encoded.train)).transform)
    return score(fit(learner, assembled.train, seed), assembled.test, [KEY])


def train_and_score(
    spark: SparkSession,
    source: str,
    output: str,
    recipe: str = "",
    learner: Learner = DEEP_BOOSTING,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a model on the encoded train table at ``source`` and publish the test score file."""
    encoded = read_splits(spark, source)
    return write_scores(
        _score_test(encoded, learner, seed), output, encoded.test.count(), recipe
    )


def _evaluate_boosting(
    holdout: Holdout, settings: BoostingParams
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Evaluate one set of hyperparameters; return the reports and the scores for both subsets."""
    spark = holdout.rows.sparkSession
    cv_metrics, model = run_concurrently(
        spark,
        [
            lambda: cross_validate(settings, holdout.fit_rows, holdout.seed),
            lambda: holdout.fit(settings),
        ],
    )
    scores = materialize(holdout.scores(model))
    metrics = materialize(score_metrics(scores, [SUBSET]))
    reports = {
        "cross_validation": cv_metrics,
        "holdout_metrics": metrics,
        "holdout_classes": classification_report(metrics, [SUBSET]),
        "top_features": top_features(spark, model, holdout.feature_names),
        "loss_curve": loss_curve(model, holdout.fit_rows, holdout.valid_rows),
    }
    return reports, scores


def report_baselines(
    spark: SparkSession,
    source: str,
    output: str,
    learners: Mapping[str, Learner] = BASE_LEARNERS,
    untuned: BoostingParams = DEEP_BOOSTING,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Publish the baselines for tuning: a ranking of learners and the untuned model's reports."""
    holdout = Holdout.of(read_splits(spark, source).train, seed)
    reports, _ = _evaluate_boosting(holdout, untuned)
    ranking = compare_learners(learners, holdout.rows, seed)
    return write_tables({"ranking": ranking, **reports}, output)


def tune_train_and_score(
    spark: SparkSession,
    source: str,
    output: str,
    candidates: Sequence[BoostingParams] | None = None,
    seed: int = DEFAULT_SEED,
) -> Splits:
    """Tune the boosting hyperparameters, evaluate the best set, and use it to score the test split.

    Publishes ``<output>/reports`` and the score file ``<output>/scores``. Returns scores for both
    splits: train scores come from a model fitted without the validation subset, and test scores
    from a model refitted on all labelled rows.
    """
    encoded = read_splits(spark, source)
    holdout = Holdout.of(encoded.train, seed)
    results, best_params = search(
        candidates or draw_candidates(seed), holdout.fit_rows, seed
    )
    log.info("best settings: %s", best_params)
    (reports, train_scores), test_scores = run_concurrently(
        spark,
        [
            lambda: _evaluate_boosting(holdout, best_params),
            lambda: _score_test(encoded, best_params, seed),
        ],
    )
    reports |= {"search": results, "best_settings": results.filter("is_best")}
    write_tables(reports, f"{output}/reports")
    return Splits(
        train_scores,
        write_scores(test_scores, f"{output}/scores", encoded.test.count()),
    )


def _summary(settings: BoostingParams, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return a model's hyperparameters and main results as ``(section, item_no, item, value)``."""

    def unpivot_metrics(
        section: str, df: DataFrame, metric_names: Sequence[str]
    ) -> DataFrame:
        entries = (
            F.struct(
                F.lit(item_no),
                F.lit(metric),
                F.col(metric).cast("double").alias("value"),
            )
            for item_no, metric in enumerate(metric_names, 1)
        )
        return df.select(F.lit(section), F.inline(F.array(*entries)))

    cv_means = reports["cross_validation"].filter(F.col("fold") == "mean")
    validation_metrics = reports["holdout_metrics"].filter(F.col(SUBSET) == VALID)
    param_rows = [
        ("setting", item_no, name, float(getattr(settings, name)))
        for item_no, name in enumerate(SEARCH_GRID, 1)
    ]
    return union_all(
        [
            create_literal_table(
                validation_metrics.sparkSession, param_rows, _SUMMARY_SCHEMA
            ),
            unpivot_metrics("cv", cv_means, ["accuracy", "f1", "auc"]),
            unpivot_metrics(
                VALID, validation_metrics, ["recall_score", "f1_score", "auc"]
            ),
            reports["top_features"].select(F.lit("importance"), "*"),
        ]
    )


def report_tuning_gain(
    holdout: Holdout,
    output: str,
    candidates: Sequence[BoostingParams] | None = None,
    untuned: BoostingParams = DEEP_BOOSTING,
) -> dict[str, DataFrame]:
    """Publish the ``search`` results and a ``gain`` table comparing the tuned and untuned models."""
    seed = holdout.seed
    results, best_params = search(
        candidates or draw_candidates(seed), holdout.fit_rows, seed
    )

    def summarize(name: str, settings: BoostingParams) -> DataFrame:
        reports, _ = _evaluate_boosting(holdout, settings)
        return _summary(settings, reports).select(F.lit(name).alias("model_name"), "*")

    jobs = [
        partial(summarize, "untuned", untuned),
        partial(summarize, "tuned", best_params),
    ]
    gain = union_all(run_concurrently(holdout.rows.sparkSession, jobs))
    return write_tables({"search": results, "gain": gain}, output)


def read_best_settings(spark: SparkSession, location: str) -> BoostingParams:
    """Read the best hyperparameters from the ``tune_train_and_score`` output at ``location``."""
    best_row = (
        read_table(spark, f"{location}/reports", "best_settings")
        .select(*SEARCH_GRID)
        .first()
    )
    return BoostingParams(**best_row.asDict())
