"""Fit and persist a pipeline that scores new payments without the training data.

A scorer is a ``PipelineModel`` that takes joined payments. Its outlier fences, PCA components,
group aggregates, category levels and frequencies are all fitted on train, so a score does not
depend on the other payments in the batch, apart from the optional gap to the previous row.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.learners import DEEP_BOOSTING, DEFAULT_SEED, Learner
from riskloom.models.training import AssembleFeatures, feature_names, fit, score
from riskloom.operators.checks import RequireTypes, check_unique_key
from riskloom.operators.columns import columns_matching, text_columns, exclude_columns
from riskloom.operators.components import pack_block
from riskloom.operators.encoding import Frequencies, OneHot
from riskloom.operators.steps import FittedStep
from riskloom.plans.clean import CleaningSteps, fit_cleaning, fit_payment_cleaning
from riskloom.plans.derived import (
    COMMERCIAL_DOMAINS,
    DerivedFeatures,
    select_source_columns,
)
from riskloom.plans.features import V_COLUMN_PATTERN, fit_v_components
from riskloom.plans.prepare import with_day_and_hour
from riskloom.schema import KEY, LABEL
from riskloom.session import run_concurrently
from riskloom.sources.csv_tables import write_scores
from riskloom.sources.inputs import Payments, spread
from riskloom.sources.outputs import current_version, new_version
from riskloom.sources.scratch import materialize, materialize_columnar


def prepare_payments(payments: Payments) -> DataFrame:
    """Check key uniqueness, join identity data, add day and hour, and materialize for reuse."""
    check_unique_key(payments._asdict(), KEY)
    return materialize_columnar(with_day_and_hour(payments.spread().joined()))


def _fit_post_cleaning_steps(
    cleaning: CleaningSteps,
    stored_df: DataFrame,
    prepare: Callable[[Callable[[DataFrame], DataFrame]], DataFrame],
    commercial_domains: Sequence[str],
    with_gap: bool,
) -> tuple[list[FittedStep], DataFrame]:
    """Fit the steps that follow cleaning, using ``stored_df`` to fit PCA.

    ``prepare`` builds the prepared table, applying a transform to ``stored_df`` before any join
    so that the vN columns are shuffled as a single array. Full rows are read only once. They are
    joined to their aggregates first, so the shuffle from any upstream join on the key is reused.
    """
    v_columns = columns_matching(
        exclude_columns(stored_df.columns, cleaning.dropping.columns), V_COLUMN_PATTERN
    )
    prepared = prepare(lambda df: df)

    def fit_derived() -> tuple[DerivedFeatures, DataFrame]:
        source_df = materialize_columnar(
            select_source_columns(cleaning.transform(prepared))
        )
        step = DerivedFeatures.fit(source_df, commercial_domains, with_gap)
        packed = prepare(
            lambda df: pack_block(cleaning.cap_and_fill(df, v_columns), v_columns)
        )
        return step, step.join_shuffled_figures(packed, source_df)

    pca, (derived, joined) = run_concurrently(
        prepared.sparkSession,
        [
            lambda: fit_v_components(
                cleaning.cap_and_fill(stored_df.select(v_columns), v_columns)
            ),
            fit_derived,
        ],
    )
    reduced = pca.transform_packed(cleaning.transform(joined))
    features = materialize_columnar(derived.complete(reduced))
    one_hot = OneHot.fit(features)
    frequencies = Frequencies.fit(
        features, exclude_columns(text_columns(features), one_hot.columns), KEY
    )
    schema_check = RequireTypes(dict(prepared.drop(LABEL).dtypes))
    steps = [schema_check, *cleaning, pca, derived, one_hot, frequencies]
    return steps, frequencies.transform(one_hot.transform(features))


def fit_encoding_steps(
    prepared: DataFrame, commercial_domains: Sequence[str], with_gap: bool = True
) -> tuple[list[FittedStep], DataFrame]:
    """Fit the preprocessing steps on prepared payments; return them and the encoded table.

    The encoded table matches the train output of the first three stages.
    """
    cleaning = fit_cleaning(prepared)
    return _fit_post_cleaning_steps(
        cleaning, prepared, prepared.transform, commercial_domains, with_gap
    )


def fit_payment_steps(
    train: Payments, commercial_domains: Sequence[str], with_gap: bool = True
) -> tuple[list[FittedStep], DataFrame]:
    """Fit the preprocessing steps without materializing the prepared table.

    Equivalent to calling ``fit_encoding_steps`` on the result of ``prepare_payments``.
    """
    check_unique_key(train._asdict(), KEY)
    train_with_time = train._replace(transactions=with_day_and_hour(train.transactions))
    cleaning = fit_payment_cleaning(train_with_time)

    def prepare(transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        transformed = spread(transform(train.transactions), source=train.transactions)
        return with_day_and_hour(Payments(transformed, train.identity).joined())

    return _fit_post_cleaning_steps(
        cleaning, train.transactions, prepare, commercial_domains, with_gap
    )


def fit_scorer(
    train: Payments,
    learner: Learner = DEEP_BOOSTING,
    seed: int = DEFAULT_SEED,
    commercial_domains: Sequence[str] = COMMERCIAL_DOMAINS,
    with_gap: bool = True,
) -> PipelineModel:
    """Fit preprocessing and a model on all labelled payments. Disable ``with_gap`` for streaming."""
    steps, encoded = fit_payment_steps(train, commercial_domains, with_gap)
    assembler = AssembleFeatures(feature_names(encoded))
    return PipelineModel(
        [*steps, assembler, fit(learner, assembler.transform(encoded), seed)]
    )


def save_scorer(spark: SparkSession, scorer: PipelineModel, location: str) -> None:
    """Publish a scorer, including its fitted preprocessing state, as a new version."""
    with new_version(spark, location) as version_dir:
        scorer.write().session(spark).save(version_dir)


def load_scorer(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest scorer published at ``location``."""
    return PipelineModel.read().session(spark).load(current_version(spark, location))


def uses_previous_row(scorer: PipelineModel) -> bool:
    """Return whether the scorer's features include the gap to the previous row."""
    return any(
        isinstance(step, DerivedFeatures) and step.with_gap for step in scorer.stages
    )


def score_payments(scorer: PipelineModel, payments: Payments, output: str) -> DataFrame:
    """Publish a score file for new payments; return their probabilities and predictions."""
    check_unique_key(payments._asdict(), KEY)
    scores = materialize(
        score(scorer, with_day_and_hour(payments.spread().joined()), [KEY])
    )
    write_scores(scores, output, payments.transactions.count())
    return scores
