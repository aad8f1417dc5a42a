"""Run all four stages, from the input tables to the score file, as one restartable job."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.models.learners import DEEP_BOOSTING, DEFAULT_SEED, Learner
from riskloom.plans.derived import COMMERCIAL_DOMAINS
from riskloom.plans.encode import encode_features
from riskloom.plans.features import engineer_features
from riskloom.plans.prepare import prepare
from riskloom.plans.train import train_and_score
from riskloom.sources.inputs import input_fingerprint
from riskloom.sources.outputs import current_version, is_published_with_recipe

log = logging.getLogger(__name__)

STAGES = ("prepared", "features", "encoded", "scores")


def run_stages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    learner: Learner = DEEP_BOOSTING,
    seed: int = DEFAULT_SEED,
    commercial_domains: Sequence[str] = COMMERCIAL_DOMAINS,
    stop_after: str = "scores",
) -> str:
    """Run the stages through ``stop_after`` and return that stage's output location.

    Each stage reads the previous stage's output and publishes to ``<work_dir>/<stage>``. A stage
    is skipped if it already completed with the same input version and settings, so a restart
    reruns only incomplete or stale stages. The input tables are versioned by a fingerprint of
    their files, so modifying them in place invalidates every stage.
    """
    jobs = [
        (prepare, {}),
        (engineer_features, {"commercial_domains": list(commercial_domains)}),
        (encode_features, {}),
        (train_and_score, {"learner": learner, "seed": seed}),
    ]
    source = data_dir
    source_version = f"{data_dir} ({input_fingerprint(spark, data_dir)})"
    for stage, (job, settings) in zip(STAGES[: STAGES.index(stop_after) + 1], jobs):
        output = f"{work_dir}/{stage}"
        recipe = f"from {source_version} with {settings}"
        if is_published_with_recipe(spark, output, recipe):
            log.info("stage %s is already finished", stage)
        else:
            log.info("running stage %s", stage)
            job(spark, source, output, recipe, **settings)
        source = output
        source_version = current_version(spark, output)
    return source
