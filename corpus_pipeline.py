"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema. The quality rules filter out null and empty texts, exact deduplication removes duplicate
rows, and an empty corpus produces an empty result. See the operator modules for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.exact_dedup import drop_exact_copies
from riskloom.llm.frames import checkpoint_to_storage
from riskloom.llm.mixing import apply_mix, round_robin_weights, sample_mix
from riskloom.llm.near_dedup import drop_near_copies
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.queries import SOURCE_WEIGHTS, packing_layout, read_documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target."""
    return apply_mix(docs, sample_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed position of each document piece. Documents sampled twice appear twice."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
