"""Predefined reports on the ``documents`` table of a data directory, one per operator."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.exact_dedup import mark_exact_duplicates
from riskloom.llm.language_id import identify_languages, train_dictionaries
from riskloom.llm.language_model import score_texts, train_language_model
from riskloom.llm.license_rules import BASE_RULES
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import round_robin_weights, sample_mix
from riskloom.llm.near_dedup import mark_near_duplicates
from riskloom.llm.packing import tokenize_and_split, pack_pieces
from riskloom.llm.passage_dedup import remove_repeated_passages
from riskloom.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, evaluate_quality
from riskloom.llm.toxicity import score_toxicity, train_toxicity_model

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the fold held out from training. Null ids are always held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == fold, F.lit(True)).alias("held_out")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, plus match counts and positions for the three base rules."""
    base_matches = F.filter(
        "detections", lambda detection: detection.rule_no < len(BASE_RULES)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "licenses")).alias("labels"),
        F.col("confidence").alias("score"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and if it is kept."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return evaluate_quality(read_documents(spark, data_dir), measures=measures).select(
        "doc_id",
        *measures,
        ((F.col("n_words") < MIN_WORDS) | is_repetitive).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which member is kept."""
    marked_df = mark_exact_duplicates(read_documents(spark, data_dir))
    return marked_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum instead of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(
        tokenize_and_split(docs, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how all documents are packed into sequences of 2,048 tokens."""
    return packing_layout(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under a trigram model trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on ``labels`` for 4/5 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores_df = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scores_df.select("doc_id", held_out, "score", predicted)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group. The member with the smallest id is kept."""
    marked_df = mark_near_duplicates(read_documents(spark, data_dir))
    return marked_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages, and a hash of the remainder."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries trained on 3/4 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    return identify_languages(docs, train_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out,
        F.col("best_lang").alias("lang_pred"),
        "score",
        "accepted_lang",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    mix_df = sample_mix(
        read_documents(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )
