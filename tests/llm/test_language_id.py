"""Test language identification on held-out texts, including rejected predictions."""

from collections import Counter

import pytest

from riskloom.errors import DataQualityError
from riskloom.llm.language_id import identify_languages, train_dictionaries
from riskloom.llm.queries import languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    row_multiset,
    corpus,
    generate_text,
)

LABELLED_ROWS = [
    (i, generate_text(i, 80, lang), lang) for i, lang in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(
        corpus(spark, [*LABELLED_ROWS, *EDGE_CASE_ROWS, (99, None, "en")])
    )


def test_identification_uses_full_text_and_ignores_case(spark, dictionaries):
    labelled_texts = [
        ("de", generate_text(100, 30, "de").upper()),
        ("es", " | ".join(generate_text(101, 30, "es").split())),
        ("es", f"{generate_text(102, 3_000, 'de')} {generate_text(103, 30_000, 'es')}"),
        ("en", generate_text(104, 12)),
    ]
    docs_df = corpus(spark, [(i, text) for i, (_, text) in enumerate(labelled_texts)])
    predictions = identify_languages(docs_df, dictionaries).orderBy("doc_id").collect()
    assert [row.accepted_lang for row in predictions] == [
        lang for lang, _ in labelled_texts
    ]


def test_only_texts_without_letters_are_undetermined(spark, dictionaries):
    rows = [*EDGE_CASE_ROWS, (1, "12 ½ ² _ -- 😀"), (2, "日")]
    predictions_df = identify_languages(corpus(spark, rows), dictionaries)
    assert row_multiset(
        predictions_df.selectExpr(
            "doc_id", "best_lang = 'und'", "score BETWEEN 0 AND 1"
        )
    ) == Counter(
        (doc_id, not any(map(str.isalpha, text or "")), True) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("names", "expected"),
    [(["b", "a"], ("a", "und")), (["a"], ("a", "a")), ([], ("und", "und"))],
)
def test_rejects_ties_and_accepts_single_candidate(
    spark, dictionaries, names, expected
):
    identical_dictionaries = dict.fromkeys(names, dictionaries["en"])
    predictions_df = identify_languages(
        corpus(spark, [(1, generate_text(1, 50))]), identical_dictionaries
    )
    assert row_multiset(predictions_df, "best_lang", "accepted_lang") == {expected: 1}


def test_dictionaries_are_bounded_and_deterministic(spark):
    rows = [*LABELLED_ROWS, (99, "123", "xx")]
    trained = [
        train_dictionaries(corpus(spark, rows, n_partitions), 5, 300)
        for n_partitions in (1, 4)
    ]
    assert trained[0] == trained[1] and max(map(len, trained[0].values())) <= 300
    assert identify_languages(corpus(spark, rows), trained[0]).count() == len(rows)
    with pytest.raises(DataQualityError):
        train_dictionaries(corpus(spark, rows), max_languages=3)


def test_held_out_accuracy_on_sample_data(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    predictions_df = (
        languages(spark, small_dir).where("held_out").join(docs_df, "doc_id").toPandas()
    )
    assert (predictions_df.lang_pred == predictions_df.lang).mean() >= 0.98
