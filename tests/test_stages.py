"""Test cleaning, feature engineering and encoding against brute-force implementations."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.missing import columns_above_missing_pct, missing_counts
from riskloom.queries import cleaning, encoding, features
from riskloom.sources.outputs import read_splits
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def kept(awkward_dir):
    """Return each split's prepared table without the columns dropped during cleaning."""
    split_pdfs = {
        split: brute_force.prepared(awkward_dir, split) for split in ("train", "test")
    }
    dropped_columns = brute_force.dropped_columns(split_pdfs["train"])
    assert "r_emaildomain" in dropped_columns
    return {
        split: pdf.drop(columns=dropped_columns) for split, pdf in split_pdfs.items()
    }


@pytest.fixture
def in_stages_dir(monkeypatch, stages_dir):
    """Patch the scratch location so stage queries resume from completed stages."""
    for module in (features, encoding):
        monkeypatch.setattr(
            module, "scratch_location", lambda spark, purpose: stages_dir
        )


def stage_frames(spark, location):
    splits = read_splits(spark, location)._asdict().items()
    return {
        split: df.orderBy("transaction_id").toArrow().to_pandas()
        for split, df in splits
    }


def test_cleaning_summary_matches_reference(spark, awkward_dir, kept):
    expected_rows = []
    for split, pdf in kept.items():
        capped_pdf = brute_force.capped(pdf)
        for name, values in brute_force.filled(capped_pdf).items():
            n_capped = (pdf[name].notna() & (pdf[name] != capped_pdf[name])).sum()
            mean = None if values.dtype == object else values.mean()
            expected_rows.append((split, name, n_capped, pdf[name].isna().sum(), mean))
    actual_df = cleaning.clean_transactions(spark, awkward_dir)
    assert_same_rows(
        actual_df.toArrow(), pd.DataFrame(expected_rows, columns=actual_df.columns)
    )


def test_derived_features_and_pca_norm_match_reference(
    spark, awkward_dir, in_stages_dir, kept
):
    cleaned = {
        split: brute_force.filled(brute_force.capped(kept[split])) for split in kept
    }
    expected = pd.concat(
        brute_force.derived_features(pdf).assign(
            split_name=split,
            pca_norm=np.linalg.norm(
                brute_force.principal_components(cleaned["train"], pdf), axis=1
            ),
        )
        for split, pdf in cleaned.items()
    )
    assert_same_rows(features.engineer_features(spark, awkward_dir).toArrow(), expected)


@pytest.mark.parametrize("stage", ["prepared", "features", "encoded"])
def test_split_schemas_differ_only_by_label_column(spark, stages_dir, stage):
    train_df, test_df = read_splits(spark, f"{stages_dir}/{stage}")
    assert train_df.drop("is_fraud").dtypes == test_df.dtypes
    assert (train_df.count(), test_df.count()) == (400, 240)


def test_only_ratio_with_zero_divisor_has_nulls(spark, stages_dir):
    features_df = (
        read_splits(spark, f"{stages_dir}/features").stacked().drop("is_fraud")
    )
    columns_with_nulls = columns_above_missing_pct(missing_counts(features_df), 0)
    assert columns_with_nulls == ["new_transaction_amt_to_card1_ratio"]


def test_encoded_tables_and_summary_match_reference(
    spark, awkward_dir, stages_dir, in_stages_dir
):
    summary_df = encoding.encode_features(spark, awkward_dir)
    expected_rows = []
    feature_pdfs = stage_frames(spark, f"{stages_dir}/features")
    for split, encoded_pdf in stage_frames(spark, f"{stages_dir}/encoded").items():
        numeric_pdf = feature_pdfs[split].select_dtypes("number")
        pd.testing.assert_frame_equal(
            encoded_pdf.iloc[:, : numeric_pdf.shape[1]], numeric_pdf
        )
        expected = brute_force.encoded_columns(
            feature_pdfs["train"], feature_pdfs[split]
        )
        new_columns = encoded_pdf.columns[numeric_pdf.shape[1] :]
        for column, (*names, values) in zip(new_columns, expected, strict=True):
            assert list(encoded_pdf[column]) == values
            expected_rows.append((split, *names, np.mean(values)))
    assert_same_rows(
        summary_df.toArrow(), pd.DataFrame(expected_rows, columns=summary_df.columns)
    )
