"""Check that queries writing wide tables preserve all rows and make only the documented changes."""

import pandas as pd
import pytest

from riskloom.queries import cleaning, encoding, nulls, profiling, reduction
from riskloom.schema import V_COLUMNS
from tests import brute_force

SPLITS = ("train", "test")


@pytest.fixture
def run(spark, tiny_dir, tmp_path, monkeypatch):
    """Return a query runner that redirects output to the test's temporary directory."""

    def run_query(query):
        monkeypatch.setattr(
            f"{query.__module__}.scratch_location", lambda *_: str(tmp_path)
        )
        return query(spark, tiny_dir)

    return run_query


def read_sorted_by_id(path):
    return pd.read_parquet(path).sort_values("transaction_id", ignore_index=True)


def test_drop_sparse_columns_preserves_other_columns(run, tiny_dir, tmp_path):
    dropped_columns = [
        row.column_name
        for row in run(nulls.drop_sparse_columns).collect()
        if row.dropped
    ]
    assert "dist2" in dropped_columns
    for split in SPLITS:
        expected = brute_force.joined(tiny_dir, split).drop(columns=dropped_columns)
        pd.testing.assert_frame_equal(
            read_sorted_by_id(tmp_path / "v000001" / split), expected
        )


def test_missing_flags_are_appended_to_original_columns(run, tiny_dir, tmp_path):
    run(nulls.missing_flags)
    train_pdf = brute_force.joined(tiny_dir, "train")
    flags_pdf = (
        train_pdf.isna()
        .loc[:, train_pdf.isna().any()]
        .astype("int32")
        .add_suffix("_na_flag")
    )
    pd.testing.assert_frame_equal(
        read_sorted_by_id(tmp_path / "v000001"), train_pdf.join(flags_pdf)
    )


def test_cap_outliers_uses_per_split_fences(run, tiny_dir, tmp_path):
    run(cleaning.cap_outliers)
    for split in SPLITS:
        expected = brute_force.capped(brute_force.joined(tiny_dir, split))
        pd.testing.assert_frame_equal(
            read_sorted_by_id(tmp_path / "v000001" / split), expected, rtol=1e-9
        )


def test_pca_drops_v_columns_and_appends_components(run, tiny_dir, tmp_path):
    run(reduction.pca_project)
    for split in SPLITS:
        output_pdf = read_sorted_by_id(tmp_path / "v000001" / split)
        passthrough_pdf = read_sorted_by_id(
            f"{tiny_dir}/{split}_transaction.parquet"
        ).drop(columns=V_COLUMNS)
        pd.testing.assert_frame_equal(output_pdf.iloc[:, :-32], passthrough_pdf)
        assert list(output_pdf.columns[-32:]) == [
            f"pca_v_{number}" for number in range(1, 33)
        ]


def test_feature_vectors_match_reported_feature_order(run, tiny_dir, tmp_path):
    report_df = run(encoding.assemble_features)
    positions = dict(report_df.select("feature_name", "feature_position").collect())
    for split in SPLITS:
        output_pdf = read_sorted_by_id(tmp_path / "v000001" / split)
        source_pdf = brute_force.joined(tiny_dir, split)
        assert ("is_fraud" in output_pdf) == (split == "train")
        assert set(output_pdf.features.map(len)) == {len(positions)}
        assert list(output_pdf.features.str[positions["addr1"]]) == list(
            source_pdf.addr1.fillna(-9999)
        )


def test_profile_transactions_writes_all_four_reports(run, tmp_path):
    roles = run(profiling.profile_transactions).toPandas()
    reports = {
        path.name: pd.read_parquet(path) for path in tmp_path.glob("v000001/[a-z]*")
    }
    assert len(reports["columns"]) == 434
    assert reports["class_balance"].n_rows.sum() == 400
    assert (
        len(reports["levels"])
        == roles.n_distinct[roles.role.str.endswith("categorical")].sum()
    )
    assert len(reports["percentiles"]) == roles.role.str.startswith("numeric").sum()
