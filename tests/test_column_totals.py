"""Test null counts and means of wide DataFrames, which are aggregated before unpivoting."""

import pytest

from riskloom.operators.missing import missing_counts
from riskloom.operators.summaries import column_means

COLUMN_NAMES = [f"x.{i}" for i in range(60)]


@pytest.fixture(scope="module")
def wide(spark):
    column_exprs = (
        f"nullif(id % {i + 1}, 0) AS `{name}`" for i, name in enumerate(COLUMN_NAMES)
    )
    return spark.range(200).selectExpr("nullif(id % 3, 2) AS kind", *column_exprs)


def test_grouped_null_counts_do_not_group_by_null_pattern(wide):
    counts_df = missing_counts(wide, COLUMN_NAMES, by=["kind"])
    pdf = wide.toPandas().fillna({"kind": -1}).set_index("kind")
    actual = (
        counts_df.fillna(-1).toPandas().set_index(["kind", "column_name"]).n_missing
    )
    assert actual.to_dict() == pdf.isna().groupby("kind").sum().stack().to_dict()
    assert "isnotnull(x." not in counts_df._jdf.queryExecution().analyzed().toString()


def test_means_skip_nulls(wide):
    means = dict(column_means(wide, COLUMN_NAMES).collect())
    assert means.pop(COLUMN_NAMES[0]) is None
    assert means == pytest.approx(wide.toPandas()[COLUMN_NAMES[1:]].mean().to_dict())


@pytest.mark.parametrize("report", [missing_counts, column_means])
def test_report_is_empty_for_no_rows_or_no_columns(wide, report):
    assert (
        report(wide.where("kind > 5"), COLUMN_NAMES[:2]).collect()
        == report(wide, []).collect()
        == []
    )
