"""Test assembling the columns of a wide DataFrame into feature vectors."""

import numpy as np

from riskloom.models.training import AssembleFeatures, feature_names
from riskloom.operators.encoding import Frequencies

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_METHOD_BYTES = 8000


def test_assembly_after_lookups_stays_within_jit_limit_and_preserves_values(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    feature_exprs = (f"nullif((id + {i}) % 7, 3) / 3 AS x{i}" for i in range(170))
    wide_df = spark.range(40).selectExpr(
        "id AS transaction_id", "string(id % 3) AS mail", *feature_exprs
    )
    wide_df = wide_df.localCheckpoint()
    encoded_df = Frequencies.fit(wide_df, ["mail"], "transaction_id").transform(wide_df)
    assembled_df = AssembleFeatures(feature_names(encoded_df)).transform(encoded_df)
    codegen_stages = assembled_df._jdf.queryExecution().debug().codegenToSeq()
    method_sizes = [
        codegen_stages.apply(i)._3().maxMethodCodeSize()
        for i in range(codegen_stages.size())
    ]
    assert 0 < max(method_sizes) <= MAX_METHOD_BYTES
    expected = (
        encoded_df.toPandas().set_index("transaction_id").sort_index().fillna(-9999)
    )
    actual = [
        row.features.toArray() for row in assembled_df.sort("transaction_id").collect()
    ]
    np.testing.assert_array_equal(actual, expected.to_numpy(np.float32))
