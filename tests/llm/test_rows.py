"""Tests for bounded stratified sampling of ids on heavily skewed data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchledger.llm.rows import sample_ids


@pytest.mark.parametrize("most", [1, 40])
def test_sample_size_per_stratum_is_unaffected_by_duplicate_ids(spark, most):
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id < 3000 THEN id WHEN id < 40000 THEN 7 END AS doc_id",
        "IF(id < 5, 'scarce', 'plentiful') AS kind",
    )
    sample = sample_ids(df, most, F.col("kind"), "test").collect()
    assert Counter(row.stratum for row in set(sample)) == {
        "scarce": min(most, 5),
        "plentiful": most,
    }
    assert None not in {row.doc_id for row in sample}
    assert set(
        sample_ids(df.repartition(3), most, F.col("kind"), "test").collect()
    ) == set(sample)
