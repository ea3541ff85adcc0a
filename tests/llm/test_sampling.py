import pytest
from pyspark.sql import functions as F

from statmill.llm.sampling import sample_by_hash


@pytest.mark.parametrize("n_rows", [0, 7, 100_000])
def test_sample_by_hash_matches_order_by_limit(spark, n_rows):
    df = spark.range(n_rows)
    hash_col = F.xxhash64("id")
    assert (
        sample_by_hash(df, hash_col, 50).collect()
        == df.orderBy(hash_col).limit(50).collect()
    )
