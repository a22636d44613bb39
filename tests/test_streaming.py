from pyspark.sql import types as T

from strata.session import run_folder
from strata.streaming.dedup import first_seen_in_batch, init_state

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("seq", T.LongType()),
                       T.StructField("v", T.StringType())])


def _keys(df):
    return sorted((r.k, r.seq) for r in df.collect())


def test_first_seen_across_batches_and_replay(spark):
    state = run_folder(spark, "test-dedup")
    init_state(spark, state, SCHEMA)
    b0 = spark.createDataFrame([("a", 5, "x"), ("a", 2, "y"), ("b", 3, "z")] + [("hot", i, "h") for i in range(50)],
                               SCHEMA)
    b1 = spark.createDataFrame([("a", 1, "late"), ("c", 4, "w"), ("hot", 99, "h")], SCHEMA)
    first0 = _keys(first_seen_in_batch(b0, 0, ["k"], ["seq"], state))
    assert first0 == [("a", 2), ("b", 3), ("hot", 0)]
    # A key seen in an earlier batch is discarded, even with a smaller sequence.
    assert _keys(first_seen_in_batch(b1, 1, ["k"], ["seq"], state)) == [("c", 4)]
    # Replaying batch 0 after batch 1 gives the same rows again.
    assert _keys(first_seen_in_batch(b0, 0, ["k"], ["seq"], state)) == first0
    assert _keys(first_seen_in_batch(b1, 1, ["k"], ["seq"], state)) == [("c", 4)]


def test_scale_settings_grow_with_input():
    from strata.session import scale_settings

    small = scale_settings(10 * 1024 ** 2, cores=8)
    big = scale_settings(100 * 1024 ** 4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
