import pyarrow as pa
import pytest

from lineworks.llm import jaccard_join, suffix_dedup, workers


def batch_sizes(batches):
    for batch in batches:
        yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])


@pytest.mark.parametrize("module", [jaccard_join, suffix_dedup])
def test_long_texts_reach_workers_in_small_batches(spark, module):
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat(cast(id % 10 as string), 5000) as text")
    sizes = [r["size"] for r in module._stored(texts.mapInArrow(batch_sizes, "size long"), "batch-sizes").collect()]
    assert sum(sizes) >= 15_000_000
    assert max(sizes) <= 1.5 * workers.BATCH_BYTES
    assert spark.conf.get(workers.BATCH_LIMIT, None) is None


def test_a_limit_of_the_session_stays(spark):
    spark.conf.set(workers.BATCH_LIMIT, "1m")
    try:
        with workers.small_batches(spark):
            assert spark.conf.get(workers.BATCH_LIMIT) == "1m"
        assert spark.conf.get(workers.BATCH_LIMIT) == "1m"
    finally:
        spark.conf.unset(workers.BATCH_LIMIT)
