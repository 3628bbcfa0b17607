import pyarrow as pa

from plymill.llm.rows import BATCH_SETTING, map_rows, prefer_small_batches


def max_batch_size(session):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    prefer_small_batches(session)
    texts_df = session.range(0, 100, 1, 1).selectExpr("repeat('x', 100000) AS text")
    return max(
        row.size
        for row in texts_df.mapInArrow(get_batch_sizes, "size bigint").collect()
    )


def test_limits_arrow_batch_size_for_long_texts(spark):
    assert max_batch_size(spark.newSession()) < 1_500_000


def test_respects_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "32m")
    assert max_batch_size(session) >= 10_000_000


def test_map_rows_processes_all_rows_in_order(spark):
    squares_df = map_rows(spark.range(0, 700, 1, 1), lambda x: (x**2,), "square bigint")
    assert [row.square for row in squares_df.collect()] == [x**2 for x in range(700)]
