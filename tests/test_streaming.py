"""The contribution store fed by batches, and stored tables as streams."""

import tempfile

from lectern.operators import upsert
from lectern.plans import inputs
from lectern.streaming import feed
from lectern.tables import read_table
from tests.conftest import spark_rows


def test_store_does_not_depend_on_batch_order(spark, odd):
    stored, lines = inputs.contributions(spark, odd), read_table(spark, odd, "contribution_feed")
    want = spark_rows(upsert.merge_feed(stored, lines))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed.init_store(stored, f"{work}/store")
    parts = [lines.where(f"pmod(xxhash64(file_name, line_no), 3) = {i}") for i in range(3)]
    for batch_id in (2, 0, 1, 0):  # one batch comes twice
        feed.merge_batch(parts[batch_id], f"{work}/store", batch_id)
    assert spark_rows(feed.read_store(spark, f"{work}/store")) == want
    feed.compact_store(spark, f"{work}/store", f"{work}/compact")
    feed.merge_batch(parts[1], f"{work}/compact", 1)
    assert spark_rows(feed.read_store(spark, f"{work}/compact")) == want


def test_late_line_does_not_beat_a_newer_one(spark):
    body = '{"id": "a", "reference": "1-1", "updatedAt": "2019-01-01 00:00:00", "title": "%s"}'
    lines = spark.sql(f"""SELECT 'f' AS file_name, n AS line_no, replace('{body}', '%s', t) AS body, at AS received_at
        FROM VALUES (1L, 'first', TIMESTAMP'2019-01-02'), (2L, 'second', TIMESTAMP'2019-01-03') AS v(n, t, at)""")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed.init_store(spark.createDataFrame([], upsert.CONTRIBUTION_SCHEMA), f"{work}/store")
    feed.merge_batch(lines.where("line_no = 2"), f"{work}/store", 0)
    feed.merge_batch(lines.where("line_no = 1"), f"{work}/store", 1)
    assert [r.title for r in feed.read_store(spark, f"{work}/store").collect()] == ["second"]


def test_stream_of_part_files_and_of_one_file(spark, sf01):
    stored = read_table(spark, sf01, "contributions")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored.repartition(3).write.parquet(f"{work}/contributions.parquet")
    for number, base in enumerate((work, sf01)):
        stream = feed.stream_table(spark, base, "contributions", stored.schema).select("id")
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/state{number}").trigger(
            availableNow=True).start(f"{work}/out{number}")
        query.awaitTermination()
        assert spark.read.parquet(f"{work}/out{number}").count() == stored.count()
