"""Streaming loads of the contribution feed.

Files of raw feed lines land in a folder; each micro-batch is parsed,
unusable lines are quarantined, and documents are either appended (the
parsed-document table) or added as versions to the contribution store, whose
readers choose the winning version of every id.  Every batch writes only into
its own ``batch_id`` partition, so a batch retried after a failure replaces its
own partial output, and the stream checkpoint guarantees no line is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lectern.functions.json import CONTRIBUTION_COLUMNS
from lectern.operators import upsert
from lectern.plans import store
from lectern.session import bounded_broadcast
from lectern.sources import feed as feed_source
from lectern.tables import table_path

FEED_SCHEMA = "file_name string, line_no bigint, body string, received_at timestamp"
BATCH_PARTITION = "batch_id"
# Partition of the rows that a store starts from.
BASE_BATCH = -1
VERSION_SCHEMA = (f"{upsert.CONTRIBUTION_SCHEMA}, from_feed boolean, received_at timestamp, "
                  "file_name string, line_no bigint, position int")


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """A stored table as a stream, whether it is a folder of part files or a single file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    status = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path)
    if status.isDirectory():
        return read_stream(spark, table_path(base, name), schema)
    # Streams read folders only, so a single file is picked from its folder by name.
    return read_stream(spark, base, schema, file_glob=path.getName())


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH_PARTITION, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_PARTITION).parquet(path))


def start_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_feed_load(stream: DataFrame, documents_path: str, quarantine_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Parse every arriving line into the parsed-document table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(feed_source.parsed_documents(batch), documents_path, batch_id)
        write_batch(feed_source.quarantine(batch), quarantine_path, batch_id)
        batch.unpersist()

    return start_batches(stream, handle, checkpoint, available_now)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {BATCH_PARTITION} bigint").parquet(path).drop(BATCH_PARTITION)


def init_store(stored: DataFrame, store_path: str) -> None:
    """Start a contribution store from stored rows."""
    none = stored.sparkSession.createDataFrame([], VERSION_SCHEMA)
    write_batch(upsert.winning_versions(stored, none), store_path, BASE_BATCH)


def _winners(spark: SparkSession, store_path: str) -> DataFrame:
    versions = read_batches(spark, store_path, VERSION_SCHEMA)
    return upsert.winning_versions(versions.where(~F.col("from_feed")), versions.where("from_feed"))


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """One row per id: the winning version, in whatever order the batches arrived."""
    return _winners(spark, store_path).select(*CONTRIBUTION_COLUMNS)


def compact_store(spark: SparkSession, store_path: str, new_path: str) -> None:
    """Write only the winning versions to a new store folder.

    Stop the stream first.  Once this returns the new folder is complete, and
    the stream can go on there with the checkpoint it had; the old folder stays
    as it is.
    """
    write_batch(_winners(spark, store_path), new_path, BASE_BATCH)


def merge_batch(lines: DataFrame, store_path: str, batch_id: int) -> None:
    """Add the documents of one batch of feed lines to the store; nothing else is rewritten."""
    docs = upsert.feed_as_contributions(feed_source.feed_documents(lines))
    write_batch(docs.withColumn("from_feed", F.lit(True)), store_path, batch_id)


def start_feed_merge(stream: DataFrame, store_path: str, quarantine_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the contribution store current as feed lines arrive."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(feed_source.quarantine(batch), quarantine_path, batch_id)
        merge_batch(batch, store_path, batch_id)
        batch.unpersist()

    return start_batches(stream, handle, checkpoint, available_now)


def district_keys(documents: DataFrame, links: DataFrame) -> DataFrame:
    """(district, kind, value) keys whose distinct count makes the district totals."""
    matched = documents.join(links, F.col("author_zip_code") == F.col("code_postal"))
    authors = matched.filter(F.col("author_id").isNotNull()).select(
        "dep", "circo", F.lit("author").alias("kind"), F.col("author_id").alias("value"))
    contribs = matched.filter(F.col("id").isNotNull()).select(
        "dep", "circo", F.lit("contrib").alias("kind"), F.col("id").alias("value"))
    return authors.unionByName(contribs)


def start_district_counts(stored_stream: DataFrame, feed_stream: DataFrame, bridge_rows: DataFrame,
                          result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Live distinct authors and contributions per district.

    Stored rows and valid feed documents flow through one deduplication on
    (district, kind, value) held in the checkpointed state store, then a
    count per district.  Each batch writes the complete counts as the next
    version of the result table, so readers (``store.read_stored``) always find
    a complete one.
    """
    links = bounded_broadcast(bridge_rows.select("dep", "circo", "code_postal").distinct())
    feed_docs = feed_source.feed_documents(feed_stream).select("id", "author_id", "author_zip_code")
    stored = stored_stream.select("id", "author_id", "author_zip_code")
    keys = district_keys(stored.unionByName(feed_docs), links).dropDuplicates(["dep", "circo", "kind", "value"])
    counts = keys.groupBy("dep", "circo").agg(
        F.sum(F.when(F.col("kind") == "author", 1).otherwise(0)).cast("bigint").alias("authors"),
        F.sum(F.when(F.col("kind") == "contrib", 1).otherwise(0)).cast("bigint").alias("contribs"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_table(batch, result_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
