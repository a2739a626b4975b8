"""Writers and readers of stored results.

A table is replaced by writing its next version beside the present one, so
readers always find a complete table; the ledger is appended per run with
dynamic partition overwrite, so a retried run replaces only its own rows;
packs are written compressed, one folder per recipient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_PARTITION = "run_id"
PACK_PARTITION = "recipient"


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Number of every version under ``path``, and whether it is complete."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return {int(name[1:]): path_exists(spark, f"{path}/{name}/_SUCCESS")
            for name in names if name.startswith("v") and name[1:].isdigit()}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write the next version of the table at ``path`` and read it back.

    Spark marks a version as complete when all of it is written; only then do
    readers see it.  Earlier versions stay: ``df`` may be computed from one, and
    a reader may be busy with it.
    """
    number = max(_versions(df.sparkSession, path), default=0) + 1
    df.write.parquet(f"{path}/v{number:06d}")
    return df.sparkSession.read.parquet(f"{path}/v{number:06d}")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table at ``path``, if there is any."""
    complete = [number for number, whole in _versions(spark, path).items() if whole]
    return spark.read.parquet(f"{path}/v{max(complete):06d}") if complete else None


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV with quotes doubled inside quoted fields; spaces are kept."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a header CSV with an explicit schema; codes stay text."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def append_ledger(picks: DataFrame, path: str, run_id: str) -> None:
    """Store one run's picks under its run id, replacing only that run's rows."""
    (picks.select("reference", "nom", "prenom").withColumn(RUN_PARTITION, F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN_PARTITION).parquet(path))


LEDGER_SCHEMA = "reference string, nom string, prenom string, run_id string"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_ledger(spark: SparkSession, path: str, exclude_run: str | None = None) -> DataFrame:
    """Recorded runs under ``path``; empty before the first run."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    if exclude_run is not None:
        ledger = ledger.filter(F.col(RUN_PARTITION) != exclude_run)
    return ledger


def write_packs(packs: DataFrame, path: str) -> None:
    """One gzipped text document per recipient, under ``recipient=<key>``.

    Rows are hash-partitioned by recipient first, so each recipient's folder
    is written by one task as one file.  Folders of recipients written by an
    earlier run stay.
    """
    (packs.select(PACK_PARTITION, "pack").repartition(PACK_PARTITION)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip").partitionBy(PACK_PARTITION).text(path))


def read_packs(spark: SparkSession, path: str) -> DataFrame:
    """Stored packs, one row per recipient file.

    The explicit schema keeps keys such as ``01`` as text.
    """
    stored = spark.read.schema(f"pack string, {PACK_PARTITION} string").text(path, wholetext=True)
    # The text writer ends every document with one line separator.
    return stored.withColumn("pack", F.regexp_replace("pack", "\n\\z", ""))


def pack_files(spark: SparkSession, path: str) -> DataFrame:
    """Key and file of every stored pack."""
    stored = spark.read.schema(f"pack string, {PACK_PARTITION} string").text(path, wholetext=True)
    return stored.select(F.col(PACK_PARTITION).alias("key"), F.col("_metadata.file_path").alias("path"))


def finished_pack_keys(spark: SparkSession, path: str) -> DataFrame:
    """Keys whose pack folder exists; empty when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "key string")
    return read_packs(spark, path).select(F.col(PACK_PARTITION).alias("key")).distinct()
