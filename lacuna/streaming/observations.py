"""Keep observation tables current as rows arrive as a stream.

``upsert_stream`` merges every micro-batch into a versioned target table
by obs_id. The table is split into ``BUCKETS`` hash buckets of obs_id, and
a version holds only the buckets its batch touched: batch ``k`` finds the
buckets of its rows, reads each of them from the newest committed version
before ``k`` that holds it, keeps per obs_id the row with the greatest
recorded_ts from either side, and writes version ``k`` (one folder per
touched bucket). The current table is every bucket read from its newest
committed version, so a batch costs the buckets it touches, not the whole
table. A replayed batch (after a failure or restart) rewrites the same
version from the same inputs, so rows are never lost or doubled; the
stream's own checkpoint records which batches are done. Versions that no
bucket reads any more may be removed by the table's owner.

``minute_series_stream`` appends each batch's minute-indexed rows to a
Parquet sink, whose commit log gives exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.observations import CURRENT_COLUMNS, merge_latest, normalise
from lacuna.operators.series import whole_minutes
from lacuna.functions.columns import is_missing
from lacuna.sources.tables import SCHEMAS

VERSION_PREFIX = "version="


def observation_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Observation rows arriving as Parquet files: ``path`` is a folder that
    files land in, or one file (watched through a one-file pattern).

    All files that wait make one batch, unless ``files_per_batch`` bounds it. Each
    batch reads again what it adds to, so many small ones make a backlog costly."""
    reader = spark.readStream.schema(SCHEMAS["observations"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        pattern = f"{folder}/[{name[0]}]{name[1:]}"
        return reader.option("basePath", folder).parquet(pattern)
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


# Buckets of a target table; size them as the table's bytes over about a
# gigabyte, so that a batch touching few obs_ids rewrites little.
BUCKETS = 64
BUCKET_PREFIX = "bucket="


def bucket_of(obs_id, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(obs_id), F.lit(buckets)).cast("int")


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    """Versions of the target table whose write completed."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def bucket_paths(spark: SparkSession, target: str, before: int | None = None, only: set[int] | None = None) -> list[str]:
    """Per bucket, its folder in the newest committed version (before
    ``before`` when given) that holds it; ``only`` restricts the buckets."""
    fs, _ = _fs(spark, target)
    newest: dict[int, str] = {}
    for v in committed_versions(spark, target):
        if before is not None and v >= before:
            continue
        for st in fs.listStatus(_fs(spark, f"{target}/{VERSION_PREFIX}{v}")[1]):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(BUCKET_PREFIX):
                b = int(name[len(BUCKET_PREFIX):])
                if only is None or b in only:
                    newest[b] = f"{target}/{VERSION_PREFIX}{v}/{name}"
    return [newest[b] for b in sorted(newest)]


def _read_buckets(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], SCHEMAS["observations"]).select(*CURRENT_COLUMNS)
    return spark.read.schema(SCHEMAS["observations"]).parquet(*paths).select(*CURRENT_COLUMNS)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current upserted table: every bucket from its newest committed version."""
    return _read_buckets(spark, bucket_paths(spark, target))


def _merge_batch(target: str, buckets: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = bucket_of(F.col("obs_id"), buckets)
        touched = {r[0] for r in batch.select(bucket).distinct().collect()}
        if not touched:
            return
        current = _read_buckets(spark, bucket_paths(spark, target, before=batch_id, only=touched))
        merged = merge_latest(current, normalise(batch.select(*CURRENT_COLUMNS)))
        (
            merged.withColumn("bucket", bucket)
            .write.mode("overwrite")
            .partitionBy("bucket")
            .parquet(f"{target}/{VERSION_PREFIX}{batch_id}")
        )

    return merge


def upsert_stream(stream: DataFrame, target: str, checkpoint: str, buckets: int = BUCKETS):
    """Start merging ``stream`` into ``target``; returns the running query.
    ``buckets`` must stay the same for the life of the target."""
    return (
        stream.writeStream.foreachBatch(_merge_batch(target, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def minute_series(stream: DataFrame, admissions: DataFrame) -> DataFrame:
    """Minute-indexed rows of a stream of observations (stream-static join).

    Both sides are shuffled: a broadcast would take the admissions through the
    Spark driver with every batch."""
    obs = stream.filter(F.col("stay_id").isNotNull() & ~is_missing(F.col("value")))
    return (
        obs.join(admissions.select("stay_id", "admit_ts").hint("merge"), "stay_id")
        .withColumn("minute", whole_minutes(F.col("admit_ts"), F.col("charted_ts")))
        .filter(F.col("minute") >= 0)
        .select("obs_id", "stay_id", "code", "minute", "value")
    )


def minute_series_stream(stream: DataFrame, admissions: DataFrame, sink: str, checkpoint: str):
    """Start appending the minute series of ``stream`` to a Parquet sink."""
    return (
        minute_series(stream, admissions)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
