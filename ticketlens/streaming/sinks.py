"""Stream sources and exactly-once sinks over a shared folder.

A stream job here always runs with a checkpoint, so a stopped job resumes
where it left off.  Two sink shapes are used:

* the Parquet file sink, whose commit log makes every micro-batch appear in
  the table exactly once, even when a batch is retried;
* a batch log written from ``foreachBatch``: each micro-batch overwrites its
  own ``batch=<id>`` folder, so a retried batch replaces its earlier attempt
  instead of adding to it.  Readers take, per key, the row of the newest
  batch (update-mode aggregates) or read every batch (append-only output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..sources.schemas import SUMMONSES

BATCH_COL = "batch"


def record_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1,
                  schema: StructType = SUMMONSES) -> DataFrame:
    """Ticket records arriving as Parquet files in ``folder``, oldest file first.

    The schema is declared, never inferred, and each micro-batch takes at
    most ``files_per_trigger`` new files.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False).parquet(folder))


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything available now, in as many micro-batches as the source allows."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def write_file_table(sdf: DataFrame, target: str, checkpoint: str,
                     partition_by: list[str] | None = None) -> None:
    """Append a stream to a Parquet table with exactly-once commits."""
    writer = (sdf.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_until_caught_up(writer)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches written below ``folder`` (only finished writes count)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(f"{BATCH_COL}=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a retry of the same batch replaces them."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COL}={batch_id}")


def batch_writer(folder: str, transform=None):
    """A ``foreachBatch`` function that writes each (transformed) batch to ``folder``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, folder, batch_id)

    return write


def read_batch(spark: SparkSession, folder: str, batch_id: int, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{BATCH_COL}={batch_id}")


def snapshot_before(spark: SparkSession, folder: str, batch_id: int,
                    schema: StructType) -> DataFrame | None:
    """The newest snapshot written by a batch earlier than ``batch_id``, if any."""
    earlier = [i for i in batch_ids(spark, folder) if i < batch_id]
    return read_batch(spark, folder, earlier[-1], schema) if earlier else None


def read_log(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every written batch with its id in ``batch``; an empty table before the first batch."""
    ids = batch_ids(spark, folder)
    full = StructType(list(schema.fields) + [StructField(BATCH_COL, LongType(), True)])
    if not ids:
        return spark.createDataFrame([], full)
    paths = [f"{folder}/{BATCH_COL}={i}" for i in ids]
    df = spark.read.schema(schema).option("basePath", folder).parquet(*paths)
    if BATCH_COL not in df.columns:
        df = df.withColumn(BATCH_COL, F.lit(None).cast(IntegerType()))
    return df.withColumn(BATCH_COL, F.col(BATCH_COL).cast("long"))


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key (nulls as one group), the row written by the newest batch.

    ``max`` over a struct led by the batch id is a combinable aggregate, so
    the log is reduced map-side before its shuffle.
    """
    rest = [c for c in log.columns if c not in keys and c != BATCH_COL]
    best = F.max(F.struct(F.col(BATCH_COL), *[F.col(c) for c in rest])).alias("_best")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def aggregate_stream(grouped: DataFrame, target: str, checkpoint: str) -> StructType:
    """Run an update-mode streaming aggregate into a batch log; return its row schema.

    Spark keeps the per-key state in its checkpointed state store; each
    micro-batch writes only the keys it changed.
    """
    writer = (grouped.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(target)))
    run_until_caught_up(writer)
    return grouped.schema


def current_aggregate(spark: SparkSession, target: str, keys: list[str],
                      schema: StructType) -> DataFrame:
    """The latest value of every key of an update-mode aggregate log."""
    return latest_per_key(read_log(spark, target, schema), keys)
