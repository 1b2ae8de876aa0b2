"""Stream jobs over a landing folder of ticket-record files.

Every job reads the records that have arrived in ``landing`` (Parquet files
of the summonses schema, oldest first, at most ``files_per_trigger`` per
micro-batch), runs until it has caught up, and returns its result table.
Its checkpoint and output live in ``work`` (a new folder below the session's
shared work folder when not given); calling the job again with the same
``work`` resumes from the checkpoint and processes only new files.  Static
tables (fines, weather, schools, ...) are read from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from ..functions.dates import us_date
from ..operators import enrich as E
from ..operators.fines import with_fine
from ..operators.geo import geocode
from ..session import fresh_dir
from ..sources.tables import Tables
from ..sources.upserts import CurrentTable
from . import running as R
from .clusters import (CENTRES, PLACE_DAYS, POINTS, evolve_clusters, kmeans_writer, label_points,
                       places_writer)
from .fold import fold_stream, merge_moments, merged_states, moments_step
from .sinks import (aggregate_stream, current_aggregate, read_log, record_stream,
                    run_until_caught_up, write_file_table)
from .trace import trace_writer

KEY = "issuer_precinct"
INGEST_COLUMNS = ["summons_number", "issue_date", "issue_day", "violation_code", "issuer_precinct",
                  "violation_time", "street_name", "fiscal_year", "recorded_at"]
CURRENT_COLUMNS = ["summons_number", "violation_code", "issue_date", "issuer_precinct", "street_name",
                   "fiscal_year", "recorded_at"]
ENRICHED_COLUMNS = ["summons_number", "recorded_at", "issued_at", "borough", "temp", "snowdepth",
                    "schools", "businesses", "events"]


def _work(spark: SparkSession, work: str | None, label: str) -> str:
    return work.rstrip("/") if work else fresh_dir(spark, label)


def _priced(spark: SparkSession, landing: str, base_dir: str, files_per_trigger: int) -> DataFrame:
    records = record_stream(spark, landing, files_per_trigger)
    return with_fine(records, Tables(spark, base_dir).fines)


def _aggregate(spark, grouped: DataFrame, work: str, keys: list[str]) -> DataFrame:
    schema = aggregate_stream(grouped, f"{work}/table", f"{work}/_checkpoint")
    return current_aggregate(spark, f"{work}/table", keys, schema)


def ingest_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1,
                  work: str | None = None) -> DataFrame:
    """Append arriving records, every column and their parsed issue day, to a table partitioned by fiscal year.

    The file sink's commit log keeps every record exactly once across
    retried batches and restarts.
    """
    work = _work(spark, work, "stream-ingest")
    sdf = record_stream(spark, landing, files_per_trigger).withColumn("issue_day", us_date("issue_date"))
    write_file_table(sdf, f"{work}/table", f"{work}/_checkpoint", ["fiscal_year"])
    return spark.read.parquet(f"{work}/table").select(*INGEST_COLUMNS)


def upsert_current_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1,
                          work: str | None = None, columns: list[str] = CURRENT_COLUMNS) -> DataFrame:
    """Keep the current version of every ticket, merging each batch by summons number into a stored table.

    A record that arrives after a newer version of its number never replaces it, and a
    retried batch changes nothing.
    """
    work = _work(spark, work, "stream-current")
    table = CurrentTable(spark, f"{work}/table")
    run_until_caught_up(record_stream(spark, landing, files_per_trigger).writeStream
                        .option("checkpointLocation", f"{work}/_checkpoint")
                        .foreachBatch(lambda batch, batch_id: table.merge(batch, "stream", str(batch_id))))
    return table.read().select(*columns)


def enrich_stream(spark: SparkSession, landing: str, base_dir: str, files_per_trigger: int = 1,
                  work: str | None = None) -> DataFrame:
    """Enrich arriving records against the static context tables; append to a table.

    The context lookups (weather per day, schools and businesses per
    street, events per precinct and day) are small aggregates of static
    tables, joined to each micro-batch by broadcast.
    """
    work = _work(spark, work, "stream-enriched")
    t = Tables(spark, base_dir)
    sdf = E.enrich_all(record_stream(spark, landing, files_per_trigger), t.weather, t.schools,
                       t.businesses, t.permits, t.street_suffixes)
    write_file_table(sdf, f"{work}/table", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/table").select(*ENRICHED_COLUMNS)


def running_count_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1,
                         work: str | None = None) -> DataFrame:
    """Running number of records per issuing precinct."""
    work = _work(spark, work, "stream-count")
    sdf = record_stream(spark, landing, files_per_trigger)
    return _aggregate(spark, R.running_count(sdf, [KEY]), work, [KEY])


def running_mean_stream(spark: SparkSession, landing: str, base_dir: str, files_per_trigger: int = 1,
                        work: str | None = None) -> DataFrame:
    """Running count, mean fine and latest fine per issuing precinct."""
    work = _work(spark, work, "stream-mean")
    sdf = _priced(spark, landing, base_dir, files_per_trigger)
    agg = R.running_mean(sdf, "fine", [KEY], ["recorded_at", "summons_number"])
    return _aggregate(spark, agg, work, [KEY]).select(KEY, "n", "mean_fine", "latest_fine")


def running_variance_stream(spark: SparkSession, landing: str, base_dir: str, files_per_trigger: int = 1,
                            work: str | None = None) -> DataFrame:
    """Running mean, population and sample variance of fines per issuing precinct."""
    work = _work(spark, work, "stream-variance")
    sdf = _priced(spark, landing, base_dir, files_per_trigger)
    return _aggregate(spark, R.running_variance(sdf, "fine", [KEY]), work, [KEY])


def running_extremes_stream(spark: SparkSession, landing: str, base_dir: str, files_per_trigger: int = 1,
                            work: str | None = None) -> DataFrame:
    """Running largest and smallest fine per issuing precinct."""
    work = _work(spark, work, "stream-extremes")
    sdf = _priced(spark, landing, base_dir, files_per_trigger)
    return _aggregate(spark, R.running_extremes(sdf, "fine", [KEY]), work, [KEY])


def running_mode_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1,
                        work: str | None = None) -> DataFrame:
    """Most frequent violation code so far per issuing precinct, ties to the smallest code.

    The state is a count per (precinct, code) - at most precincts x codes
    rows however long the stream runs; the mode is read from it.
    """
    work = _work(spark, work, "stream-mode")
    sdf = record_stream(spark, landing, files_per_trigger)
    counts = _aggregate(spark, R.running_value_counts(sdf, "violation_code", [KEY]), work,
                        [KEY, "violation_code"])
    return R.mode_from_counts(counts, "violation_code", [KEY]).select(
        KEY, F.col("mode_violation_code").alias("mode_code"), "mode_rows")


def tickets_per_day_stream(spark: SparkSession, landing: str, delay_days: int = 2, files_per_trigger: int = 1,
                           work: str | None = None) -> DataFrame:
    """Tickets per issue day by event time, counting late records within ``delay_days``."""
    work = _work(spark, work, "stream-per-day")
    sdf = record_stream(spark, landing, files_per_trigger)
    grouped = R.daily_counts_with_watermark(sdf, delay_days)
    return R.days_from_event_counts(_aggregate(spark, grouped, work, ["_event"]))


TRACE_COLUMNS = ["summons_number", "recorded_at", "issuer_precinct", "fine"]


def running_trace_stream(spark: SparkSession, landing: str, base_dir: str, files_per_trigger: int = 1,
                         work: str | None = None) -> DataFrame:
    """Per record: running count and running mean fine of its issuing precinct, in arrival order.

    Within a batch, records are ordered by (recorded_at, summons_number, fine).
    """
    work = _work(spark, work, "stream-trace")
    sdf = _priced(spark, landing, base_dir, files_per_trigger).select(*TRACE_COLUMNS)
    write = trace_writer("fine", [KEY], ["recorded_at", "summons_number", "fine"], TRACE_COLUMNS,
                         f"{work}/table", f"{work}/totals")
    run_until_caught_up(sdf.writeStream.option("checkpointLocation", f"{work}/_checkpoint")
                        .foreachBatch(write))
    schema = StructType(list(sdf.schema.fields) + [StructField("running_count", LongType(), True),
                                                   StructField("running_mean_fine", DoubleType(), True)])
    return read_log(spark, f"{work}/table", schema).drop("batch")


FOLD_STATE = StructType([StructField("n", LongType()), StructField("mean", DoubleType()),
                         StructField("m2", DoubleType())])
FOLD_OUTPUT = StructType([StructField(KEY, IntegerType()), StructField("n", LongType()),
                          StructField("mean_fine", DoubleType()), StructField("var_samp_fine", DoubleType())])


def _moments_row(key: tuple, state: tuple) -> dict:
    n, mean, m2 = state
    return {KEY: key[0], "n": int(n), "mean_fine": float(mean) if n else None,
            "var_samp_fine": float(m2 / (n - 1)) if n >= 2 else None}


def custom_fold_stream(spark: SparkSession, landing: str, base_dir: str, files_per_trigger: int = 1,
                       work: str | None = None, columns: tuple[str, ...] = ("fine",), step=moments_step("fine"),
                       merge=merge_moments, start: tuple = (0, 0.0, 0.0), state_schema: StructType = FOLD_STATE,
                       output_schema: StructType = FOLD_OUTPUT, emit=_moments_row, parts: int = 16) -> DataFrame:
    """Fold ``columns`` of each issuing precinct's priced records with a caller's ``step`` and ``merge`` functions.

    The default fold keeps (count, mean, sum of squared deviations) of the
    fine and emits the count, mean and sample variance.  The records of a precinct are
    dealt to ``parts`` states by their numbers, so a busy precinct is not one task's work.
    ``parts`` must stay the same when a job resumes from its ``work`` folder.
    """
    work = _work(spark, work, "stream-fold")
    part = F.pmod(F.xxhash64("summons_number"), F.lit(parts)).cast("int").alias("part")
    sdf = _priced(spark, landing, base_dir, files_per_trigger).select(KEY, part, *columns)
    states = _aggregate(spark, fold_stream(sdf, [KEY, "part"], step, start, state_schema), work, [KEY, "part"])
    return merged_states(states, [KEY], merge, state_schema, output_schema, emit)


def _locator(spark: SparkSession, base_dir: str):
    segments = Tables(spark, base_dir).street_segments

    def locate(batch: DataFrame) -> DataFrame:
        return geocode(batch, segments)

    return locate


def streaming_kmeans_stream(spark: SparkSession, landing: str, base_dir: str, k: int = 8,
                            files_per_trigger: int = 1, work: str | None = None, seed: int = 42) -> DataFrame:
    """k centres of ticket locations, updated from each micro-batch of geocoded records."""
    work = _work(spark, work, "stream-kmeans")
    sdf = record_stream(spark, landing, files_per_trigger)
    write = kmeans_writer(_locator(spark, base_dir), k, f"{work}/centres", seed)
    run_until_caught_up(sdf.writeStream.option("checkpointLocation", f"{work}/_checkpoint").foreachBatch(write))
    log = read_log(spark, f"{work}/centres", CENTRES)
    last = log.agg(F.max("batch")).first()[0]
    return log.where(F.col("batch") == F.lit(last)).drop("batch")


def evolving_clusters_stream(spark: SparkSession, landing: str, base_dir: str, radius: float = 0.005,
                             min_neighbours: int = 5, lifetime: int = 90, files_per_trigger: int = 1,
                             work: str | None = None) -> DataFrame:
    """Online density clusters of ticket locations; returns every located record with its labels.

    Places without a ticket for ``lifetime`` days stop being clusters.
    """
    work = _work(spark, work, "stream-clusters")
    sdf = record_stream(spark, landing, files_per_trigger)
    write = places_writer(_locator(spark, base_dir), radius, f"{work}/points", f"{work}/days")
    run_until_caught_up(sdf.writeStream.option("checkpointLocation", f"{work}/_checkpoint").foreachBatch(write))
    return clustered_points(spark, work, radius, min_neighbours, lifetime)


def clustered_points(spark: SparkSession, work: str, radius: float, min_neighbours: int, lifetime: int) -> DataFrame:
    """Every point that an evolving-clusters job has stored, with its labels up to the newest batch."""
    _, labels = evolve_clusters(read_log(spark, f"{work}/days", PLACE_DAYS), radius, min_neighbours, lifetime)
    return label_points(read_log(spark, f"{work}/points", POINTS), labels)
