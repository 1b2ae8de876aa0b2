"""File sources and sinks: CSV ingest, resumable partitioned writes, sorted exports, lookups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from .schemas import BOROUGH_SHAPES


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def write_partitions_resumable(df: DataFrame, target: str, part_col: str, load: str | None = None) -> list:
    """Write ``df`` partitioned by ``part_col``, one value after the other; return the values written.

    Each value replaces its partition and is marked as finished for this
    ``load``.  A load that was stopped goes on under the same name with the values
    that are left; another name, or none, replaces every value that ``df`` holds and
    leaves all others as they are.  The distinct values (fiscal years) are few.
    """
    spark = df.sparkSession
    values = sorted((r[0] for r in df.select(part_col).distinct().collect()), key=lambda v: (v is not None, v))
    written = []
    for value in values:
        marker = f"{target}/_done/{load or uuid.uuid4().hex}/{part_col}={value}"
        if path_exists(spark, marker):
            continue
        (df.where(F.col(part_col).eqNullSafe(F.lit(value))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(target))
        _touch(spark, marker)
        written.append(value)
    return written


LINES = "value string, file string, block long, line long, quotes long, odd long, if_outside long, if_inside long"


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line its quotes, whether those before it in its block are odd in number, and the lines that begin
    outside and inside quotes up to it, as seen from the block's begin.  A block's lines come one after the other."""
    now, quoted, outside, inside = None, 0, 0, 0
    for batch in batches:
        file, block = batch.column("file").to_pylist(), batch.column("block").to_numpy()
        quotes = pc.count_substring(batch.column("value"), '"').to_numpy().astype(np.int64)
        new = [0, *(i for i in range(1, len(block)) if block[i] != block[i - 1] or file[i] != file[i - 1]), len(block)]
        added = np.zeros((3, len(block)), np.int64)
        for start, end in zip(new, new[1:]):
            if start < end:
                if now != (file[start], block[start]):
                    now, quoted, outside, inside = (file[start], block[start]), 0, 0, 0
                so_far = quoted + np.cumsum(quotes[start:end])
                odd = (so_far - quotes[start:end]) % 2
                added[:, start:end] = odd, outside + np.cumsum(1 - odd), inside + np.cumsum(odd)
                quoted, outside, inside = int(so_far[-1]), int(added[1, end - 1]), int(added[2, end - 1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(quotes), *map(pa.array, added)],
                                         [*batch.schema.names, "quotes", "odd", "if_outside", "if_inside"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``number`` (from 1) and ``record``: the CSV records of every file, whose quoted text may hold line breaks.

    A file is read in blocks by many tasks.  No task can tell by itself whether its block begins
    inside quotes, so each block's lines are numbered for both cases, and the
    numbers of quotes in the blocks before it decide.  Only records of several lines are shuffled, to be put together again.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line")).mapInArrow(_count_quotes, LINES)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    blocks = (lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.max("if_outside").alias("if_outside"), F.max("if_inside").alias("if_inside"))
        .withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
        .withColumn("records", F.when(F.col("inside") == 0, F.col("if_outside")).otherwise(F.col("if_inside")))
        .select("file", "block", "inside", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("earlier")))
    placed = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "file", "block", "line", "value",
        (F.col("earlier") + F.when(F.col("inside") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))).alias("number"),
        ((F.col("odd") == F.col("inside")) & (F.col("quotes") % 2 == 0)).alias("whole"))
    pieces = placed.where("NOT whole").groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    return placed.where("whole").select("file", "number", F.col("value").alias("record")).union(
        pieces.select("file", "number", F.array_join("lines.value", "\n")))


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Header CSV as a table of ``schema``, its columns found by their names in the header.

    Text stays as it is, with commas, quotes and line breaks; empty fields are null.  A missing column, or a
    value that is not of its column's type, is an error.  Files of one folder have the same header.
    """
    options = {"quote": '"', "escape": '"'}
    header = spark.read.options(header=True, inferSchema=False, multiLine=True, lineSep="\n", **options).csv(path).columns
    text = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in header)
    rows = (csv_records(spark, path).where("number > 1 AND record <> ''")
            .select(F.from_csv("record", text, {**options, "maxCharsPerColumn": "-1"}).alias("row")))
    return rows.select(*[F.nullif(F.col(f"row.`{f.name}`"), F.lit("")).cast(f.dataType).alias(f.name) for f in schema])


def convert_csv_files(spark: SparkSession, files: dict[str, str], target: str, schema: StructType) -> DataFrame:
    """Convert each named CSV file to a finished part of the Parquet table ``target``; return the table.

    A part that is finished stays as it is.  What a stopped run left unfinished is never
    read: the file is converted anew into another folder beside it.
    """
    def finished(name: str) -> list[str]:
        fs, pattern = _fs_and_path(spark, f"{target}/{name}/*/_SUCCESS")
        return sorted(str(found.getPath().getParent()) for found in fs.globStatus(pattern) or [])

    for name, path in files.items():
        if not finished(name):
            read_csv_by_name(spark, path, schema).write.parquet(f"{target}/{name}/{uuid.uuid4().hex}")
    return spark.read.schema(schema).parquet(*[finished(name)[0] for name in files])


CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_sorted_csv(df: DataFrame, target: str, order) -> None:
    """Header CSV sorted by ``order``; part files read in name order give the sorted order.

    Text keeps its blanks, quotes and line breaks.  Nulls are empty fields and empty text is quoted.
    """
    (df.orderBy(*order).select(*[F.col(c).cast("string").alias(c) for c in df.columns])
     .write.mode("errorifexists").options(**CSV_TEXT, emptyValue='""').csv(target))


def read_sorted_csv(spark: SparkSession, target: str, position: str = "position") -> DataFrame:
    """The rows of such a CSV as text, each with its place, from 1, when the files are read in name order.

    No row is sorted again: a row's place is its place in its file plus the rows of all files before.
    """
    back = spark.read.options(**CSV_TEXT, multiLine=True, lineSep="\n").csv(target)  # a file stays in one task
    rows = back.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_id"))
    files = rows.groupBy("_file").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")  # one row per file
    starts = files.select(F.col("_file").alias("_of"), (before - F.col("_first") + 1).alias("_shift"))
    return (rows.join(F.broadcast(starts), F.col("_file") == F.col("_of"))
            .select((F.col("_id") + F.col("_shift")).alias(position), *back.columns))


def materialize_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` unless a finished table is stored below ``path``, then read the stored table.

    What a failed write left there is neither read nor removed.
    """
    spark = df.sparkSession
    fs, pattern = _fs_and_path(spark, f"{path}/*/_SUCCESS")
    if not fs.globStatus(pattern):
        df.write.parquet(f"{path}/{uuid.uuid4().hex}")
    return spark.read.parquet(str(fs.globStatus(pattern)[0].getPath().getParent()))


SUFFIX_MAP = MapType(StringType(), ArrayType(StringType()))


def load_suffix_map(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object of abbreviation -> spellings as an (abbreviation, spellings) table."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.explode(F.from_json("value", SUFFIX_MAP)).alias("abbreviation", "spellings"))


def load_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Borough outlines from a GeoJSON feature collection, as the borough_shapes table."""
    feature = StructType.fromJson({"type": "struct", "fields": [
        {"name": "id", "type": "long", "nullable": True, "metadata": {}},
        {"name": "properties", "type": BOROUGH_SHAPES["properties"].dataType.jsonValue(),
         "nullable": True, "metadata": {}},
        {"name": "geometry", "type": {"type": "struct", "fields": [
            {"name": "coordinates", "type": BOROUGH_SHAPES["coordinates"].dataType.jsonValue(),
             "nullable": True, "metadata": {}}]}, "nullable": True, "metadata": {}}]})
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "features", "type": {"type": "array", "elementType": feature.jsonValue(),
                                      "containsNull": True}, "nullable": True, "metadata": {}}]})
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(F.posexplode("features").alias("_i", "f")).select(
        F.coalesce(F.col("f.id"), F.col("_i").cast("long")).alias("shape_id"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry.coordinates").alias("coordinates"))
