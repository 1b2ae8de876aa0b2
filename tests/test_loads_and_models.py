"""Loads by year: stops, reruns and new rows; models on separable and constant features."""

from __future__ import annotations

import csv
import datetime
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StringType, StructField, StructType

from ticketlens.operators.ml import (BASE_FEATURES, boosted_trees, fit_gaussian_nb, fold_scores, kmeans_locations,
                                     nb_predict, walk_forward_logistic)
from ticketlens.plans.enrichment import run_enrich_weather
from ticketlens.plans.tickets import ingest_records
from ticketlens.sources.files import convert_csv_files, materialize_if_absent, read_csv_by_name, write_partitions_resumable


def test_a_load_resumes_and_a_new_one_replaces_its_years(spark, scratch):
    target = f"{scratch}/table"
    rows = spark.createDataFrame([(1, 2021), (2, 2022), (3, None)], "id int, year int")
    assert write_partitions_resumable(rows.where("year = 2021"), target, "year", "a") == [2021]
    assert write_partitions_resumable(rows, target, "year", "a") == [None, 2022]
    assert write_partitions_resumable(rows, target, "year", "a") == []
    more = spark.createDataFrame([(2, 2022), (4, 2022)], "id int, year int")
    assert write_partitions_resumable(more, target, "year", "b") == [2022]
    assert sorted(r["id"] for r in spark.read.parquet(target).collect()) == [1, 2, 3, 4]


def test_loads_write_their_reports(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    repeated = run_enrich_weather(spark, base, f"{scratch}/with-weather")
    assert repeated.count() > 0 and repeated.where("rows < 2").count() == 0
    assert spark.read.parquet(f"{scratch}/with-weather-repeated-days").count() == repeated.count()
    records = spark.read.parquet(f"{base}/summonses.parquet")
    report = ingest_records(records, f"{scratch}/summonses")
    assert {r["fiscal_year"]: r["rows"] for r in report.collect()} == {
        r["fiscal_year"]: r["count"] for r in records.groupBy("fiscal_year").count().collect()}


def test_naive_bayes_tells_two_classes_apart(spark):
    days = spark.createDataFrame([(float(i + 50 * (i % 2)), 1.0, i % 2) for i in range(20)], "x double, same double, label int")
    got = days.withColumn("p", nb_predict(fit_gaussian_nb(days, ["x", "same"])))
    assert got.where("p = label").count() == 20


def test_naive_bayes_without_any_variance(spark):
    days = spark.createDataFrame([(1.0, 0)], "x double, label int")
    assert days.select(nb_predict(fit_gaussian_nb(days, ["x"]))).first()[0] == 0


def test_kmeans_finds_separate_places_or_says_so(spark):
    points = spark.createDataFrame([(x + d / 100, y) for x, y in ((0.0, 0.0), (5.0, 5.0), (9.0, 0.0)) for d in range(4)],
                                   "lon double, lat double")
    got = sorted((round(r["lon"], 3), r["lat"], r["tickets"]) for r in kmeans_locations(points, k=3).collect())
    assert got == [(0.015, 0.0, 4), (5.015, 5.0, 4), (9.015, 0.0, 4)]
    with pytest.raises(RuntimeError):
        kmeans_locations(points.withColumn("lon", F.col("lon") * 3), k=3, max_rounds=1, tol=-1.0)


def test_one_csv_file_is_read_in_many_blocks(spark, scratch):
    """Made-up text with quotes and line breaks, some longer than a block of 200 bytes."""
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices(["a", ",", '"', "\n", " ", "long words "], k=rng.choice([0, 3, 30, 150]))) or None, f"end {i}")
            for i in range(300)]
    with open(f"{scratch}/notes.csv", "w", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([("number", "note", "last"), *rows])
    schema = StructType([StructField("last", StringType()), StructField("note", StringType()), StructField("number", LongType())])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        assert spark.read.text(f"{scratch}/notes.csv").rdd.getNumPartitions() > 50
        got = read_csv_by_name(spark, f"{scratch}/notes.csv", schema).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["number"], r["note"], r["last"]) for r in got) == rows


def test_csv_columns_go_by_name_and_finished_files_stay(spark, scratch):
    """The texts are made up to hold every character that CSV treats in a special way."""
    schema = StructType.fromDDL("id bigint, note string, at timestamp_ntz")
    notes = ['a, "b"', "two\nlines", " 007 ", "back\\slash", "nan", "Zoë 東京", ""]
    at = datetime.datetime(2021, 3, 4, 5, 6, 7, 89)
    files = {}
    for name, header in (("2021", ["id", "note", "at"]), ("2022", ["at", "id", "note"])):
        files[name] = f"{scratch}/{name}.csv"
        with open(files[name], "w", newline="", encoding="utf-8") as out:
            writer = csv.DictWriter(out, header, lineterminator="\n")
            writer.writeheader()
            writer.writerows({"id": i, "note": n, "at": at.isoformat(" ")} for i, n in enumerate(notes))
    target = f"{scratch}/table"
    os.makedirs(f"{target}/2022/stopped")
    with open(f"{target}/2022/stopped/part-0.parquet", "w") as half:
        half.write("left by a stopped run")
    want = sorted((i, n or "", at) for i, n in enumerate(notes)) * 2
    for _ in range(2):
        got = convert_csv_files(spark, files, target, schema)
        assert sorted((r["id"], r["note"] or "", r["at"]) for r in got.collect()) == sorted(want)
        assert got.where("note IS NULL").count() == 2
        with open(files["2021"], "w") as gone:  # a finished year is not read again
            gone.write("id,note,at\n")


def test_a_table_is_built_once_and_never_from_a_failed_write(spark, scratch):
    os.makedirs(f"{scratch}/kept/failed")
    assert materialize_if_absent(spark.range(3), f"{scratch}/kept").count() == 3
    assert materialize_if_absent(spark.range(9), f"{scratch}/kept").count() == 3


def test_fold_scores_by_hand(spark):
    scored = spark.createDataFrame([(1, 1, 0.8, 1), (1, 0, 0.6, 1), (2, 1, 1.0, 1)],
                                   "fold int, label int, probability double, prediction int")
    got = {r["fold"]: (r["test_days"], r["accuracy"], r["log_loss"]) for r in fold_scores(scored).collect()}
    first = -(math.log(0.8) + math.log(0.4)) / 2
    assert got[1] == pytest.approx((2, 0.5, first)) and got[2] == pytest.approx((1, 1.0, 0.0))
    assert got[None] == pytest.approx((3, 0.75, first / 2))
    assert fold_scores(scored.where("false")).count() == 0


def test_classifiers_separate_warm_busy_days_from_cold_quiet_ones(spark):
    """Made-up days: every second one is warm and busy."""
    start = datetime.date(2021, 1, 1)
    days = spark.createDataFrame([(start + datetime.timedelta(i), i % 2, i) for i in range(60)], "issue_day date, label int, i int")
    days = days.select("issue_day", "label", "i", *[(F.col("label") * 20.0 + F.col("i") % 3).alias(f) for f in BASE_FEATURES])
    role = F.when(F.col("i") < 40, "train").otherwise("test").alias("role")
    folds = days.select(F.lit(1).alias("fold"), "issue_day", role)
    for scored in (walk_forward_logistic(days, folds), boosted_trees(days.select("*", role))):
        assert scored.count() == 20
        assert scored.where("prediction <> label OR abs(probability - label) > 0.4").count() == 0
    assert walk_forward_logistic(days, folds.where("false")).count() == 0
