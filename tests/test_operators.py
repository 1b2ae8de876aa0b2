"""Operators on small rows built here, checked against brute force in pandas.

The rows are made up for the tests and include nulls, exact repeats and
ties on the order columns.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ticketlens.operators import rolling
from ticketlens.operators.reports import distinct_with_counts
from ticketlens.operators.rolling import ordered_prefix_sums, rolling_stats, running_mean_trace
from ticketlens.operators.versions import latest_versions
from ticketlens.streaming.clusters import places_writer
from ticketlens.streaming.jobs import clustered_points

VALUES = StructType([StructField("k", IntegerType()), StructField("t", IntegerType()),
                     StructField("v", LongType())])


def _values(n=400, seed=3):
    rng = np.random.default_rng(seed)
    keys = rng.choice([1, 2, 3, None], size=n, p=[0.6, 0.2, 0.1, 0.1])
    return [(None if k is None else int(k), int(t), int(v))
            for k, t, v in zip(keys, rng.integers(0, 50, n), rng.integers(0, 200, n))]


def test_prefix_sums_match_a_sorted_cumulative_sum(spark):
    rows = _values()
    got = ordered_prefix_sums(spark.createDataFrame(rows, VALUES), ["t", "v"], "v", ["k"], partitions=7)
    pdf = got.toPandas()
    want = pd.DataFrame(rows, columns=["k", "t", "v"]).assign(kk=lambda d: d["k"].fillna(-1))
    want = want.sort_values(["kk", "t", "v"])
    want["position"] = want.groupby("kk").cumcount() + 1
    want["cum_sum"] = want.groupby("kk")["v"].cumsum()
    key = ["k", "t", "v", "position"]
    a = pdf.assign(k=pdf["k"].fillna(-1)).sort_values(key)[key + ["cum_sum"]].to_numpy()
    b = want.assign(k=want["kk"]).sort_values(key)[key + ["cum_sum"]].to_numpy()
    assert np.array_equal(a.astype(float), b.astype(float))


@pytest.mark.parametrize("n", [2, 13, 299, 300, 400, lambda rows: rows // 10])
def test_rolling_mean_and_variance_match_pandas(spark, monkeypatch, n):
    monkeypatch.setattr(rolling, "RUN", 4)
    rows = [(None, i, int(v)) for i, v in enumerate(np.random.default_rng(5).integers(0, 100, 300))]
    got = rolling_stats(spark.createDataFrame(rows, VALUES), ["t"], "v", n).orderBy("t").toPandas()
    n = n(300) if callable(n) else n
    s = pd.Series([r[2] for r in rows], dtype="float64")
    assert got["t"].tolist() == list(range(300))
    assert np.allclose(got["rolling_mean"].to_numpy(dtype=float), s.rolling(n).mean().to_numpy(), equal_nan=True)
    assert np.allclose(got["rolling_var"].to_numpy(dtype=float), s.rolling(n).var().to_numpy(), equal_nan=True)


def test_distinct_rows_differ_in_any_column_and_in_where_nulls_stand(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (1, "a", ""), (None, None, None), (None, None, None), (1, "", "a")]
    got = distinct_with_counts(spark.createDataFrame(rows, "k int, x string, y string"), ["k"]).collect()
    assert sorted((r["k"] or 0, r["_copies"]) for r in got) == [(0, 2), (1, 1), (1, 1), (1, 1), (1, 2)]


def test_running_mean_trace_ends_at_the_group_mean(spark):
    rows = _values(200, seed=11)
    got = running_mean_trace(spark.createDataFrame(rows, VALUES), ["t", "v"], "v", ["k"]).toPandas()
    got["kk"] = got["k"].fillna(-1)
    last = got.sort_values("running_count").groupby("kk").tail(1).set_index("kk")
    df = pd.DataFrame(rows, columns=["k", "t", "v"]).assign(kk=lambda d: d["k"].fillna(-1))
    assert np.allclose(last.loc[sorted(last.index), "running_mean"],
                       df.groupby("kk")["v"].mean().loc[sorted(last.index)])


def test_latest_versions_prefers_newest_then_greatest_row(spark):
    schema = StructType([StructField("summons_number", LongType()), StructField("code", IntegerType()),
                         StructField("street", StringType()), StructField("recorded_at", TimestampNTZType())])
    t = dt.datetime(2022, 1, 1)
    rows = [(1, 21, "A", t), (1, 14, "B", t + dt.timedelta(days=1)), (1, 14, "B", t + dt.timedelta(days=1)),
            (2, 21, None, t), (2, 21, "A", t), (3, None, None, t)]
    got = {r["summons_number"]: (r["code"], r["street"])
           for r in latest_versions(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (14, "B"), 2: (21, "A"), 3: (None, None)}


POINTS = StructType([StructField("summons_number", LongType()), StructField("recorded_at", TimestampNTZType()),
                     StructField("lon", DoubleType()), StructField("lat", DoubleType())])


def _clustered(spark, work, batches) -> pd.DataFrame:
    """Labels of made-up points ``(day, lon, lat)``, arriving in the given batches."""
    write = places_writer(lambda b: b, 0.003, f"{work}/points", f"{work}/days")
    number = 0
    for batch_id, points in enumerate(batches):
        rows = [(number + i, dt.datetime(2022, 1, 1) + dt.timedelta(days=day), lon, lat)
                for i, (day, lon, lat) in enumerate(points)]
        number += len(rows)
        write(spark.createDataFrame(rows, POINTS).coalesce(1), batch_id)
    labels = clustered_points(spark, work, 0.003, 5, 30).toPandas().sort_values("summons_number")
    assert labels["summons_number"].tolist() == list(range(number))
    return labels


def test_evolving_clusters_do_not_depend_on_batch_size(spark, scratch):
    rng = np.random.default_rng(7)
    points = []
    for day in range(12):
        for cx, cy in [(-73.98, 40.75), (-73.90, 40.65)]:
            points += [(day, float(cx + dx), float(cy + dy)) for dx, dy in rng.normal(0, 0.0004, size=(4, 2))]
        points.append((day, -74.20 + day * 0.05, 40.90))  # a lone point far from both places
    for parts in (1, 4):
        size = len(points) // parts
        labels = _clustered(spark, f"{scratch}/{parts}", [points[i * size:(i + 1) * size] for i in range(parts)])
        lone = labels["lat"] > 40.85
        assert (labels[lone]["cluster"] == -1).all() and (labels[~lone]["cluster"] >= 0).all()
        assert labels[~lone].groupby(labels["lon"] < -73.94)["cluster"].nunique().tolist() == [1, 1]
        assert labels[~lone]["cluster"].nunique() == 2


def test_places_without_new_points_expire(spark, scratch):
    place, other = (-73.98, 40.75), (-73.90, 40.65)
    labels = _clustered(spark, scratch, [[(0, *place)] * 7 + [(0, *other)], [(60, *place)], [(61, *other)]])
    assert (labels["cluster"][:7] >= 0).all() and (labels["cluster"][7:] == -1).all()


def test_a_silent_gap_ends_a_place_however_the_batches_are_cut(spark, scratch):
    place, rare = (-73.98, 40.75), (-73.90, 40.65)
    before, after = [(0, *place)] * 7 + [(0, *rare)] * 3, [(200, *place)] * 3 + [(200, *rare)] * 3
    for name, batches in (("long", [before + after]), ("short", [before, after])):
        labels = _clustered(spark, f"{scratch}/{name}", batches)
        assert (labels["cluster"][:7] >= 0).all() and (labels["cluster"][7:] == -1).all()
