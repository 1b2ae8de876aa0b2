"""Stream jobs on small record files built here: final tables equal the batch result.

Records are made up for the tests.  Each file written to a landing folder
becomes one micro-batch, so the tests control batch boundaries, and a
second run with the same work folder checks that a restarted job resumes
from its checkpoint without losing or repeating records.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ticketlens.operators.fines import with_fine
from ticketlens.sources.schemas import FINES, SUMMONSES
from ticketlens.streaming import jobs as J
from ticketlens.streaming import running as R
from ticketlens.streaming.sinks import aggregate_stream, current_aggregate, record_stream

from .helpers import assert_same_rows

T0 = dt.datetime(2022, 3, 1, 8, 0)


def _records(spark, rows):
    full = [{f: r.get(f) for f in SUMMONSES.fieldNames()} for r in rows]
    return spark.createDataFrame([tuple(r.values()) for r in full], SUMMONSES)


def _land(spark, folder, rows):
    """Append ``rows`` to the landing folder as one new file (one micro-batch)."""
    _records(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _fines_dir(spark, scratch):
    base = f"{scratch}/tables"
    spark.createDataFrame([(21, "NO PARKING", 65, 45), (14, "NO STANDING", 115, 115),
                           (38, "METER", 65, 35)], FINES).write.parquet(f"{base}/fines.parquet")
    return base


def _rows(n0, n, precincts=(1, 1, 2, None), codes=(21, 14, 38, None, 99)):
    out = []
    for i in range(n0, n0 + n):
        out.append({"summons_number": 1000 + i % 7, "issue_date": f"03/{1 + i % 5:02d}/2022",
                    "violation_code": codes[i % len(codes)], "issuer_precinct": precincts[i % len(precincts)],
                    "violation_time": "0830A", "street_name": "W 52 ST", "fiscal_year": 2022,
                    "recorded_at": T0 + dt.timedelta(minutes=i)})
    return out


def test_running_statistics_equal_the_batch_aggregates_after_a_restart(spark, scratch):
    base = _fines_dir(spark, scratch)
    landing = f"{scratch}/landing"
    first, second = _rows(0, 9) + _rows(0, 2), _rows(9, 13)
    _land(spark, landing, first[:5])
    _land(spark, landing, first[5:])
    work = {name: f"{scratch}/{name}" for name in ("count", "mean", "var", "ext", "mode")}
    J.running_count_stream(spark, landing, work=work["count"])
    _land(spark, landing, second)
    count = J.running_count_stream(spark, landing, work=work["count"]).toPandas()
    mean = J.running_mean_stream(spark, landing, base, work=work["mean"]).toPandas()
    var = J.running_variance_stream(spark, landing, base, work=work["var"]).toPandas()
    ext = J.running_extremes_stream(spark, landing, base, work=work["ext"]).toPandas()
    mode = J.running_mode_stream(spark, landing, work=work["mode"]).toPandas()

    table = with_fine(_records(spark, first + second), spark.read.parquet(f"{base}/fines.parquet")).toPandas()
    table["k"] = table["issuer_precinct"].fillna(-1)
    want_count = table.groupby("k").size()
    assert dict(zip(count["issuer_precinct"].fillna(-1), count["rows"])) == dict(want_count)
    assert len(count) == 3
    for _, r in mean.iterrows():
        g = table[table["k"] == (r["issuer_precinct"] if pd.notna(r["issuer_precinct"]) else -1)]
        assert r["n"] == len(g) and abs(r["mean_fine"] - g["fine"].mean()) < 1e-9
        last = g.sort_values(["recorded_at", "summons_number", "fine"]).iloc[-1]
        assert r["latest_fine"] == last["fine"]
    for _, r in var.iterrows():
        g = table[table["k"] == (r["issuer_precinct"] if pd.notna(r["issuer_precinct"]) else -1)]["fine"]
        assert abs(r["var_samp"] - g.var(ddof=1)) < 1e-9 and abs(r["var_pop"] - g.var(ddof=0)) < 1e-9
    for _, r in ext.iterrows():
        g = table[table["k"] == (r["issuer_precinct"] if pd.notna(r["issuer_precinct"]) else -1)]["fine"]
        assert (r["max_fine"], r["min_fine"]) == (g.max(), g.min())
    for _, r in mode.iterrows():
        g = table[table["k"] == (r["issuer_precinct"] if pd.notna(r["issuer_precinct"]) else -1)]
        counts = g["violation_code"].dropna().value_counts()
        best = counts[counts == counts.max()].index.min()
        assert (r["mode_code"], r["mode_rows"]) == (best, counts.max())


def _value_stream(spark, scratch, batches, schema):
    landing = f"{scratch}/values"
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    return record_stream(spark, landing, 1, schema)


VALUES = StructType([StructField("k", IntegerType()), StructField("fine", IntegerType())])


def test_running_variance_needs_two_values(spark, scratch):
    sdf = _value_stream(spark, scratch, [[(1, 2)], [(1, 4)], [(1, 6), (2, 5)]], VALUES)
    schema = aggregate_stream(R.running_variance(sdf, "fine", ["k"]), f"{scratch}/t", f"{scratch}/c")
    got = current_aggregate(spark, f"{scratch}/t", ["k"], schema).orderBy("k").collect()
    assert got[0]["n"] == 3 and got[0]["mean"] == 4.0 and got[0]["var_samp"] == 4.0
    assert abs(got[0]["var_pop"] - 8 / 3) < 1e-12
    assert got[1]["n"] == 1 and got[1]["mean"] is None and got[1]["var_pop"] is None


def test_running_mode_tie_goes_to_the_smallest_code(spark, scratch):
    schema = StructType([StructField("k", IntegerType()), StructField("violation_code", IntegerType())])
    sdf = _value_stream(spark, scratch, [[(1, 21)], [(1, 14)], [(1, 21)], [(1, 14), (2, None)]], schema)
    s = aggregate_stream(R.running_value_counts(sdf, "violation_code", ["k"]), f"{scratch}/t", f"{scratch}/c")
    counts = current_aggregate(spark, f"{scratch}/t", ["k", "violation_code"], s)
    got = R.mode_from_counts(counts, "violation_code", ["k"]).orderBy("k").collect()
    assert (got[0]["mode_violation_code"], got[0]["mode_rows"]) == (14, 2)
    assert (got[1]["mode_violation_code"], got[1]["mode_rows"]) == (None, None)


def test_tickets_per_day_counts_late_rows_within_the_delay(spark, scratch):
    landing = f"{scratch}/landing"
    day = ["03/01/2022", "03/01/2022", "03/01/2022", "03/02/2022", "03/01/2022"]
    for i, d in enumerate(day):
        _land(spark, landing, [{"summons_number": i, "issue_date": d, "fiscal_year": 2022,
                                "recorded_at": dt.datetime(2022, 3, 3) + dt.timedelta(hours=i)}])
    # Ignored: no parsable day, or a day after the record arrived.
    _land(spark, landing, [{"summons_number": 9, "issue_date": "3/1/22", "recorded_at": dt.datetime(2022, 3, 4)},
                           {"summons_number": 10, "issue_date": "12/31/2099",
                            "recorded_at": dt.datetime(2022, 3, 4)}])
    got = {r["issue_day"]: r["tickets"] for r in J.tickets_per_day_stream(spark, landing).collect()}
    assert got == {dt.date(2022, 3, 1): 4, dt.date(2022, 3, 2): 1}


def test_trace_continues_across_batches(spark, scratch):
    base = _fines_dir(spark, scratch)
    landing = f"{scratch}/landing"
    rows = _rows(0, 30)
    for i in range(0, 30, 10):
        _land(spark, landing, rows[i:i + 10])
    got = J.running_trace_stream(spark, landing, base).toPandas()
    table = with_fine(_records(spark, rows), spark.read.parquet(f"{base}/fines.parquet")).toPandas()
    table["k"] = table["issuer_precinct"].fillna(-1)
    table = table.sort_values(["recorded_at", "summons_number", "fine"])
    table["running_count"] = table.groupby("k").cumcount() + 1
    table["running_mean_fine"] = table.groupby("k")["fine"].cumsum() / table["running_count"]
    want = table[["summons_number", "recorded_at", "issuer_precinct", "fine", "running_count",
                  "running_mean_fine"]]
    assert_same_rows(got, want.reset_index(drop=True))


def test_custom_fold_keeps_state_across_batches(spark, scratch):
    base = _fines_dir(spark, scratch)
    landing = f"{scratch}/landing"
    rows = _rows(0, 17)
    _land(spark, landing, rows[:6])
    _land(spark, landing, rows[6:])
    got = J.custom_fold_stream(spark, landing, base).toPandas()
    table = with_fine(_records(spark, rows), spark.read.parquet(f"{base}/fines.parquet")).toPandas()
    table["k"] = table["issuer_precinct"].fillna(-1)
    assert len(got) == table["k"].nunique()
    for _, r in got.iterrows():
        g = table[table["k"] == (r["issuer_precinct"] if pd.notna(r["issuer_precinct"]) else -1)]["fine"]
        assert r["n"] == len(g)
        assert abs(r["mean_fine"] - g.mean()) < 1e-9 and abs(r["var_samp_fine"] - g.var(ddof=1)) < 1e-9


def test_custom_fold_of_the_callers_own_state(spark, scratch):
    base = _fines_dir(spark, scratch)
    landing, work = f"{scratch}/landing", f"{scratch}/fold"
    newest = StructType([StructField("newest", LongType())])
    output = StructType([StructField("issuer_precinct", IntegerType()), StructField("newest", LongType())])

    def fold():
        return J.custom_fold_stream(
            spark, landing, base, work=work, columns=("summons_number",), start=(0,), state_schema=newest, output_schema=output,
            step=lambda state, chunk: (max(state[0], int(chunk["summons_number"].max())),), merge=max,
            emit=lambda key, state: {"issuer_precinct": key[0], "newest": state[0]}, parts=3)

    rows = _rows(0, 20)
    for part in (rows[12:], rows[:12]):  # the second run resumes with older records
        _land(spark, landing, part)
        got = {r["issuer_precinct"]: r["newest"] for r in fold().collect()}
    want = {}
    for r in _records(spark, rows).select("issuer_precinct", "summons_number").collect():
        want[r[0]] = max(want.get(r[0], 0), r[1])
    assert got == want


def test_upsert_never_lets_an_older_record_replace_a_newer_one(spark, scratch):
    landing = f"{scratch}/landing"
    new = {"summons_number": 7, "violation_code": 14, "recorded_at": T0 + dt.timedelta(days=2)}
    old = {"summons_number": 7, "violation_code": 21, "recorded_at": T0}
    _land(spark, landing, [new, {"summons_number": 8, "violation_code": 38, "recorded_at": T0}])
    _land(spark, landing, [old, old])
    got = {r["summons_number"]: r["violation_code"] for r in J.upsert_current_stream(spark, landing).collect()}
    assert got == {7: 14, 8: 38}


def test_ingest_keeps_every_record_once_across_a_restart(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/ingest"
    rows = _rows(0, 12)
    _land(spark, landing, rows[:4])
    J.ingest_stream(spark, landing, work=work)
    _land(spark, landing, rows[4:])
    got = J.ingest_stream(spark, landing, work=work)
    assert got.count() == 12
    assert got.where(F.col("issue_day").isNull()).count() == 0
    assert sorted(r[0] for r in got.select("summons_number").collect()) == sorted(r["summons_number"] for r in rows)
