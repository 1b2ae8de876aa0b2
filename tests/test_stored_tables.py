"""Stored tables of current tickets, sorted CSV files and the linear forecast, on rows built here.

The rows are made up for the tests, with blanks, quotes and line breaks as clerks may type them.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticketlens.operators.ml import least_squares, predict_linear
from ticketlens.operators.versions import latest_versions
from ticketlens.plans.refresh import TicketTables
from ticketlens.sources import upserts
from ticketlens.sources.files import _count_quotes, read_sorted_csv, write_sorted_csv
from ticketlens.sources.upserts import CurrentTable

T0 = dt.datetime(2022, 1, 1)
RECORDS = "summons_number long, violation_code int, issue_date string, recorded_at timestamp_ntz"


def _records(spark, n: int, seed: int = 1):
    draw = random.Random(seed)
    return spark.createDataFrame(
        [(draw.randint(1, n // 2), draw.choice([14, 21, None]), draw.choice(["03/01/2022", "03/02/2022", "bad", None]),
          T0 + dt.timedelta(days=draw.randint(0, 20))) for _ in range(n)], RECORDS)


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("sizes", [[120], [40, 40, 40], [100, 15, 5], [1, 1, 2, 4, 112]])
def test_merged_batches_give_the_newest_versions(spark, scratch, sizes):
    rows = _records(spark, 120).collect()
    table, start = CurrentTable(spark, scratch), 0
    assert table.read() is None
    for i, size in enumerate(sizes):
        batch = spark.createDataFrame(rows[start:start + size], RECORDS)
        table.merge(batch, "stream", str(i))
        table.merge(batch.limit(0), "stream", str(i))  # a retried batch changes nothing
        start += size
    want = _rows(latest_versions(spark.createDataFrame(rows, RECORDS)))
    assert _rows(table.read()) == want
    table.compact()
    plan = table.read()._jdf.queryExecution().toString()
    assert "Window" not in plan and _rows(table.read()) == want
    table.compact()
    table.merge(spark.createDataFrame([(1, 99, None, T0 + dt.timedelta(days=99))], RECORDS), "late")
    assert table.read().where("summons_number = 1").first()["violation_code"] == 99


def test_a_large_table_is_merged_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(upserts, "TASK_ROWS", 4)
    records = _records(spark, 120)
    table = CurrentTable(spark, scratch)
    table.merge(records, "stream", "0")
    assert len(table.read().inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert _rows(table.read()) == _rows(latest_versions(records))


def test_a_merge_ranks_only_the_records_of_repeated_tickets(spark, scratch, monkeypatch):
    ranked = []
    monkeypatch.setattr(upserts, "latest_versions", lambda rows, *names: ranked.append(rows.count()) or latest_versions(rows, *names))
    numbers = [[*range(100), 1, None, None], [*range(100, 200), 5, None]]
    batches = [spark.createDataFrame([(n, 14 + i, None, T0 + dt.timedelta(i)) for n in batch], RECORDS) for i, batch in enumerate(numbers)]
    table = CurrentTable(spark, scratch)
    for i, batch in enumerate(batches):
        table.merge(batch, "stream", str(i))
    assert ranked == [4, 4]
    assert _rows(table.read()) == _rows(latest_versions(batches[0].union(batches[1])))


def test_parts_grow_slower_than_batches(spark, scratch):
    table = CurrentTable(spark, scratch)
    for i in range(9):
        table.merge(spark.range(i, i + 1).select(F.col("id").alias("summons_number"), F.lit(T0).alias("recorded_at")), "s", str(i))
    assert len(table._parts().folders) <= 3 and table.read().count() == 9


def test_a_batch_is_written_once(spark, scratch):
    table = CurrentTable(spark, scratch)
    for i in range(2):
        table.merge(_records(spark, 40, i), "stream", str(i))
    assert len(list(Path(scratch).glob("part-*"))) == 2 and len(table._parts().folders) == 1


def test_quotes_are_counted_over_the_batches_of_a_block():
    lines = [("a", 0, '"x'), ("a", 0, "y"), ("a", 0, 'z"'), ("a", 0, "n"), ("a", 9, 'm"'), ("a", 9, "k"), ("b", 9, '"')]
    rows = pa.table({"value": [v for *_, v in lines], "file": [f for f, *_ in lines], "block": [b for _, b, _ in lines],
                     "line": range(len(lines))})
    want = [(1, 0, 1, 0), (0, 1, 1, 1), (1, 1, 1, 2), (0, 0, 2, 2), (1, 0, 1, 0), (0, 1, 1, 1), (1, 0, 1, 0)]
    for size in (1, 2, 3, 7):
        got = pa.Table.from_batches(_count_quotes(iter(rows.to_batches(max_chunksize=size))))
        assert [tuple(r.values()) for r in got.select(["quotes", "odd", "if_outside", "if_inside"]).to_pylist()] == want


def test_a_stopped_load_is_done_again(spark, scratch, monkeypatch):
    fines = spark.createDataFrame([(14, 115, 100), (21, 65, 45)], "violation_code int, fine_96th_below int, fine_other_streets int")
    old = spark.createDataFrame([(1, 14, "03/01/2022", T0), (2, 14, "03/01/2022", T0), (2, 14, "03/01/2022", T0)], RECORDS)
    new = spark.createDataFrame([(2, 21, "03/02/2022", T0 + dt.timedelta(1)), (1, 21, "03/05/2022", T0 - dt.timedelta(1)),
                                 (3, None, None, T0)], RECORDS)
    tables = TicketTables(spark, scratch, fines)
    tables.load(old, "old")
    with monkeypatch.context() as stopped:
        stopped.setattr(CurrentTable, "_commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            tables.load(new, "new")
    assert tables.log().count() == 1
    for _ in range(2):
        tables.load(new, "new")
        assert [tuple(r) for r in tables.log().orderBy("current_tickets").collect()] == [
            ("old", 3, 2, 0, 1, 2, 200), ("new", 3, 1, 1, 2, 3, 145)]
    assert {(str(r[0]), r[1], r[2]) for r in tables.days().collect()} == {
        ("2022-03-01", 1, 100), ("2022-03-02", 1, 45), ("None", 1, 0)}


def test_sorted_csv_keeps_every_value_and_its_place(spark, scratch):
    texts = ["  W 52 ST ", 'say "no"', "two\nlines", "a,b", "back\\slash", "x", None, "漢字", "\ttab\t"]
    rows = [(i * 7 % 101, texts[i % len(texts)]) for i in range(101)]
    write_sorted_csv(spark.createDataFrame(rows, "n int, street string").repartition(5), f"{scratch}/csv", ["n"])
    back = [tuple(r) for r in read_sorted_csv(spark, f"{scratch}/csv").orderBy("position").collect()]
    assert back == [(i + 1, str(n), text) for i, (n, text) in enumerate(sorted(rows, key=lambda r: r[0]))]


@pytest.mark.parametrize("dependent", [False, True])
def test_linear_forecast_is_the_least_squares_solution(spark, dependent):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(60, 3)) * [1, 20, 0.1] + [0, 50, 3]
    if dependent:
        x[:, 2] = 2 * x[:, 0] - x[:, 1]
    y = (1000 + x @ [30, -4, 7] + draw.normal(size=60) * 9).astype(int)
    rows = [(*map(float, xs), int(n), "train" if i < 40 else "test") for i, (xs, n) in enumerate(zip(x, y))]
    days = spark.createDataFrame(rows, "a double, b double, c double, num_tix long, role string")
    got = [r["prediction"] for r in predict_linear(days, least_squares(days, ["a", "b", "c"])).collect()]
    full = np.column_stack([np.ones(60), x])
    want = full @ np.linalg.lstsq(full[:40], y[:40], rcond=None)[0]
    assert np.allclose(got, want, rtol=1e-7)
    assert least_squares(days.where("role = 'test'"), ["a", "b"]) is None
    assert predict_linear(days, None).where("prediction IS NOT NULL").count() == 0
