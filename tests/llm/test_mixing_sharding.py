"""Budget fitting against brute force, and mixtures and shards of rows that the tests build."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from ticketlens.llm.mixing import fit_budget, mix_sources, share_targets
from ticketlens.llm.ranks import with_positions
from ticketlens.llm.sharding import interleave_shards


def test_targets_stop_at_three_times_the_size():
    assert share_targets([100, 100, 10], [5, 2, 1], 210) == pytest.approx([131.25, 52.5, 26.25])
    assert share_targets([10, 100, 100], [5, 2, 1], 210) == pytest.approx([30, 120, 60])
    assert share_targets([0, 0], [5, 2], 0) == [0, 0]


def test_budget_is_met_as_well_as_possible():
    rng = np.random.default_rng(3)
    for _ in range(60):
        sizes = np.sort(rng.choice(np.arange(1, 30), 4, replace=False))
        counts = rng.integers(1, 5, 4)
        budget = int(rng.integers(0, sizes @ counts + 1))
        taken = fit_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and sizes @ taken <= budget
        best = max(s for t in product(*(range(c + 1) for c in counts)) if (s := int(sizes @ t)) <= budget)
        assert sizes @ taken == best


@pytest.mark.parametrize("copies", [1, 40, 4000])
def test_short_and_long_documents_give_the_same_share(copies):
    sizes = np.arange(20, 501)
    counts = np.full(len(sizes), copies)
    for share in (0.1, 0.36, 0.9):
        budget = round(share * int(sizes @ counts))
        taken = fit_budget(sizes, counts, budget, seed=5)
        assert sizes @ taken == budget
        for part in np.array_split(np.arange(len(sizes)), 4):
            assert taken[part].sum() == pytest.approx(share * counts[part].sum(), abs=12)


def test_documents_beyond_the_budget_do_not_change_the_shares():
    taken = fit_budget(np.array([3, 50, 500, 10_000_000]), np.array([1000, 1000, 2000, 2]), 100_000)
    assert taken[3] == 0 and taken[:3] == pytest.approx([95, 95, 190], abs=20)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 9}", 1 + i * i % 97, "clash") for i in range(600)]
    rows += [(5, None, 7, "clash"), (5, None, 7, "clash"), (None, "hot", None, None), (900, "s0", 0, None)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long, shard string").repartition(5)


def test_positions_have_no_gaps(docs):
    got = defaultdict(list)
    for r in with_positions(docs, [docs["size"], docs["doc_id"]], "source").collect():
        got[r["source"]].append((r["position"], r["total"], r["size"] is not None, r["size"]))
    for rows in got.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows))) and {r[1] for r in rows} == {len(rows)}
        assert [r[2:] for r in rows] == sorted(r[2:] for r in rows)


def test_mix_meets_its_targets_and_agrees_with_itself(docs):
    mix = mix_sources(docs, lambda i: (5, 2, 1)[i % 3])
    rows = mix.collect()
    assert len(rows) == 604
    taken = Counter()
    for r in rows:
        assert 0 <= r["repeats"] <= 3
        taken[r["source"]] += r["repeats"] * (r["size"] or 0)
    for r in rows:
        assert abs(taken[r["source"]] - r["target"]) <= (7 if r["source"] is None else 1)
    again = mix_sources(docs.repartition(2), lambda i: (5, 2, 1)[i % 3]).collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))


def test_every_shard_holds_the_mixture(docs):
    rows = interleave_shards(docs, 7).collect()
    shards, slots = defaultdict(Counter), defaultdict(list)
    for r in rows:
        shards[r["shard"]][r["source"]] += 1
        slots[r["shard"]].append(r["slot"])
    assert sorted(shards) == list(range(7)) and len(rows) == 604
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [sum(c.values()) for c in shards.values()]
    assert max(counts) - min(counts) <= 1
    assert all(abs(c["hot"] - 401 / 7) <= 2 for c in shards.values())


def test_empty_tables_and_more_shards_than_rows(docs):
    assert interleave_shards(docs.where("false"), 4).count() == 0
    assert mix_sources(docs.where("false"), lambda i: 1).count() == 0
    few = interleave_shards(docs.limit(3), 24).collect()
    assert len({r["shard"] for r in few}) == 3 and {r["slot"] for r in few} == {0}
