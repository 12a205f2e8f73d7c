import random

import pytest

from medgraph.llm import mixing
from tests.llm.rows import odd_documents, written


def plain_targets(sizes):
    """Shares by weight; what lies above the limit is shared out again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    rest = float(sum(sizes.values()))
    while rest > 1e-6:
        free = [s for s in names if target[s] < 3 * sizes[s]]
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(target[s] - 3 * sizes[s], 0) for s in names)
        target = {s: min(t, 3.0 * sizes[s]) for s, t in target.items()}
    return target


def test_budget_search_is_exact_where_it_can_be():
    rng = random.Random(2)
    for _ in range(200):
        lengths = rng.sample(range(1, 60), rng.randint(1, 8))
        counts = [rng.randint(1, 6) for _ in lengths]
        budget = rng.randint(0, sum(n * c for n, c in zip(lengths, counts)))
        take = mixing.fit_budget(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(take, counts))
        got = sum(n * t for n, t in zip(lengths, take))
        assert budget - max(lengths) < got <= budget
    assert sum(mixing.fit_budget([3, 5, 7], [9, 9, 9], 101)[i] * n for i, n in enumerate([3, 5, 7])) == 101


def test_few_long_documents_meet_their_budget():
    def total(lengths, counts, budget):
        take = mixing.fit_budget(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(take, counts))
        return sum(n * t for n, t in zip(lengths, take))

    assert total([50_000, 60_000, 100_000], [1, 1, 1], 110_000) == 110_000
    assert total([50_000, 60_000, 100_000], [1, 1, 1], 100_000) == 100_000
    assert total([0, 70_001, 90_000], [3, 2, 2], 140_002) == 140_002
    rng = random.Random(6)
    for _ in range(50):
        lengths = [rng.randint(20_000, 400_000) for _ in range(6)]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        budget = rng.randint(0, 4 * max(lengths))
        assert total(lengths, [1] * 6, budget) == max(s for s in sums if s <= budget)


def test_sources_come_near_their_targets(spark, scratch):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 90), rng.choice(["a", "b", "b", "b", "ä", "", None, "c"]))
            for i in range(3000)] + [(5000, None, "zero"), (5001, "x " * 40, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    folder = written(docs, scratch)
    got = {r["doc_id"]: r for r in mixing.document_mix(spark, folder).collect()}
    assert got == {r["doc_id"]: r for r in mixing.document_mix(spark, folder).collect()}
    sizes, taken = {}, {}
    for i, text, source in rows:
        size = len((text or "").split())
        assert got[i]["size"] == size and got[i]["taken"] in (0, size, 2 * size, 3 * size)
        sizes[source] = sizes.get(source, 0) + size
        taken[source] = taken.get(source, 0) + got[i]["taken"]
    target = plain_targets(sizes)
    for i, _, source in rows:
        assert got[i]["source_size"] == sizes[source]
        assert got[i]["target"] == pytest.approx(target[source])
    for source, want in target.items():
        assert abs(taken[source] - want) <= 40


def test_rows_without_an_id_and_with_a_repeated_one_keep_their_copies(spark):
    rows = [(None if i % 3 == 0 else i // 9, f"t{i} " + "w " * (i % 7), "ab"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, taken = {}, {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    got = mixing.mix_documents(docs).collect()
    for r in got:
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["text"].split())
    assert {tuple(r) for r in got} <= set(rows) and any(r["doc_id"] is None for r in got)
    for source, want in plain_targets(sizes).items():
        assert abs(taken[source] - want) <= 1


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark)
    assert mixing.document_mix(spark, written(docs, scratch)).count() == docs.count()
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0
