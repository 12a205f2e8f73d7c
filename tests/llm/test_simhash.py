import random

import numpy as np
import pytest
import xxhash

from medgraph.llm import simhash
from tests.llm.rows import odd_documents, written


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id that each id reaches, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_sliced_masks_equal_counted_bits(radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(5)]
    values = [b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5)))
              for b in base for _ in range(40)]
    masks = simhash.within_radius(np.array(base, np.uint64),
                                  simhash.bit_planes(np.array(values, np.uint64)), radius)
    bits = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")[:, :len(values)]
    assert bits.tolist() == [[int((q ^ v).bit_count() <= radius) for v in values] for q in base]


def test_groups_equal_all_pairs(spark, scratch, monkeypatch):
    # Small blocks, so that the large group is cut and compared block by block.
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(60):
        texts.append(" ".join(rng.choices(words, k=rng.randint(1, 60))))
    long = rng.choices(words, k=400)
    for _ in range(60):
        copy = list(long)
        copy[rng.randrange(400)] = "X"
        texts.append(" ".join(copy))
    texts += texts[:10] + [None, "", " "]
    rows = [(i + 3, t) for i, t in enumerate(texts)]
    folder = written(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), scratch)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"])
           for r in simhash.document_groups(spark, folder).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert len(set(groups.values())) < 80


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 6, 7]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
