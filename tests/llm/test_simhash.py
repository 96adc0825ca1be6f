"""Near copies by fingerprints against all pairs of a small table.  All texts are made up."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordermart.llm import simhash

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text, n=4):
    words = (text or "").lower().encode().split()
    grams = [b" ".join(words[k : k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def grouped(prints, differing):
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= differing:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: find(k) for k in prints}


def test_near_copies_equal_all_pairs(spark):
    random = Random(3)
    words = [f"w{k}" for k in range(60)]
    texts = [None, "", " \t", "One two", "one  TWO", "a b c d"]
    for _ in range(25):
        own = random.choices(words, k=random.choice([3, 30, 200]))
        for changed in range(random.randint(1, 8)):
            copy = list(own)
            for _ in range(changed // 2):
                copy[random.randrange(len(copy))] = "x"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], DOCS).repartition(5)
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    found = {row.doc_id: (int(row.fingerprint, 16), row.component_id) for row in simhash.near_copies(docs).collect()}
    want = grouped(prints, 4)
    assert found == {k: (prints[k], want[k]) for k in prints}
    assert simhash.near_copies(docs.limit(0)).collect() == []


def test_a_long_text_is_read_in_stretches(monkeypatch):
    text = " ".join(f"word{k % 91}  \n" for k in range(3000))
    want = plain_fingerprint(text)
    monkeypatch.setattr(simhash, "_STRETCH", 1000)
    assert simhash.fingerprint(text.encode()) == want


@pytest.mark.parametrize("crowd", [20_000, 40])
def test_links_join_what_all_pairs_join(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    random = Random(7)
    centres = [random.getrandbits(64) for _ in range(4)]
    values = {k ^ sum(1 << bit for bit in random.sample(range(64), random.randint(0, 5))) for k in centres for _ in range(150)}
    prints = {k: k for k in values}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.links(spark.createDataFrame([(k,) for k in signed], "fingerprint long"), 4).collect()
    root = dict(prints)

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in ((row.a % 2**64, row.b % 2**64) for row in links):
        assert (a ^ b).bit_count() <= 4
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert {k: find(k) for k in prints} == grouped(prints, 4)
