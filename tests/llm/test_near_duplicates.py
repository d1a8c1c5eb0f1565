"""SimHash groups and vector search against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meetinghouse.llm import components, search, simhash
from tests.llm.rows import collected, documents, odd_texts, sentence


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [words[i:i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, bits=4):
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            root[i] = min(root[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= bits)
    return root


def test_documents_are_grouped_as_by_comparing_all_pairs(spark):
    rng = random.Random(4)
    long = [sentence(rng, 300) for _ in range(5)]
    texts = odd_texts() + long + [t.replace("an", "on", 1) for t in long] + long[:2] * 3
    docs = documents(spark, texts).withColumn("component_id", F.lit("taken"))
    found = collected(simhash.near_duplicates(docs))
    values = [slow_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == values
    assert [found[i]["component_id"] for i in range(len(texts))] == slow_groups(values)
    kept = [i for i in found if found[i]["is_first"]]
    assert sorted(kept) == sorted(set(slow_groups(values)))


def test_missing_and_repeated_ids(spark):
    docs = documents(spark, ["one two three four five"] * 3 + ["other"] * 2)
    docs = docs.withColumn("doc_id", F.expr("CASE WHEN text = 'other' THEN NULL WHEN doc_id > 0 THEN 7 END"))
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r.component_id or 0, r.is_first) for r in rows) == [
        (0, False), (0, True), (7, False), (7, False), (7, True)]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [2, 3, 4, 6])
def test_grid_cells_meet_for_every_close_pair(bits):
    rng = np.random.default_rng(bits)
    left = rng.integers(0, 2**63, 200, dtype=np.uint64)
    right = left.copy()
    for i in range(len(right)):
        for bit in rng.choice(64, bits, replace=False):
            right[i] ^= np.uint64(1 << int(bit))
    visited = [set(cells) for cells in simhash.grid_cells(np.concatenate([left, right]), bits).tolist()]
    assert all(visited[i] & visited[i + 200] for i in range(200))
    # Fingerprints that have nothing to do with each other stay apart.
    assert not any(visited[i] & visited[i + 1] for i in range(199)) or bits > 4


def test_crowded_cells_are_linked_block_by_block(spark):
    centre = 0x0123456789ABCDEF
    near = [centre] + [centre ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)]
    values = spark.createDataFrame([(v,) for v in near], "fingerprint bigint")
    links = simhash.close_links(values, max_bits=4, block=16)
    assert {r.root for r in components.components(links).collect()} == {min(near)}


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(3, 3)]
    frame = spark.createDataFrame(links, "a bigint, b bigint")
    found = {r.node: r.root for r in components.components(frame).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}}


def slow_search(vectors, queries, k):
    good = {i: np.floor(64 * np.array(v, np.float64)) for i, v in vectors
            if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    out = []
    for q in sorted(set(queries) & set(good)):
        exact = {i: sum(int(a) * int(b) for a, b in zip(good[q], v)) for i, v in good.items()}
        most = search.LARGEST
        scores = sorted((-min(max(s, -most), most), i) for i, s in exact.items() if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("spread", [0.01, 1.0, 1e4, 1e8])
def test_search_finds_the_highest_scores(spark, spread):
    rng = np.random.default_rng(0)
    vectors = [(i, (rng.normal(size=8) * spread).tolist()) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 420)]
    vectors += [(500, None), (501, [1.0, None]), (502, [float("nan")] * 8), (503, [float("inf")]),
                (504, []), (505, [2.0 * spread]), (None, [1.0] * 8), (506, [0.0] * 8)]
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    asked = frame.filter("vec_id % 20 = 0 OR vec_id > 499")
    found = search.top_k(frame, asked, k=7).orderBy("query_id", "rank").collect()
    ids = [r.vec_id for r in asked.collect()]
    assert [tuple(r) for r in found] == slow_search(vectors, ids, 7)


def test_search_with_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0]), (2, [-1.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in search.top_k(frame, frame, k=5).orderBy("query_id").collect()] == [
        (1, 1, 2, -4096), (2, 1, 1, -4096)]
    assert search.top_k(frame.filter("vec_id > 9"), frame, k=5).count() == 0
    assert search.top_k(frame, frame.filter("vec_id > 9"), k=5).count() == 0
