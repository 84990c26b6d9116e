"""Near-duplicate operators against brute force on small made-up rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from sendwise.llm import near_duplicates as operator
from sendwise.llm.common import components, in_bit_map, possible_matches
from sendwise.llm.near_duplicates import dart_signature, near_duplicates, shingles
from sendwise.llm.near_vectors import near_vectors


def reach(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {i: find(i) for i in ids}


def test_components_match_union_find(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(0, 40)] + [(draw.randrange(100, 300), draw.randrange(100, 300)) for _ in range(120)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    ids = {i for a, b in links if a != b for i in (a, b)}
    assert got == reach(ids, [(a, b) for a, b in links if a != b])


def test_components_of_no_links(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_signature_estimates_weighted_jaccard():
    rng = np.random.default_rng(5)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    x, y = rng.uniform(0.1, 6, 300), rng.uniform(0.1, 6, 300)
    exact = np.minimum(x, y).sum() / np.maximum(x, y).sum()
    same = dart_signature(elements, x, 2048) == dart_signature(elements, y, 2048)
    assert abs(same.mean() - exact) < 0.05


def edited(words, share, draw):
    return [f"new{draw.randrange(10**6)}" if draw.random() < share else w for w in words]


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(7)
    texts = {}
    for family in range(12):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([8, 60, 400]))]
        for _ in range(6):
            texts[len(texts) * 3 + 1] = " ".join(edited(base, draw.choice([0, 0.005, 0.02, 0.3]), draw))
    texts |= {900: None, 901: "", 902: " \n", 903: "two words", 904: "Two  words", 905: "long " * 30000}
    rows = [(i, t, 1, "x") for i, t in texts.items()]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, id int, size string"))
    sets = {i: set(shingles(t)[0].tolist()) for i, t in texts.items()}
    ids = sorted(texts)
    links = [
        (a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    assert {r.doc_id: r.cluster_id for r in got.collect()} == reach(ids, links)


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("dimensions", [3, 16])
def test_near_vectors_match_brute_force(spark, dimensions):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(240):
        centre = np.random.default_rng(i % 40).normal(size=dimensions)
        rows.append((i, (centre + rng.choice([0, 0.05, 0.15, 0.3]) * rng.normal(size=dimensions)).tolist(), i % 2 if i % 17 else None))
    rows += [(500, rows[3][1], 1), (501, rows[3][1], 1), (502, None, 1), (503, [0.0] * dimensions, 1)]
    rows += [(504, [float("nan")] * dimensions, 1), (505, [None] * dimensions, 1), (506, [float("inf")] * dimensions, 1)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, lab in rows if lab is not None and i < 502}
    labels = {i: lab for i, _, lab in rows}
    links = [(a, b) for a in good for b in good if a < b and labels[a] == labels[b] and good[a] @ good[b] >= 0.93]
    wanted = reach([r[0] for r in rows], links)
    assert {r.vec_id: r.component_id for r in got} == wanted
    assert {r.vec_id: r.n_links for r in got} == {i: sum(i in x for x in links) for i in wanted}


def test_near_vectors_without_usable_rows(spark):
    frame = spark.createDataFrame([(1, None, 1)], "vec_id bigint, embedding array<float>, label int")
    assert [tuple(r) for r in near_vectors(frame).collect()] == [(1, 0, 1, True)]
    assert near_vectors(frame.limit(0)).collect() == []


def test_buckets_of_one_document_stay_out_of_the_join(spark, monkeypatch):
    draw, left = random.Random(8), []

    def counted(df, hashes, bits):
        found = possible_matches(df, hashes, bits)
        if "band" in df.columns:
            left.append((df.count(), found.count()))
        return found

    monkeypatch.setattr(operator, "possible_matches", counted)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (20, texts[3] + " end")], "doc_id bigint, text string")
    assert {r.doc_id for r in near_duplicates(docs).where("not kept").collect()} == {20}
    (before, after), = left
    assert before == 21 * operator.BANDS and after <= 2 * operator.BANDS + 2


def test_bit_maps_are_read_in_blocks():
    values = np.arange(1 << 21, dtype=np.uint64)
    bits = np.full(1 << 10, 0b101, np.uint8)
    tracemalloc.start()
    found = in_bit_map(bits, values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == np.isin(values % 8, [0, 2])).all()
    assert peak < values.nbytes / 2
