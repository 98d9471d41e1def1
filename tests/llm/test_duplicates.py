"""Exact and near duplicates, components and vectors against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from martlens.llm.components import components
from martlens.llm.embeddings import near_duplicate_vectors
from martlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from martlens.llm.near_duplicates import BLOCK_CLASSES, drop_near_duplicates, near_duplicates
from tests.llm.conftest import sentence


def groups(nodes, links):
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("task_links", [10**6, 0])
def test_components_in_one_task_and_in_many(spark, task_links):
    rng = random.Random(4)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 130)]
    rows = [*links, (None, 1), (2, None), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(rows, "a bigint, b bigint"), task_links).collect()}
    linked = [(a, b) for a, b in links if a != b]
    assert found == groups({n for link in linked for n in link}, linked)


def test_exact_duplicates(odd_docs, no_docs):
    rows = odd_docs.collect()
    found = exact_duplicates(odd_docs).collect()
    sizes = Counter(r.text or "" for r in rows)
    assert sorted(r.group_size for r in found) == sorted(sizes[r.text or ""] for r in rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(sizes) == len({r.text_sha256 for r in found})
    assert {r.keep_id for r in found if r.doc_id == 1} == {2} and {r.keep_id for r in found if r.doc_id == 4} == {5}
    assert all(r.doc_id == r.keep_id for r in kept)
    left = drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter((r.doc_id, r.text or "") for r in left.collect()).keys() == {
        (max((r.doc_id for r in rows if (r.text or "") == text and r.doc_id is not None)), text) for text in sizes
    }
    assert left.count() == len(sizes)
    assert exact_duplicates(no_docs).count() == drop_exact_duplicates(no_docs).count() == 0


def brute_near(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        width = min(words, len(found))
        sets[doc_id] = {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set()
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return {doc_id: (len(s), groups(sets, links)[doc_id]) for doc_id, s in sets.items()}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(9)
    base = sentence(5, 200).split()
    rows = [(i, sentence(i, rng.randrange(1, 80))) for i in range(100, 160)]
    for i in range(40):
        changed = list(base)
        for _ in range(rng.randrange(12)):
            changed[rng.randrange(200)] = "changed"
        rows.append((i, " ".join(changed)))
    rows += [(200, "One TWO"), (201, "one two"), (202, None), (203, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_near(rows, 4, 80)


def test_large_family_is_compared_in_blocks(spark):
    base = sentence(6, 120).split()
    rows = [(i, " ".join([*base[: i % 119], f"v{i}", *base[i % 119 :]])) for i in range(BLOCK_CLASSES + 60)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 5)
    assert found.where("component_id = 0").count() == len(rows) and found.where("kept").count() == 1


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    component = defaultdict(set)
    for r in found:
        component[r.doc_id].add(r.component_id)
    assert len(found) == odd_docs.count()
    assert component[2] == component[3] == {1} and component[8] == {7} and component[4] == {4} and component[None] == {None}
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert {1, 4, 5, 6, 7, 9, None} <= {r.doc_id for r in left.collect()} and not {2, 3, 8} & {r.doc_id for r in left.collect()}
    assert near_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.RandomState(3)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * rng.choice([0.0, 0.05, 0.15])).tolist() for i in range(400)]
    labels = [int(i % 3) for i in range(400)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(400, dtype=bool)
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, vectors[0], None), (905, [], 1), (906, [1.0], 1)]
    rows = [(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels))] + odd
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    got = np.array([found[i].n_links for i in range(400)])
    assert (got <= near.sum(axis=1)).all() and got.sum() >= 0.95 * near.sum()
    label = groups(range(400), np.argwhere(near).tolist())
    assert np.mean([found[i].component_id == label[i] for i in range(400)]) >= 0.95
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _, _ in odd)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0
