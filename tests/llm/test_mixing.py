"""Mixes of sources against a plain version on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martlens.llm.mixing import mix, mixed_texts

WEIGHTS = (5, 2, 1)


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def plain_targets(sizes: dict, max_epochs=3) -> dict:
    """Give every source its share, then reshare what is above a limit until nothing is."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(max_epochs * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: max_epochs * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] >= max_epochs * sizes[s]}
        if not above:
            return target
        full |= above


def check(rows, wanted_sizes):
    by_source = {}
    for row in rows:
        by_source.setdefault(row.source, []).append(row)
    targets = plain_targets(wanted_sizes)
    assert set(by_source) == set(targets)
    for source, members in by_source.items():
        assert {r.source_size for r in members} == {wanted_sizes[source]}
        assert all(r.target == pytest.approx(targets[source]) for r in members)
        ties = max(Counter((r.doc_id, r.size) for r in members).values())
        assert abs(sum(r.taken for r in members) - targets[source]) < 1 + ties
        assert all(0 <= r.taken <= 3 * r.size and r.taken == r.repeats * r.size + r.part for r in members)
        assert len({r.repeats for r in members}) == 1
        assert sum(0 < r.part < r.size for r in members) <= ties


@pytest.mark.parametrize("seed", range(3))
def test_mix_matches_plain_water_filling(spark, seed):
    rng = random.Random(seed)
    names = ["web", "Web", "books", "é", "zz", "😀", "", None, "code", "empty"][: 4 + 3 * seed]
    share = [2.0 ** rng.randrange(9) for _ in names]
    rows = []
    for doc_id in range(1500):
        source = rng.choices(names, share)[0]
        count = 0 if source == "empty" else rng.choice([0, 1, 5, 40, 900])
        rows.append((doc_id, " ".join(["w x"] * count), source, 1))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int").repartition(5)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += words(text)
    found = mix(docs).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, words(t)) for i, t, _, _ in rows)
    check(found, sizes)
    again = mix(docs.repartition(3)).collect()
    assert sorted((r.doc_id, r.taken) for r in found) == sorted((r.doc_id, r.taken) for r in again)


def test_mixed_texts_hold_the_words_that_the_mix_takes(spark):
    rows = [(i, f" a{i}\tb c\n d e ", "abc"[i % 3 if i % 5 else 0]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = {r.doc_id: r.taken for r in mix(docs).collect()}
    texts = Counter()
    whole = {i: text for i, text, _ in rows}
    for row in mixed_texts(docs).collect():
        assert whole[row.doc_id].startswith(row.text)
        texts[row.doc_id] += words(row.text)
    assert texts == Counter({i: n for i, n in taken.items() if n})


def test_odd_rows(odd_docs, no_docs):
    docs = odd_docs.withColumn("source", odd_docs["lang"])
    found = mix(docs).collect()
    assert len(found) == odd_docs.count()
    check(found, {"en": sum(words(r.text) for r in odd_docs.collect())})
    assert mix(docs.where("text IS NULL")).agg({"taken": "sum"}).first()[0] == 0
    assert mix(no_docs.withColumn("source", no_docs["lang"])).count() == 0
