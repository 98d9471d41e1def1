"""Tokenizer alignment against a plain version that walks over bytes."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from martlens.llm.token_alignment import aligned_documents, byte_level_vocabulary, pair_counts, piece_vocabulary, score_alignment
from tests.llm.conftest import sentence

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ids(packed):
    return np.frombuffer(packed, "<i4").tolist()


@pytest.fixture(scope="module")
def plain_align():
    tokenizer, model = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    decoder = ByteLevel()
    tokens_a, tokens_b = byte_level_vocabulary(A).tokens, piece_vocabulary(B).tokens

    def align(text):
        """Token counts, groups, and the links (a, b) of a text."""
        if not text:
            return 0, 0, "", []
        a, b = tokenizer.encode(" " + text, add_special_tokens=False), model.encode(text)
        assert decoder.decode(a.tokens) == " " + text
        spelled = b"".join(tokens_b[i].as_py() for i in b)
        if spelled != (" " + text).encode():
            return 0, 0, "", []
        ends_a, ends_b, at = {}, {}, 0
        for i in a.ids:
            at += len(tokens_a[i].as_py())
            ends_a[at] = i
        at = 0
        for i in b:
            at += len(tokens_b[i].as_py())
            ends_b[at] = i
        common = sorted(ends_a.keys() & ends_b.keys())
        links = [(ends_a[end], ends_b[end]) for end in common]
        sides = []
        for ends in (ends_a, ends_b):
            text_of = {end: "," for end in ends} | {end: ";" for end in common}
            sides.append("".join(f"{i}{text_of[end]}" for end, i in ends.items())[:-1].split(";"))
        groups = ["|".join(pair) for pair in zip(*sides)]
        return len(a.ids), len(b), ";".join(groups), links

    return align


def test_alignment_matches_the_plain_version(spark, odd_docs, no_docs, plain_align):
    texts = [
        sentence(8, 700), "two  spaces", " leading", "trailing ", "tab\there\r\nline\n\n", "<|endoftext|> <s> </s> <unk> <0x41>", "▁ under", "ﬁ ½ é",
        "日本語 漢字 🤷🏽 ünïcödé", "\u0000 zero", "x" * 500, "the same text", "the same text", "don't 12345 stop!!!", "　wide", " ",
    ]
    more = spark.createDataFrame([(100 + i, t, "en", "k", 0, 1) for i, t in enumerate(texts)], odd_docs.schema)
    docs = odd_docs.unionByName(more)
    rows = [(r.doc_id, *plain_align(r.text)) for r in docs.collect()]
    assert any(n_a == 0 for i, n_a, *_ in rows if i and i >= 100) and sum(n_a > 0 for _, n_a, *_ in rows) > 15
    aligned = aligned_documents(docs, A, B).cache()
    assert Counter((r.doc_id, r.n_a, r.n_b, r.groups, tuple(zip(ids(r.a), ids(r.b)))) for r in aligned.collect()) == Counter(
        (i, n_a, n_b, groups, tuple(links)) for i, n_a, n_b, groups, links in rows
    )
    counts = Counter(link for *_, links in rows for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    assert {(r.a, r.b): (r.links, r.best) for r in pair_counts(aligned).collect()} == {p: (n, n == most[p[1]]) for p, n in counts.items()}
    assert Counter((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in score_alignment(aligned).collect()) == Counter(
        (i, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links)) for i, *_, links in rows
    )
    assert score_alignment(aligned_documents(no_docs, A, B)).count() == 0


def test_vocabularies_bound_the_pairs():
    a, b = (set(v.tokens.to_pylist()) for v in (byte_level_vocabulary(A), piece_vocabulary(B)))
    pairs = sum(t[i:] in b for t in a for i in range(len(t))) + sum(t[i:] in a for t in b for i in range(1, len(t)))
    assert pairs <= sum(map(len, a)) + sum(map(len, b)) and pairs < 300_000
