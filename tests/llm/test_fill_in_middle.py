"""Fill-in-the-middle examples against a plain version on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from martlens.llm.fill_in_middle import LineSkipList, arrange, fill_in_middle, line_lengths, restore, restore_documents


def plain_version(text, doc_id, percent=100, suffix_first=50):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or c % 100 >= percent:
        return len(lines), "plain", None, None, text
    first, last = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:last]), "".join(lines[last:])
    spm = d % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), output


def texts():
    rng = random.Random(5)
    pieces = ["\n", "\n\n", "a", "long line ", "é", "日本", "😀", "\r\n", " ", "<", "P>", ">"]
    made = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300)]
    return [*made, "", "\n", "one", "x <P> y\nz", "<M>", "\n" * 5000, "line\n" * 70000 + "end"]


def test_every_rank_has_its_position():
    for count in (0, 1, 16, 17, 300, 5000):
        lengths = np.random.RandomState(count).randint(1, 90, count)
        lines = LineSkipList(lengths)
        ends = [0, *np.cumsum(lengths).tolist()]
        assert [lines.position(rank) for rank in range(count + 1)] == ends


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (40, 10)])
def test_examples_match_the_plain_version_and_restore(percent, suffix_first):
    forms = Counter()
    for doc_id, text in enumerate(texts()):
        assert line_lengths(text).tolist() == [len(line) for line in re.findall(r"[^\n]*\n|[^\n]+", text)]
        e = arrange(text, doc_id, 7, percent, suffix_first)
        assert (e.lines, e.form, e.prefix_chars, e.middle_chars, e.output) == plain_version(text, doc_id, percent, suffix_first)
        assert restore(e.output, e.form) == text
        forms[e.form] += 1
    assert set(forms) == {"plain", "psm", "spm"}


def test_odd_documents(odd_docs, no_docs):
    found = restore_documents(fill_in_middle(odd_docs)).collect()
    wanted = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    assert Counter((r.doc_id, r.restored) for r in found) == Counter(wanted)
    outputs = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found if r.doc_id is not None)
    assert outputs == Counter((i, *plain_version(t, i)) for i, t in wanted if i is not None)
    assert fill_in_middle(no_docs).count() == 0
