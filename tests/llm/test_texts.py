"""Tokens, packing, scores, pages and licences against plain versions."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from martlens.llm import quality
from martlens.llm.byte_bpe import decode_documents, encode_documents, encoding
from martlens.llm.html_text import extract_pages, page_text
from martlens.llm.language_model import DISCOUNT, score_documents
from martlens.llm.licenses import scan_licenses
from martlens.llm.packing import WordTokenizer, pack, pack_documents, packed_sequences, plan_packing, rounded_lengths, token_pieces
from martlens.llm.quality import fit_quality_model, keep_good, learn_quality, quality_scores
from martlens.llm.token_counts import WORD_START, UnigramCounter, token_counts
from tests.llm.conftest import sentence

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("chunk, overlap", [(32768, 512), (50, 12)])
def test_byte_bpe_round_trip(odd_docs, no_docs, chunk, overlap):
    found = decode_documents(encode_documents(odd_docs, RANKS, chunk, overlap), RANKS).collect()
    ids = Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in found)
    texts = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    assert ids == Counter((i, tuple(encoding(RANKS).encode_ordinary(t)), t.encode()) for i, t in texts)
    assert encode_documents(no_docs, RANKS).count() == 0


def test_packing_keeps_every_token_once(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    packed = pack(token_pieces(odd_docs, path, 256), 256)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(path)
    wanted = Counter()
    for row in odd_docs.collect():
        wanted[row.doc_id] += len(tokenizer.encode(row.text or "", add_special_tokens=False).ids) + 1
        if row.doc_id == 9:
            ids = tokenizer.encode(row.text, add_special_tokens=False).ids + [1]
            pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == 9)
            assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == ids
    got = Counter()
    for row in rows:
        got[row.doc_id] += row.length
    assert got == wanted
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 256
    assert {r.sequence_id: len(r.ids) // 4 for r in packed_sequences(packed).collect()} == filled
    assert pack(token_pieces(no_docs, path)).count() == 0


def test_packing_plan_is_near_the_lower_bound():
    rng = np.random.RandomState(1)
    histogram = dict(Counter(np.clip(rng.exponential(30, 5000).astype(int) + 1, 1, 128).tolist()))
    plan = plan_packing(histogram, 128)
    used = Counter()
    for size, first, end, _, _ in plan.rows:
        used[size] += end - first
    assert used == histogram
    assert plan.sequences <= 1.01 * sum(s * n for s, n in histogram.items()) / 128 + 2


@pytest.mark.parametrize("seed", range(12))
def test_packing_plan_of_few_large_pieces_ends_near_the_lower_bound(seed):
    rng = np.random.RandomState(seed)
    lengths = [rng.randint(1, 2049, 600), np.clip(rng.exponential(600, 174), 1, 2048), np.where(rng.rand(2000) < 0.3, 2048, rng.lognormal(5, 1, 2000).clip(1, 2048))]
    counts = Counter(lengths[seed % 3].astype(int).tolist())
    sizes = rounded_lengths(counts)
    histogram = Counter()
    for length, count in counts.items():
        histogram[sizes[length]] += count
    assert len(histogram) <= 128
    plan, used = plan_packing(histogram, 2048), Counter()
    for size, first, end, _, _ in plan.rows:
        used[size] += end - first
    assert used == histogram
    assert plan.sequences <= 1.04 * sum(s * n for s, n in histogram.items()) / 2048 + 2


def test_plain_words_have_the_ids_of_the_whole_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    text = "Plain words, ÀÉÎÖÜ Straße ñandú ÿ! don't a1b2 x.y e\u0301te\u0301 Ǆ İstanbul ΣΑΣ \u00aa \u00b5m ÷ × ...?! Hello,hello HELLO " + "long" * 30
    ids = np.frombuffer(WordTokenizer(path).encode(text + "\n" + text), "<u4").tolist()
    assert ids == 2 * Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packed_pieces_carry_the_checksum_of_their_ids(odd_docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = token_pieces(odd_docs, path).collect()
    wanted = Counter((r.doc_id, r.start, r.length, zlib.crc32(r.ids)) for r in pieces)
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in pack_documents(odd_docs, path).collect()) == wanted


@pytest.mark.parametrize("length, sequences", [(17, 10), (1, 1)])
def test_packing_fills_sequences_with_short_pieces(spark, length, sequences):
    pieces = spark.range(1200).selectExpr("id", f"{length}L AS length")
    assert pack(pieces, 2048).select("sequence_id").distinct().count() == sequences


def test_language_model_matches_plain_counts(odd_docs, no_docs):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")) + [None]) for r in odd_docs.collect()]
    learned = [w for i, w in rows if i is None or zlib.crc32(str(i).encode()) % 10]
    count = Counter(w for words in learned for w in words)
    pairs = Counter(p for words in learned for p in zip([0, *words], words))
    total, kinds = Counter(), Counter()
    for (before, _), n in pairs.items():
        total[before] += n
        kinds[before] += 1
    tokens = sum(count.values())
    alone = lambda w: (count[w] + 0.1) / (tokens + 0.1 * (len(count) + 1))

    def after(v, w):
        rest = DISCOUNT * kinds[v] / total[v] if total[v] else 1
        return (max(pairs[v, w] - DISCOUNT, 0) / total[v] if total[v] else 0) + rest * alone(w)

    wanted = sorted((len(w), sum(count[t] > 0 for t in w), sum(math.log10(alone(t)) for t in w), sum(math.log10(after(*p)) for p in zip([0, *w], w))) for _, w in rows)
    for shard_entries in (10**6, 2000):
        found = sorted((r.n_tokens, r.n_known, r.base_score, r.score) for r in score_documents(odd_docs, 10, shard_entries).collect())
        assert [f[:2] for f in found] == [w[:2] for w in wanted]
        assert np.allclose([f[2] for f in found], [w[2] for w in wanted])
        assert all(abs(f[3] - w[3]) <= 0.03 * f[0] for f, w in zip(found, wanted))
    assert score_documents(no_docs).count() == 0


def test_quality_on_held_out_texts(spark, odd_docs, no_docs):
    # Made up for the test: the bad texts repeat themselves or are full of symbols.
    rows = [(i, sentence(i, 80) if i % 3 else " ".join([f"w{i}###"] * 40 + [f"%%{i}"] * 20)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), "x") for i, _ in rows] + [(None, 1, ""), (5, None, "")], "doc_id bigint, quality int, text string")
    model = learn_quality(docs, labels)
    held_out = quality_scores(docs, model).where("held_out").collect()
    assert len(held_out) > 100 and np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held_out]) > 0.97
    assert keep_good(odd_docs, model).columns == odd_docs.columns
    assert all(0 <= r.score <= 1 for r in quality_scores(odd_docs, model).collect())
    assert learn_quality(no_docs, labels.limit(0)).prior == 0.5 and quality_scores(no_docs, model).count() == 0
    assert fit_quality_model(["a"], []).prior == 1


def test_token_counts_match_plain_search(odd_docs, no_docs):
    pieces = ["a", "b", "ab", "ba", "aba", WORD_START, WORD_START + "a", "bb"]
    scores = {piece: -1.0 - 0.37 * i for i, piece in enumerate(pieces)}

    def best(text):
        if not text:
            return 0.0, 0
        options = [(scores[text[:n]] + best(text[n:])[0], 1 + best(text[n:])[1]) for n in range(1, 5) if text[:n] in scores]
        return max(options, key=lambda o: o[0])

    texts = ["ab abab aab", "bbbab", "", "abab bbabb ab"]
    found = UnigramCounter(scores).count(texts)
    assert found == [(len(t.split()), sum(best(WORD_START + w)[1] for w in t.split())) for t in texts]
    counted = token_counts(odd_docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()
    assert len(counted) == odd_docs.count() and all((r.n_words == 0) == (r.n_tokens == 0) for r in counted)
    assert token_counts(no_docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).count() == 0


def test_long_labelled_texts_stay_in_spark(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "é" * 1000) for i in range(40)] + [(99, None)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")
    learned = []
    monkeypatch.setattr(quality, "SAMPLE_CHARS", 5000)
    monkeypatch.setattr(quality, "fit_quality_model", lambda good, bad, prior: learned.extend([good, bad]))
    quality.learn_quality(docs, labels)
    # Half of the characters for each class, and the text that reaches them is whole.
    assert [sum(map(len, texts)) for texts in learned] == [3000, 3000]


def test_page_text():
    html = """<head><title>No</title><script>var t="</p>"</script></head><h1>A  b</h1><p>One <b>bold</b>
      word<p>two<br>lines<div hidden>no<p>no</div><ul><li>x<li>y<ol><li>z</ol></ul>
      <table><tr><th>Name<th>N<tr><td>long name<td>1</table><p style="display:none">no</p>&copy; end"""
    assert page_text(html) == (
        "A b\n\nOne bold word\n\ntwo\nlines\n\n- x\n- y\n  1. z\n\nName       N\nlong name  1\n\n© end"
    )
    assert page_text("") == "" and page_text("<div>" * 3000 + "deep</p></td>") == "deep"


def test_page_text_after_a_head_without_end_tag():
    assert page_text("<html><head><meta charset=utf-8><title>T</title><script>1</script>\n<p>Text<p>more") == "Text\n\nmore"
    assert page_text("<head><title>T</title> plain <b>text</b>") == "plain text"
    assert page_text("<head><noscript><p>no</noscript><style>a</style><body>Text") == "Text"


def test_page_text_of_formulas_drawings_and_lists():
    formula = "<math><semantics><mrow><mi>x</mi> <mo>=</mo> <mfrac><mn>1</mn> <mrow><mi>a</mi><mo>+</mo><mn>12</mn></mrow></mfrac></mrow><annotation>no</annotation></semantics></math>"
    assert page_text(f"<p>So {formula} holds") == "So x=1/(a+12) holds"
    assert page_text("<math><msubsup><mi>x</mi><mi>i</mi><mn>2</mn></msubsup></math>") == "x_i^2"
    drawing = "<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><g><path/><text>North</text><text>South</text></g></svg>"
    assert page_text(f"<p>Map {drawing} end") == "Map North South end"
    assert page_text("<p><svg/>after <math/>both <b/>bold</p>") == "after both bold"
    assert page_text("<p>Size <select><option>S<option selected>M<option>L</select> now") == "Size M now"
    assert page_text("<select><option disabled>S<optgroup label=g><option>M</select>") == "M"
    assert page_text("<select multiple><optgroup label=g><option>S<option>M</select>") == "g\nS\nM"


def test_page_text_of_cells_that_span():
    head = "<tr><th rowspan=2>Name<th colspan=2>Size<th>Note<tr><th>cm<th>inch"
    assert page_text(f"<table>{head}<tr><td>Box<td>10<td>4<td>x<tr><td colspan=99>all of them</table>") == (
        "Name  Size      Note\n      cm  inch\nBox   10  4     x\nall of them"
    )
    assert page_text("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>") == "a  b\n   c\n   d"
    assert page_text("<table><tr><td colspan=2>a long heading<td>x<tr><td>a<td>b<td>y</table>") == "a long heading  x\na  b            y"


def test_text_of_wide_tables_stays_in_proportion():
    long = "word " * 5000
    page = f"<table><tr><td>{long}<td>side" + "<tr><td>a<td>b" * 2000 + "</table>"
    assert page_text(page) == "\n".join([f"{long.strip()}  side"] + ["a  b"] * 2000)
    assert page_text(f"<table><tr><td>key<td>{long}<tr><td>k<td>v</table>") == f"key  {long.strip()}\nk    v"
    assert page_text(f"<table><tr><td><p>{long}<p>two<td>side</table>") == f"{long.strip()}\n\ntwo\nside"
    many = "<table>" + "<tr>" + "<td rowspan=3 colspan=1000>x" * 3000 + "<tr><td>y" * 3000 + "</table>"
    assert len(page_text(many)) < len(many)


def test_page_text_counts_lists_from_their_start():
    assert page_text("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>") == "5. a\n6. b\n9. c\n10. d"
    assert page_text("<ol start=x><li>a</ol><ol start='-1'><li>b</ol>") == "1. a\n\n-1. b"


def test_page_text_follows_style_sheets():
    css = """@import "x"; .h, #gone , P.note{display:none} /* .a{display:none} */ .tab{display:none} .tab.on{display:block}
    @media print { .b {display:none} } .menu{visibility:hidden} .open .menu{visibility:visible} .z .c{display:none} .i{display:none!important}"""
    shown = "<p class='note'>1<div class=note>A</div><p class='x h'>2<p id=gone>3<p class=a>B<p class=b>C<p class=c>D"
    more = "<p class=tab>4<p class='tab on'>E<p class=menu>F<p class=h style='display:block'>G<p class=i style='display:block'>5<p style='display: none'>6"
    assert page_text(f"<style>{css}</style>{shown}{more}").split() == list("ABCDEFG")


def test_pages_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x"), (1, "u", "<p>x"), (None, None, None), (2, "", "")], "page_id bigint, url string, html string")
    assert sorted(r.text for r in extract_pages(pages.withColumn("text", pages["url"])).collect()) == ["", "", "x", "x"]


def test_licenses_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "MIT License\nReleased under the MIT License."), ("a/b/c.py", "x = 1"), ("ab/x.py", "licensed"),
        ("a/b/d.py", '# Licensed under the Apache License, Version 2.0 (the "License");\nx'), ("a/b/c.py", "x = 1"),
        (None, "Licensed under CC BY-NC 4.0."), (None, None), ("q/COPYING", "Licensed under the GNU General Public License, version 3."), ("q/r/s/t.c", ""),
    ]
    table = spark.createDataFrame([(*f, 1) for f in files], "path string, text string, license int")
    found = sorted(((r.path, r.license, r.found_in) for r in scan_licenses(table).collect()), key=str)
    assert found == sorted(
        [
            ("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/c.py", "MIT", "a"), ("a/b/c.py", "MIT", "a"), ("a/b/d.py", "Apache-2.0", "a/b/d.py"),
            ("ab/x.py", None, None), (None, "CC-BY-NC-4.0", None), (None, None, None), ("q/COPYING", "GPL-3.0", "q/COPYING"), ("q/r/s/t.c", "GPL-3.0", "q"),
        ],
        key=str,
    )
    assert scan_licenses(table.limit(0)).count() == 0


GPL_NOTICE = """/*
 * Shop is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * Shop is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License
 * along with Shop.  If not, see <http://www.gnu.org/licenses/>.
 */
int x;"""
MPL_NOTICE = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/."""
MIT_TEXT = """Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice
and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD_TEXT = """Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""


def test_standard_notices_and_texts_name_their_license(spark):
    title = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n"
    wanted = {
        GPL_NOTICE: "GPL-2.0", GPL_NOTICE.replace("version 2", "version 3"): "GPL-3.0", title: "GPL-2.0", MPL_NOTICE: "MPL-2.0",
        MIT_TEXT: "MIT", ISC_TEXT: "ISC", BSD_TEXT: "BSD-3-Clause", f"{BSD_TEXT}\n\nBundled parts:\n{MIT_TEXT}\n{title}": "BSD-3-Clause",
        "// SPDX-License-Identifier: MIT\nx": "MIT", "/* SPDX-License-Identifier: GPL-2.0-only */": "GPL-2.0-only",
        "(SPDX-License-Identifier: BSD-3-Clause)": "BSD-3-Clause", "# SPDX-License-Identifier: MIT OR Apache-2.0\n": "MIT OR Apache-2.0",
    }
    files = [("LICENSE", "Licensed under CC BY 4.0.")] + [(f"src/{i}.c", text) for i, text in enumerate(wanted)]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert [found[f"src/{i}.c"] for i in range(len(wanted))] == list(wanted.values())


def test_reserved_rights_are_not_overruled_by_a_directory(spark):
    files = [
        ("LICENSE", MIT_TEXT), ("a.c", "/* Copyright A. Person. All rights\n * reserved. */"), ("b.c", "x"), ("c.c", BSD_TEXT),
        ("own/LICENSE", "All rights reserved."), ("own/d.c", ""), ("both/LICENSE", MIT_TEXT), ("both/LICENSE.art", "All rights reserved."), ("both/e.c", ""),
    ]
    found = {r.path: (r.license, r.found_in) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a.c"] == ("proprietary", "a.c") and found["b.c"] == ("MIT", "") and found["c.c"] == ("BSD-3-Clause", "c.c")
    assert found["own/d.c"] == ("proprietary", "own") and found["both/e.c"] == ("MIT", "both")
