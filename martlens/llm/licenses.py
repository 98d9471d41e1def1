"""Licences of files, from their own headers and from the licence files above them.

1. An SPDX tag or a standard notice or licence text, whichever comes first, names a file's licence;
   texts of bundled parts follow it.  Passages that begin like a standard text are compared with it over
   as many words, whatever the line breaks and comment signs between them.  Failing both, lines and sentences that speak of a licence are compared with short
   templates.  Both sides become sparse TF-IDF vectors of words; the template with the highest cosine,
   if high enough, names the licence.  Templates are few, so only they are broadcast, and a text's
   lines never leave their row before they are reduced to distinct statements.
   A file that only reserves all rights is proprietary.
2. A file without a licence of its own has that of the nearest directory above it that holds
   a licence file.  Directories find theirs by joining their own ancestors; files then join
   their directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.skew import join_per_key
from martlens.llm.license_texts import TEXTS
from martlens.llm.staging import staged

# Statements by which common licences are granted, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the 2-clause Simplified BSD License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license, the 3-clause New BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution International"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, Creative Commons Attribution-NonCommercial"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, Creative Commons Attribution-ShareAlike"),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 Universal license"),
    ("GPL-2.0", "Licensed under the GNU General Public License, GPL version 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, GPL version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, AGPL version 3"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, LGPL version 2.1"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, MPL version 2.0"),
    ("ISC", "Released under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain, the Unlicense license"),
]

MIN_COSINE = 0.5
# Passages share their first words with a text anyway, so more is asked of them.
MIN_TEXT_COSINE = 0.8
OPENING_WORDS = 4
# The position of statements that are no standard text: after all that are.
STATED = 2**31 - 2
STATEMENT_END = r"[\r\n]+|[.;] +"
# Sentences run over line breaks, but not over lines without words.
SENTENCE_END = r"[.;]\s+|\n[^\n\p{L}\p{N}]*\n"
SPEAKS_OF_LICENSE = r"(?i)licen[cs]e|spdx|public domain|creative commons"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
WORD = r"[a-z0-9]+(?:[.][0-9]+)*"
# Every text in TEXTS has one of these words.
MAY_HOLD_TEXT = r"(?i)licen[cs]e|permission|redistribut|unencumbered|jurisdictions|covered software"
# The licence of texts that reserve all rights and grant none.
PROPRIETARY = "proprietary"
RESERVES_RIGHTS = (
    r"(?iu)\ball\W+rights\W+(are\W+)?reserved\b|\balle\W+rechte\W+vorbehalten\b|\btous\W+droits\W+réservés"
    r"|\btodos\W+los\W+derechos\W+reservados\b|\bproprietary\W+and\W+confidential\b"
)
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9+])?\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH|and|or|with)[ \t]+{_SPDX_ID})*)"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"))


def _template_vectors(templates: DataFrame) -> tuple[DataFrame, dict[str, float], float]:
    """Unit vectors as rows ``word, template, license, weight``, the weights of known words, and that of any other."""
    found = [(r["license"], Counter(r["words"])) for r in templates.select("license", _words(F.col("template")).alias("words")).collect()]
    rarity = Counter(word for _, words in found for word in words)
    idf = {word: 1 + math.log((1 + len(found)) / (1 + n)) for word, n in rarity.items()}
    rows = []
    for number, (name, words) in enumerate(found):
        norm = math.sqrt(sum((n * idf[word]) ** 2 for word, n in words.items()))
        rows += [(word, number, name, n * idf[word] / norm) for word, n in words.items()]
    vectors = templates.sparkSession.createDataFrame(rows, "word string, template int, license string, weight double")
    return vectors, idf, 1 + math.log(1 + len(found))


def classify_statements(statements: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``statement, license, cosine`` of distinct statements that a template matches; equal matches go by name."""
    vectors, idf, unknown = _template_vectors(templates)
    weights = F.create_map(*(F.lit(x) for pair in idf.items() for x in pair))
    counted = (
        statements.select("statement", F.explode(_words(F.col("statement"))).alias("word"))
        .groupBy("statement", "word")
        .agg(F.count("*").alias("n"))
        .withColumn("weight", F.col("n") * F.coalesce(F.try_element_at(weights, F.col("word")), F.lit(unknown)))
    )
    norms = counted.groupBy("statement").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    dots = (
        counted.withColumnRenamed("weight", "own")
        .join(F.broadcast(vectors), "word")
        .groupBy("statement", "template", "license")
        .agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
    )
    scored = dots.join(norms, "statement").withColumn("cosine", F.col("dot") / F.col("norm")).where(F.col("cosine") >= min_cosine)
    best = F.min(F.struct((-F.round("cosine", 9)).alias("order"), "license", "cosine")).alias("best")
    return scored.groupBy("statement").agg(best).select("statement", "best.license", "best.cosine")


def default_templates(spark) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "license string, template string")


def _first_words(size: int) -> Callable[[Column], Column]:
    return lambda passage: F.substring_index(passage, " ", size)


def text_passages(words: Column) -> Column:
    """``position, statement`` of passages that begin like a standard text.

    ``words`` are joined by single spaces.  Each passage is as long as the text or ends where it begins anew.
    """
    lengths = defaultdict(set)
    for _, template in TEXTS:
        known = re.findall(WORD, template.lower())
        lengths[" ".join(known[:OPENING_WORDS])].add(len(known))
    found = []
    for opening, sizes in lengths.items():
        begin = rf"\b{re.escape(opening)}\b"
        pattern = rf"({begin}(?: (?!{begin})[^ ]++){{0,{max(sizes) - OPENING_WORDS}}}+)"
        passages = F.regexp_extract_all(words, F.lit(pattern))
        found += [F.transform(passages, _first_words(size)) for size in sorted(sizes)]
    return F.transform(F.array_distinct(F.concat(*found)), lambda passage: F.struct(F.position(passage, words).alias("position"), passage.alias("statement")))


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def scan_licenses(files: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """``path, license, cosine, found_in`` for every file.

    ``files`` has ``path`` (parts separated by ``/``) and ``text``.  ``found_in`` is the file's
    own path, or the directory whose licence file it inherits from; both it and ``license``
    are null where there is none.  An SPDX tag counts as it is written, "MIT OR Apache-2.0" too.  Of
    several statements without a tag or standard text, the best matching one counts.  One that reserves all
    rights counts, as ``proprietary``, where no other does.  Null and empty texts have none of their own, and a file without a path inherits
    none.  Repeated rows each get a row; other columns play no part.
    """
    templates = default_templates(files.sparkSession) if templates is None else templates
    text = F.coalesce("text", F.lit(""))
    parts = F.when(text.rlike(SPEAKS_OF_LICENSE), F.concat(F.split(text, STATEMENT_END), F.split(text, SENTENCE_END)))
    lines = F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda line: line.rlike(SPEAKS_OF_LICENSE))
    own = staged(
        files.select(files["path"].cast("string").alias("path"), files["text"].cast("string").alias("text"))
        .withColumn("statements", F.array_distinct(F.transform(lines, lambda line: F.array_join(_words(line), " "))))
        .withColumn("words", F.when(text.rlike(MAY_HOLD_TEXT), F.array_join(_words(text), " ")))
        .withColumn("tag", F.regexp_extract(text, SPDX_TAG, 1))
        .withColumn("tag", F.when(F.col("tag").contains("("), F.col("tag")).otherwise(F.replace("tag", F.lit(")"))))
        .select("path", "statements", text_passages(F.col("words")).alias("passages"), "tag", F.position(F.lit("spdx license identifier"), "words").alias("tagged"), text.rlike(RESERVES_RIGHTS).alias("reserved"))
        .withColumn("file", F.monotonically_increasing_id()),
        "license-lines",
    )
    spoken = own.select("file", F.explode("statements").alias("statement"))
    known = staged(classify_statements(spoken.select("statement").distinct(), templates), "statements")
    passages = own.select("file", F.inline("passages"))
    standard = files.sparkSession.createDataFrame(TEXTS, "license string, template string")
    texts = staged(classify_statements(passages.select("statement").distinct(), standard, MIN_TEXT_COSINE), "passages")
    matches = (
        own.where("tag != ''").select("file", F.col("tagged").alias("position"), F.col("tag").alias("license"), F.lit(1.0).alias("cosine"))
        .union(passages.join(texts, "statement").select("file", "position", "license", "cosine"))
        .union(spoken.join(known, "statement").select("file", F.lit(STATED), "license", "cosine"))
        .union(own.where("reserved").select("file", F.lit(STATED + 1), F.lit(PROPRIETARY), F.lit(1.0)))
    )
    best = F.min(F.struct("position", (-F.round("cosine", 9)).alias("order"), "license", "cosine")).alias("best")
    found = matches.groupBy("file").agg(best).select("file", "best.license", "best.cosine")
    scanned = staged(own.select("file", "path", _directory(F.col("path")).alias("directory")).join(found, "file", "left"), "scanned")

    holders = (
        scanned.where(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull())
        .groupBy(F.col("directory").alias("found_in"))
        .agg(F.min(F.struct((F.col("license") == PROPRIETARY).alias("reserved"), (-F.round("cosine", 9)).alias("order"), "license", "cosine")).alias("best"))
        .select("found_in", F.col("best.license").alias("inherited"), F.col("best.cosine").alias("inherited_cosine"))
    )
    lacking = scanned.where("license IS NULL AND path IS NOT NULL")
    directories = lacking.groupBy("directory").agg(F.count("*").alias("n"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    ancestors = directories.select("directory", "n", F.explode(F.array_distinct(F.concat(above, F.array(F.lit(""))))).alias("found_in"))
    nearest = F.max(F.struct(F.length("found_in").alias("depth"), "found_in", "inherited", "inherited_cosine")).alias("nearest")
    inherited = staged(
        ancestors.join(holders, "found_in").groupBy("directory").agg(nearest, F.first("n").alias("n")), "inherited"
    )
    heirs = join_per_key(lacking.select("file", "directory"), inherited, "directory", "n").select("file", "nearest.*")
    return scanned.join(heirs, "file", "left").select(
        "path",
        F.coalesce("license", "inherited").alias("license"),
        F.coalesce("cosine", "inherited_cosine").alias("cosine"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("found_in")).alias("found_in"),
    )
