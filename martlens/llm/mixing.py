"""Mixing sources to target weights, with a limit on how often a text may repeat.

Each source has a weight and wants that share of the mix.  A small source with a large weight
would have to repeat too often, so its target stops at ``max_epochs`` times its size, and what
it leaves over goes to the other sources by weight, until none is above its limit.

A source then gives its target exactly: every document is repeated as often as the target holds
the whole source, and the words still missing come from its documents in an order drawn from a
hash.  The last of these may give its first words only.  The order never has to be sorted as a
whole: sums over ranges of the hash show in which range the missing words end, and only the
documents of that range are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.staging import documents, staged

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 11

WORD = r"[^\x20\x09-\x0D]+"


def ranked_sources(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``place``, each source's place from 0 in code point order, null last.

    Sources are sorted over many tasks; places within a task are then shifted by the rows before it.
    """
    ordered = sizes.orderBy(F.col("source").asc_nulls_last()).withColumn("_id", F.monotonically_increasing_id())
    kept = staged(ordered.withColumn("_part", F.shiftright("_id", 33)), "sources")
    before = F.sum("count").over(W.orderBy("_part")) - F.col("count")  # one row for each task
    shifts = kept.groupBy("_part").count().select("_part", before.alias("_shift"))
    place = F.col("_shift") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return kept.join(F.broadcast(shifts), "_part").withColumn("place", place).drop("_part", "_id", "_shift")


def with_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``; the targets add up to all sizes.

    With a common level, a source's target is the level times its weight, or its limit if that is
    less.  Each round gives what the limited sources leave over to the others, which raises the
    level; this is Newton's method on a concave function, so rounds grow with the logarithm of
    the sizes, and each brings only one row of sums to the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        sums = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, limit)).alias("limited"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if not sums["all"] or not sums["weight"]:
            break
        raised = (sums["all"] - (sums["limited"] or 0.0)) / sums["weight"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def _cuts(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``source, _cut, _share``: where in the hash order each source's missing words end.

    Rows before ``_cut`` are taken once more; each row at it gives up to ``_share`` of its words.
    """
    # About the square root of the rows many ranges, each with as many rows of the largest source.
    bits = max(1, rows.count().bit_length() // 2)
    wanted = sources.where("rest > 0").select(F.col("source").alias("_source"), "rest")
    ranges = rows.groupBy("source", F.shiftright("order", 64 - bits).alias("range")).agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(W.partitionBy("source").orderBy("range"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    last = (
        ranges.withColumn("up_to", up_to)
        .join(wanted, same)
        .where("up_to >= rest AND up_to - words < rest")
        .select("_source", F.col("range").alias("_range"), (F.col("rest") - F.col("up_to") + F.col("words")).alias("rest"))
    )
    near = rows.join(last, same & (F.shiftright("order", 64 - bits) == F.col("_range")))
    ties = near.groupBy("source", "order", "rest").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    before = F.sum("words").over(W.partitionBy("source").orderBy("order")) - F.col("words")
    return (
        ties.withColumn("before", before)
        .where("before < rest AND before + words >= rest")
        .select(F.col("source").alias("_source"), F.col("order").alias("_cut"), F.expr("(rest - before) div rows").alias("_share"))
    )


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """``doc_id, text, source, size, order`` of every row: its words, and its place in the hash order."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    return docs.select(
        docs["doc_id"].alias("doc_id"),
        text.alias("text"),
        docs["source"].cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), docs["doc_id"], text).alias("order"),
    )


def _rules(rows: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """What each source gives: all its documents ``repeats`` times, and once more those before a cut."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = with_targets(ranked_sources(sizes).withColumn("weight", weight), max_epochs)
    words, filled = F.round("target").cast("bigint"), F.greatest("source_size", F.lit(1))
    sources = sources.withColumn("repeats", F.floor(words / filled)).withColumn("rest", words - F.col("repeats") * F.col("source_size"))
    cuts = _cuts(rows, sources)
    found = sources.withColumnRenamed("source", "_of").join(cuts, F.col("_of").eqNullSafe(F.col("_source")), "left")
    return staged(found.select("_of", "source_size", "target", "repeats", "_cut", "_share"), "rules")


def _applied(rows: DataFrame, rules: DataFrame) -> DataFrame:
    part = F.when(F.col("order") < F.col("_cut"), F.col("size")).when(F.col("order") == F.col("_cut"), F.least("size", "_share"))
    return (
        rows.join(rules, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("part", F.coalesce(part, F.lit(0).cast("bigint")))
        .withColumn("taken", F.col("repeats") * F.col("size") + F.col("part"))
        .drop("_of", "_cut", "_share", "order")
    )


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """``doc_id, source, size, source_size, target, repeats, part, taken`` for every row of ``docs``.

    ``weights`` go to the sources in code point order, null last, over and over.  A size counts words.
    The mix holds a document ``repeats`` times whole and its first ``part`` words once more, ``taken``
    words in all.  A null text counts as empty; a source without words has the target 0.  Repeated
    rows share what is taken of them equally, so the same rows always give the same mix.  Columns other
    than ``doc_id``, ``text`` and ``source`` play no part, and an empty table gives an empty result.
    """
    rows = staged(_measured(docs, seed).drop("text"), "sizes")
    return _applied(rows, _rules(rows, weights, max_epochs))


def mixed_texts(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """``doc_id, source, text`` of the mix itself: a row for each repetition, the cut one last."""
    texts = _measured(docs, seed)
    rules = _rules(staged(texts.drop("text"), "sizes"), weights, max_epochs)
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    first_words = F.array_join(F.slice(words, 1, F.col("part").cast("int")), "")
    copies = F.array_repeat("text", F.col("repeats").cast("int"))
    cut = F.when(F.col("part") == 0, F.array().cast("array<string>")).when(F.col("part") == F.col("size"), F.array("text"))
    return _applied(texts, rules).select("doc_id", "source", F.explode(F.concat(copies, cut.otherwise(F.array(first_words)))).alias("text"))


def corpus_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for the whole ``documents`` table."""
    return mix(documents(spark, source_dir)).select("doc_id", "size", "source_size", "target", "taken")
