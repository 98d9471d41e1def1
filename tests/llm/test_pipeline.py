"""The corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import sentence


def test_pipeline_drops_poor_and_repeated_texts_and_packs_the_rest(spark, odd_docs, tmp_path):
    # Made up for the test: bad texts repeat themselves and are full of symbols.
    good = [(100 + i, sentence(100 + i, 150)) for i in range(300)]
    bad = [(1000 + i, " ".join([f"w{i}###"] * 40 + [f"%%{i}"] * 20)) for i in range(300)]
    copies = [(2000 + i, text) for i, (_, text) in enumerate(good[:20])]
    near = [(3000 + i, text + " and one more end") for i, (_, text) in enumerate(good[20:40])]
    rows = [(i, t, "en", "k", 0, 1) for i, t in good + bad + copies + near]
    spark.createDataFrame(rows, odd_docs.schema).unionByName(odd_docs).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in bad]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    groups = [{100 + i, 2000 + i} for i in range(20)] + [{120 + i, 3000 + i} for i in range(20)]
    assert all(len(group & kept) == 1 for group in groups)
    assert not kept & set(range(1000, 1300))
    assert len(kept & set(range(140, 400))) > 250
