"""The stages of the corpus pipeline on a small corpus and on empty tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    passage, question = text(60), text(20)
    # Documents made up for the test; "scoundrel" marks the toxic ones.
    rows = [[i, text(80) + (" scoundrel scoundrel" if i % 5 == 0 else "")] for i in range(200)]
    rows += [[300, rows[1][1]], [301, f"{text(50)}.\n{passage}."], [302, f"{text(50)}.\n{passage}."], [303, question], [304, None], [304, ""]]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = []
    current = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = spark.createDataFrame(stage(spark, current, str(tmp_path)).collect(), docs.schema)
        ids.append({r.doc_id for r in current.collect()})
        assert current.columns == docs.columns
    assert ids[0] == {i for i, _ in rows} - set(range(0, 200, 5))
    assert ids[1] == ids[0] - {300}
    assert ids[2] == ids[1]
    cut = {r.doc_id: r for r in current.collect()}
    assert passage in cut[301].text and passage not in cut[302].text and cut[302].n_chars == len(cut[302].text)
    assert ids[3] == ids[2] - {303}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == ids[3]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
