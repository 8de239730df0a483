"""All stages run in turn on small tables and keep what they should. The texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rng = random.Random(14)
    words = ["".join(rng.choice("abcdefghijk") for _ in range(5)) for _ in range(400)]
    text = lambda n=80: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(), "en", f"s{i % 3}") for i in range(300)]
    rows = [(i, t + (" blargh fneeb" if i % 4 == 0 else ""), lang, s) for i, t, lang, s in rows]
    question = text(30)
    rows += [(400, rows[1][1], "en", "s0"), (401, rows[1][1] + " more", "en", "s1"), (402, text() + " " + question, "en", "s0"), (403, None, None, None), (None, text(), "en", "s1")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        seen.append({r.doc_id for r in docs.collect()})
    clean = {i for i, *_ in rows if i is None or i > 299 or i % 4}
    assert seen[0] == clean and seen[1] == clean - {400, 401} and seen[2] == clean - {400, 401, 402}
    index = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in index.collect()} <= seen[2] and index.count() > 100
