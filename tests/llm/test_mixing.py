"""Targets follow the weights and limits, and each source's taken words meet its target."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orgspark.llm import mixing


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, s, 9, 1.0) for i, t, s in rows], "doc_id long, text string, source string, size long, cut double")


def _targets(sizes, weights, limit=3):
    total, full = sum(sizes.values()), set()
    while True:
        free = {k for k in sizes if k not in full}
        share = (total - sum(limit * sizes[k] for k in full)) / (sum(weights[k] for k in free) or 1)
        above = {k for k in free if share * weights[k] > limit * sizes[k]}
        if not above:
            return {k: limit * sizes[k] if k in full else share * weights[k] for k in sizes}
        full |= above


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    sources = ["b", "a", None, "ü", "tiny", "Z"]
    rows = [(i, "w " * rng.randint(1, 200), rng.choice(sources[:4] + ["a"] * 8)) for i in range(4000)]
    rows += [(5000, "one two", "tiny"), (5001, None, "a"), (5002, " \n", "Z"), (5003, "x" * 50000, "Z"), (None, "n u l l", None)]
    rows += [rows[0]] * 3
    docs = _frame(spark, rows)
    small = mixing.sized(docs)
    plan = mixing.sampling_plan(small, mixing.cycled_weights(docs))
    got = mixing.copies(small, plan).groupBy("source").agg(F.sum(F.col("copies") * F.col("mix_size")), F.first("target"), F.first("source_size"), F.max("copies")).collect()
    sizes = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = _targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for source, taken, target, size, most in got:
        assert size == sizes[source] and most <= 3
        assert target == pytest.approx(want[source])
        assert abs(taken - target) <= 600, source
    assert len(got) == len(sizes)


def test_mixed_rows_keep_their_columns_and_reruns_agree(spark):
    docs = _frame(spark, [(i, "some words here " * (i % 7), "ab"[i % 2]) for i in range(60)])
    one, two = (sorted(map(tuple, mixing.mix_documents(docs).collect())) for _ in range(2))
    assert one == two and mixing.mix_documents(docs).columns == docs.columns
    assert set(one) <= set(map(tuple, docs.collect())) and len(one) > 20


def test_empty_table(spark):
    assert mixing.mix_documents(_frame(spark, [])).collect() == []
