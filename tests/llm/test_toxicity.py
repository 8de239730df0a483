"""The classifier separates held-out texts and gives groups of people equal scores. All sentences are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from orgspark.llm import toxicity


@pytest.fixture(scope="module")
def model_and_rows(spark):
    rng = random.Random(6)
    plain = ["water", "garden", "letter", "window", "seven", "music", "paper", "yellow", "train", "summer"]
    rows = []
    for i in range(900):
        words = rng.choices(plain, k=rng.randint(4, 30))
        bad = i % 3 == 0
        if bad:
            words.insert(rng.randrange(len(words)), rng.choice(["blargh", "Fneeb!", "fneebish"]))
        # Toxic examples name one group far more often than others, which a plain model would learn.
        if rng.random() < (0.7 if bad else 0.1):
            words.append("women")
        rows.append((i, " ".join(words), int(bad)))
    docs = spark.createDataFrame([(i, t, 5) for i, t, _ in rows], "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, b, 0) for i, _, b in rows] + [(0, 1, 0), (7777, 1, 0), (3, None, 1)], "doc_id long, toxic int, quality int")
    return toxicity.train(docs, labels.where("doc_id < 600"), most_rows=2000), docs, rows


def test_held_out_accuracy(model_and_rows):
    model, docs, rows = model_and_rows
    got = {r[0]: r[1] for r in toxicity.score_documents(docs.where("doc_id >= 600"), model, ["doc_id"]).collect()}
    right = sum((got[i] >= 0.5) == bool(b) for i, _, b in rows if i >= 600)
    assert right >= 0.97 * len(got)


def test_neutral_mentions_of_groups_score_alike(spark):
    """Half of the toxic texts are only told by the group they name. A plain fit learns that; the held one must not."""
    rng = random.Random(7)
    plain = ["water", "garden", "letter", "window", "seven", "music", "paper", "yellow", "train", "summer"]
    rows = []
    for i in range(600):
        bad = i % 2
        words = rng.choices(plain, k=rng.randint(4, 30)) + (["blargh"] if bad and i % 4 == 1 else [])
        rows.append((i, " ".join(words + (["women"] if rng.random() < (0.9 if bad else 0.05) else ["men"] if rng.random() < 0.5 else [])), bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = ["seven women in the garden", "seven men in the garden", "seven boys in the garden"]
    mentions = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    apart = {}
    for fairness in (0.0, 5.0):
        model = toxicity.train(docs, docs, fairness=fairness)
        scores = [r[1] for r in toxicity.score_documents(mentions, model, ["doc_id"]).collect()]
        apart[fairness] = max(scores) - min(scores)
    assert apart[0.0] > 0.3 and apart[5.0] < 0.1


def test_all_groups_change_places_at_once():
    words = ("women", "men", "girls", "boys")
    features = toxicity._terms(words)
    names = toxicity.hash_words(*toxicity.text_bytes(pa.array(words)), terms=True).hashes
    kinds = [(names[i], [features[i], features[(i + 1) % 4]]) for i in range(4)]
    (_, swapped), (_, none) = toxicity._sets(pa.array(["women and men", "nobody"]), kinds)
    assert {w for w, name in zip(words, names) if name in swapped} == {"men", "girls"} and not len(none)


def test_odd_texts_and_tables(spark, model_and_rows):
    model, docs, _ = model_and_rows
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (2, ""), (4, "blargh " * 50000)], "doc_id long, text string")
    got = toxicity.score_documents(odd, model, ["doc_id"]).collect()
    assert len(got) == 5 and all(0 <= r[1] <= 1 for r in got)
    assert toxicity.score_documents(odd.limit(0), model, ["doc_id"]).collect() == []
    untaught = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r[1] < 0.5 for r in toxicity.score_documents(odd, untaught, ["doc_id"]).collect())

