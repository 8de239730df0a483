"""A toxicity classifier that is held to the same score when groups of people change places.

A logistic model over words and word beginnings is fitted to labelled documents. Whenever a labelled sentence
names a group, a second version of the document names another group of the same kind instead, and the fit
pays for any difference between the two scores. So words for groups cannot carry the verdict, and neutral
mentions of them do not raise it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.llm import tables
from orgspark.llm.words import cuts, give_back_memory, hash_words, mix, span_hashes, text_bytes
from orgspark.session import materialize, scratch_scope

# Terms that may change places, by kind. Lower case, one word each.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische", "flüchtlinge"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "réfugiés", "immigrés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "refugiados", "inmigrantes"),
)
# Labelled documents that the fit reads, half of each label where there are enough.
MOST_ROWS = 12_000
# Words and word beginnings with a weight.
MOST_FEATURES = 4096
# Labelled documents that must have a feature for it to get a weight.
LEAST_DOCUMENTS = 3
# Bytes of the word beginnings that count as features besides whole words.
BEGINNINGS = (4, 5, 6)
SLOTS = 1 << 20
# Labelled documents whose features a task holds at once.
SLICE = 128


def _features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the terms of each text and of their beginnings; the text of each; and the terms' own hashes."""
    words = hash_words(data, ends, terms=True)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(words.offsets))
    first = words.starts + (ends[:-1] - ends[0])[text]
    length = words.ends - words.starts
    block = data[ends[0] : ends[-1]]
    lower = np.where((block >= 0x41) & (block <= 0x5A), block + 32, block).astype(np.uint8)
    hashes, texts = [words.hashes], [text]
    for n in BEGINNINGS:
        long = length > n
        if long.any():
            hashes.append(mix(span_hashes(lower, first[long], first[long] + n) + np.uint64(n)))
            texts.append(text[long])
    return np.concatenate(hashes), np.concatenate(texts), words.hashes


def _terms(words: tuple[str, ...]) -> list[np.ndarray]:
    """The features of each word: itself and its beginnings."""
    return [np.unique(_features(*text_bytes(pa.array([w])))[0]) for w in words]


def _sets(column: pa.Array, kinds: list[tuple[int, list[np.ndarray]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its features, and those after each named group gave its place to the next one of its kind."""
    data, ends = text_bytes(column)
    named = np.array(sorted(k[0] for k in kinds), dtype=np.uint64)
    for at, end in cuts(ends):
        hashes, text, words = _features(data, ends[at : end + 1])
        order = np.argsort(text, kind="stable")
        hashes, bounds = hashes[order], np.searchsorted(text[order], np.arange(end - at + 1))
        for i in range(end - at):
            own = hashes[bounds[i] : bounds[i + 1]]
            swapped = own
            if len(named) and np.isin(named, own).any():
                # All at once, so that no group that was put in is taken out again.
                changed = [features for key, features in kinds if key in own]
                left = own[~np.isin(own, np.concatenate([f[0] for f in changed]))]
                swapped = np.unique(np.concatenate([left, *[f[1] for f in changed]]))
            else:
                swapped = own[:0]
            yield np.unique(own), swapped


@dataclass
class Model:
    """Weights of a logistic model over the presence of features."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        data, ends = text_bytes(column)
        likely = np.zeros(SLOTS, dtype=bool)
        likely[self.keys >> np.uint64(44)] = True
        out = np.full(len(ends) - 1, self.bias)
        for at, end in cuts(ends):
            hashes, text, _ = _features(data, ends[at : end + 1])
            keep = likely[hashes >> np.uint64(44)]
            hashes, text = hashes[keep], text[keep]
            place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            found = self.keys[place] == hashes if len(self.keys) else np.zeros(0, dtype=bool)
            once = np.unique(text[found] * len(self.keys) + place[found])
            if len(once):
                out[at:end] += np.bincount(once // len(self.keys), self.weights[once % len(self.keys)], end - at)
        return 1 / (1 + np.exp(-np.clip(out, -40, 40)))


def _places(some: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where the features in ``some`` that have a weight stand in the sorted ``keys``."""
    place = np.searchsorted(keys, some)
    return place[keys[np.minimum(place, len(keys) - 1)] == some] if len(keys) else place[:0]


def fit(keys: np.ndarray, own: list[np.ndarray], swapped: list[np.ndarray | None], toxic: np.ndarray, fairness: float = 5.0, decay: float = 1e-3, steps: int = 300) -> Model:
    """Fits weights for ``keys`` to documents given by the places of their features in it.

    ``swapped`` holds the version with other groups, None where no group is named.
    """
    n, n_toxic = len(own), int(toxic.sum())
    if not n or n_toxic in (0, n):
        return Model(np.zeros(0, dtype=np.uint64), np.zeros(0), 3.0 if n and n_toxic == n else -3.0)

    def cells(some: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(some)), [len(s) for s in some]), np.concatenate([np.zeros(0, np.int64), *some]).astype(np.int64)

    r, c = cells(own)
    pairs = [i for i, s in enumerate(swapped) if s is not None]
    (r1, c1), (r2, c2) = cells([own[i] for i in pairs]), cells([swapped[i] for i in pairs])
    w, bias = np.zeros(len(keys)), 0.0
    cost = np.where(toxic == 1, 0.5 / n_toxic, 0.5 / (n - n_toxic))
    squares, square = np.zeros(len(keys)), 0.0
    for _ in range(steps):
        z = bias + np.bincount(r, w[c], n)
        error = (1 / (1 + np.exp(-np.clip(z, -40, 40))) - toxic) * cost
        slope = np.bincount(c, error[r], len(keys)) + decay * w
        if len(pairs):
            change = (np.bincount(r1, w[c1], len(pairs)) - np.bincount(r2, w[c2], len(pairs))) * 2 * fairness / len(pairs)
            slope += np.bincount(c1, change[r1], len(keys)) - np.bincount(c2, change[r2], len(keys))
        squares, square = squares + slope**2, square + error.sum() ** 2
        w, bias = w - 0.3 * slope / (np.sqrt(squares) + 1e-9), bias - 0.3 * error.sum() / (square**0.5 + 1e-9)
    return Model(keys, w, float(bias))


def _chosen(rows: DataFrame, n_toxic: int, n_other: int) -> np.ndarray:
    """The features whose share among toxic documents differs most surely from that among others, MOST_FEATURES at most.

    ``rows`` holds texts and their labels (toxic). The difference counts in standard errors.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts the documents of each label that have a feature, a batch at a time."""
        for batch in batches:
            for label in (0, 1):
                texts = batch.column(0).filter(pc.equal(batch.column(1), label))
                own = [np.zeros(0, np.uint64)]
                for at in range(0, len(texts), SLICE):
                    data, ends = text_bytes(texts.slice(at, SLICE))
                    for first, end in cuts(ends):
                        hashes, text, _ = _features(data, ends[first : end + 1])
                        order = np.lexsort((hashes, text))
                        hashes, text = hashes[order], text[order]
                        own.append(hashes[np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]])
                found, counts = np.unique(np.concatenate(own), return_counts=True)
                none = np.zeros(len(found), np.int64)
                for at in range(0, len(found), 10_000):
                    part = [found.view(np.int64), *((none, counts) if label else (counts, none))]
                    yield pa.RecordBatch.from_arrays([pa.array(x[at : at + 10_000]) for x in part], names=["feature", "good", "bad"])

    counts = rows.mapInArrow(tally, "feature long, good long, bad long").groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    p, q = (F.col("bad") + 0.5) / (n_toxic + 1), (F.col("good") + 0.5) / (n_other + 1)
    sure = F.abs(p - q) / F.sqrt(p * (1 - p) / n_toxic + q * (1 - q) / n_other)
    most = counts.where(F.col("bad") + F.col("good") >= LEAST_DOCUMENTS).select("feature", sure.alias("sure")).where("sure > 3")
    return np.sort(most.orderBy(F.desc("sure"), "feature").limit(MOST_FEATURES).toArrow()["feature"].to_numpy().view(np.uint64))


def train(
    docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, fairness: float = 5.0
) -> Model:
    """Fits a model to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    At most about ``most_rows`` documents are read, drawn by a hash of their id, half of each label. Labels
    that are NULL or neither 0 nor 1 are left out, and of repeated labels one counts. Repeated documents count each.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)").dropDuplicates(["doc_id"])
    counts = {r[0]: r[1] for r in marked.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    share = {k: min(1.0, most_rows / 2 / max(1, counts.get(k, 0))) for k in (0, 1)}
    drawn = materialize(marked.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])), "drawn-labels")
    # The drawn labels are few, whatever the size of the corpus, so no text travels to meet them.
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "labelled-texts")
    kinds = []
    for kind in terms:
        features = _terms(kind)
        names = hash_words(*text_bytes(pa.array(kind)), terms=True).hashes
        kinds += [(names[i], [features[i], features[(i + 1) % len(kind)]]) for i in range(len(kind))]

    def read(keys: np.ndarray) -> DataFrame:
        """Where the features of both versions of each text stand in ``keys``."""

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
                pairs = [(_places(own, keys), _places(swapped, keys) if len(swapped) else None) for own, swapped in _sets(batch.column(0), kinds)]
                yield pa.RecordBatch.from_arrays([*[pa.array([p[k] for p in pairs], pa.list_(pa.int64())) for k in (0, 1)], batch.column(1)], names=["own", "swapped", "toxic"])

        return sample.mapInArrow(work, "own array<long>, swapped array<long>, toxic int")

    seen = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(seen) < 2:
        return fit(np.zeros(0, np.uint64), [], [], np.zeros(0)) if not seen.get(1) else fit(np.zeros(0, np.uint64), [np.zeros(0)], [None], np.ones(1))
    keys = _chosen(sample, seen[1], seen[0])
    rows = read(keys).toArrow()
    own, swapped = ([None if x is None else np.array(x, np.int64) for x in rows[c].to_pylist()] for c in ("own", "swapped"))
    return fit(keys, own, swapped, rows["toxic"].to_numpy(), fairness)


def score_documents(docs: DataFrame, model: Model, keep: list[str], score: str = "score") -> DataFrame:
    """The ``keep`` columns of ``docs`` with a column ``score``, the likelihood from 0 to 1 that the whole text is toxic.

    NULL and empty texts get the score of a text without any known word, and repeated rows are scored each. The column
    ``score`` replaces one of that name in ``keep``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in keep if c != score]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i + 1) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shared.value.score(batch.column(0)))], names=[*keep, score])
        give_back_memory()

    schema = docs.select(*keep).schema.add(score, "double")
    return docs.select(F.col("text").alias("scored_text"), *keep).mapInArrow(work, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by their id, whose labels are kept from the fit to measure it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def trained_on(spark: SparkSession, folder: str) -> Model:
    labels = tables.read(spark, folder, "labels").where(~held_out())
    with scratch_scope(spark):
        return train(tables.read(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, with the verdict at 0.7."""
    scored = score_documents(tables.read(spark, folder, "documents"), trained_on(spark, folder), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
