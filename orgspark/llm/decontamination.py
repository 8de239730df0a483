"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts are brought to a template: numbers, names and units of measure become placeholders of their type. Windows
of the template are joined with those of the benchmark by hash. What stood at the placeholders is then compared:
if one name or number of the question always became the same one in the document, the document holds the same
question with other parameters. Placeholders that match without such a pattern do not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.llm import tables
from orgspark.llm.words import cuts, hash_words, mix, shingles, text_bytes
from orgspark.session import materialize

# Words of a template window.
WINDOW = 8
# Share of a question's windows that a document must hold, and of its replaced values that must be consistent.
LEAST_SHARE = 0.3
LEAST_CONSISTENT = 0.8
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "g", "kg", "mg", "pound", "pounds",
    "ounce", "ounces", "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes",
    "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent",
    "cents", "percent", "degrees", "volts", "watts",
)
# Terms of the shortest question that is looked for.
LEAST_TERMS = 4
LITERAL, NUMBER, NAME, UNIT = range(4)
_PLACEHOLDER = mix(np.arange(1, 5, dtype=np.uint64))
# A map of this many slots passes on only windows that the benchmark might hold; the join decides.
SLOTS = 1 << 22
_UNIT_HASHES = np.sort(hash_words(*text_bytes(pa.array(UNITS)), terms=True).hashes)


def templates(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of the texts: (template hash, hash of the term itself, kind, text). Neighbouring names or numbers are one."""
    words = hash_words(data, ends, terms=True)
    block = data[ends[0] : ends[-1]]
    text = np.repeat(np.arange(len(ends) - 1), np.diff(words.offsets))
    shift = (ends[:-1] - ends[0])[text]
    first, last = words.starts + shift, words.ends + shift
    if not len(first):
        return words.hashes, words.hashes, np.zeros(0, dtype=np.int64), text
    begins = np.append(True, text[1:] != text[:-1])
    stops = np.cumsum((block == 0x2E) | (block == 0x21) | (block == 0x3F) | (block == 0x0A) | (block == 0x3A))
    opening = begins | np.append(True, stops[first[1:]] > stops[last[:-1] - 1])
    initial, second = block[first], block[np.minimum(first + 1, len(block) - 1)]
    capital = ((initial >= 0x41) & (initial <= 0x5A)) | ((initial == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    kind = np.where((initial >= 0x30) & (initial <= 0x39), NUMBER, np.where(capital & ~opening, NAME, LITERAL))
    place = np.minimum(np.searchsorted(_UNIT_HASHES, words.hashes), len(_UNIT_HASHES) - 1)
    after_number = np.append(False, kind[:-1] == NUMBER) & ~begins
    kind[(kind == LITERAL) & after_number & (_UNIT_HASHES[place] == words.hashes)] = UNIT
    keep = begins | (kind == LITERAL) | np.append(True, kind[1:] != kind[:-1])
    # A merged placeholder stands for all its terms.
    values = np.add.reduceat(words.hashes, np.flatnonzero(keep))
    kind, text = kind[keep], text[keep]
    return np.where(kind == LITERAL, values, _PLACEHOLDER[kind]), values, kind, text


def _windows(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows with a majority of literal terms: (hash, text, first term in the text, values of the terms, kinds of the terms)."""
    hashes, values, kind, text = templates(data, ends)
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, size), np.uint64), np.zeros((0, size), np.int64)
    out = np.zeros(n, dtype=np.uint64)
    literal = np.zeros(n, dtype=np.int64)
    for k in range(size):
        out = mix(out * np.uint64(3) + hashes[k : k + n] + np.uint64(k))
        literal += kind[k : k + n] == LITERAL
    at = np.flatnonzero((text[:n] == text[size - 1 :]) & (2 * literal > size))
    cells = at[:, None] + np.arange(size)
    return out[at], text[at], at - np.searchsorted(text, text[at]), values[cells], kind[cells]


def _lists(values: np.ndarray, size: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * size, pa.int32()), pa.array(values.reshape(-1).view(np.int64)))


def template_windows(docs: DataFrame, id_column: str, size: int, wanted: np.ndarray | None = None) -> DataFrame:
    """(id, text_key, window, at, terms, kinds) of every text, or only windows that the map ``wanted`` lets through."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column(2))
            for at, end in cuts(ends):
                hashes, text, places, values, kinds = _windows(data, ends[at : end + 1], size)
                if shared is not None:
                    keep = shared.value[hashes >> np.uint64(42)]
                    hashes, text, places, values, kinds = hashes[keep], text[keep], places[keep], values[keep], kinds[keep]
                if len(hashes):
                    rows = pa.array(text + at)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(hashes.view(np.int64)), pa.array(places), _lists(values, size), _lists(kinds, size)],
                        names=["id", "text_key", "window", "at", "terms", "kinds"],
                    )

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64("text").alias("text_key"), F.col("text"))
    return rows.mapInArrow(work, "id long, text_key long, window long, at long, terms array<long>, kinds array<long>")


def exact_windows(docs: DataFrame, id_column: str, sizes: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """(id, text_key, window, size, n_terms) of every text, for windows of exact terms in several sizes, or only those that the map ``wanted`` lets through."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column(2))
            for at, end in cuts(ends):
                words = hash_words(data, ends[at : end + 1], terms=True)
                for row in range(end - at):
                    own = words.of(row)
                    for size in sizes:
                        found = np.unique(shingles(own, size))
                        if shared is not None:
                            found = found[shared.value[found >> np.uint64(42)]]
                        if len(found):
                            rows = pa.array(np.full(len(found), at + row))
                            facts = [pa.array(np.full(len(found), n)) for n in (size, len(own))]
                            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(found.view(np.int64)), *facts], names=["id", "text_key", "window", "size", "n_terms"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64("text").alias("text_key"), F.col("text"))
    return rows.mapInArrow(work, "id long, text_key long, window long, size long, n_terms long")


def _slots(windows: DataFrame) -> np.ndarray:
    """A map of the slots that ``windows`` fall on; it has a fixed size, whatever the benchmark's."""
    slots = windows.select(F.shiftrightunsigned("window", 42).cast("int").alias("slot")).distinct().toArrow()["slot"].to_numpy()
    wanted = np.zeros(SLOTS, dtype=bool)
    wanted[slots] = True
    return wanted


def exact_matches(docs: DataFrame, questions: DataFrame, size: int, least_share: float) -> DataFrame | None:
    """Matches of questions that have no template window, by their exact terms; None if there are none to look for.

    One with fewer terms than a window must be there whole, a longer one by the share of its windows.
    """
    sizes = list(range(LEAST_TERMS, size + 1))
    # Of each question count the longest windows that it has.
    asked = exact_windows(questions, "item_id", sizes).where(F.col("size") == F.least("n_terms", F.lit(size))).select(F.col("id").alias("item_id"), "window")
    asked = materialize(asked.distinct(), "exact-questions")
    if asked.isEmpty():
        return None
    found = exact_windows(docs, "doc_id", sizes, _slots(asked)).join(asked, "window")
    counts = asked.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_windows"))
    shares = found.groupBy("id", "text_key", "item_id").agg(F.countDistinct("window").alias("n_found")).join(counts, "item_id")
    shares = shares.withColumn("share", F.col("n_found") / F.col("n_windows")).where(F.col("share") >= least_share)
    return shares.select(F.col("id").alias("doc_id"), "text_key", "item_id", "share", F.lit(0).cast("long").alias("n_replaced"), F.lit(1.0).alias("consistent"))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, least_share: float = LEAST_SHARE, least_consistent: float = LEAST_CONSISTENT
) -> DataFrame:
    """Documents (doc_id, text) that hold questions of ``benchmark`` (item_id, text), other columns being ignored.

    Returns doc_id, text_key (hash of the text), item_id, share (of the question's windows found in the
    document), n_replaced (names, numbers and units that differ) and consistent (share of values that were
    replaced alike everywhere). If a document holds a question several times, each occurrence is judged alone and
    the fullest and closest one is returned. Questions shorter than a window and those made mainly of numbers or names are
    looked for by their exact terms. One of fewer than LEAST_TERMS terms, an empty or a NULL text matches nothing; repeated
    documents each match.
    """
    asked = template_windows(benchmark, "item_id", size)
    asked = materialize(asked.select(F.col("id").alias("item_id"), "window", F.col("at").alias("asked_at"), F.col("terms").alias("asked"), "kinds").dropDuplicates(["item_id", "window"]), "questions")
    found = template_windows(docs, "doc_id", size, _slots(asked)).select("id", "text_key", "window", "at", "terms")
    counts = asked.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_windows"), (F.max("asked_at") - F.min("asked_at") + size).alias("n_terms"))
    counts = materialize(counts, "question-sizes")
    # Windows of one occurrence are about as far into the document as into the question, plus where it begins. Sections of
    # a quarter of the question, taken in twos that overlap, keep them together and other occurrences apart. The section
    # NULL is the whole document, for a question with other text in between.
    section = F.floor((F.col("at") - F.col("asked_at")) / F.greatest(F.floor(F.col("n_terms") / 4), F.lit(1)))
    hits = materialize(found.join(asked, "window").join(counts.select("item_id", "n_terms"), "item_id").withColumn("section", section).drop("at", "asked_at", "n_terms"), "window-hits")
    hits = hits.withColumn("section", F.explode(F.array(F.col("section"), F.col("section") + 1, F.lit(None).cast("long"))))

    key = ["id", "text_key", "item_id", "section"]
    shares = hits.groupBy(key).agg(F.countDistinct("window").alias("n_found")).join(counts, "item_id")
    pairs = F.filter(F.arrays_zip("kinds", "asked", "terms"), lambda x: x["kinds"] != LITERAL)
    values = hits.select(*key, F.explode(pairs).alias("slot")).groupBy(*key, "slot.asked").agg(F.countDistinct("slot.terms").alias("n"), F.max(F.col("slot.terms") != F.col("slot.asked")).alias("differs"))
    slots = values.groupBy(key).agg(F.avg((F.col("n") == 1).cast("int")).alias("consistent"), F.sum(F.col("differs").cast("long")).alias("n_replaced"))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in key]
    joined = shares.alias("l").join(slots.alias("r"), same[0] & same[1] & same[2] & same[3], "left")
    result = joined.select(
        F.col("l.id").alias("doc_id"), "l.text_key", "l.item_id", (F.col("n_found") / F.col("n_windows")).alias("share"),
        F.coalesce("n_replaced", F.lit(0)).cast("long").alias("n_replaced"), F.coalesce("consistent", F.lit(1.0)).alias("consistent"),
    )
    held = result.where((F.col("share") >= least_share) & (F.col("consistent") >= least_consistent))
    best = held.groupBy("doc_id", "text_key", "item_id").agg(F.max(F.struct("share", (-F.col("n_replaced")).alias("n_kept"), "consistent")).alias("best"))
    best = best.select("doc_id", "text_key", "item_id", "best.share", (-F.col("best.n_kept")).alias("n_replaced"), "best.consistent")
    plain = exact_matches(docs, benchmark.join(counts.select("item_id"), "item_id", "left_anti"), size, least_share)
    return best if plain is None else best.unionByName(plain)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents that hold a question of ``benchmark``."""
    found = tables.settle(docs.sparkSession, "leaked-texts", lambda: benchmark_matches(docs, benchmark).select(F.col("text_key").alias("found_key")).distinct())
    return docs.join(found, F.xxhash64(docs["text"]) == found["found_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return tables.settle(
        spark, "benchmark-leaks", lambda: benchmark_matches(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark")).drop("text_key")
    )
