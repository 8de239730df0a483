"""Removing runs of lines that repeat across documents, found by content-defined chunks.

A rolling hash over the hashes of neighbouring lines chooses where a text is cut, so a shared run is cut alike
wherever it stands. Chunks that occur again are compared by the SHA-256 of their lines, and all but the first copy go.
The ends of a run, and runs too short to hold a chunk, are left over: there, each line is compared together with the
next one. The result is every line of every shared run, whatever stands around it and however many documents its parts
come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.llm import tables
from orgspark.session import materialize

# One in so many places, on average, ends a chunk; a power of two.
SPREAD = 4


def _cut(docs: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns with line_text_key, lines and starts: the numbers of the lines that hold text."""
    lines = docs.select(*keep, F.xxhash64("text").alias("line_text_key"), F.split("text", "\n").alias("lines"))
    filled = F.transform("lines", lambda x, i: F.when(F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0, i))
    return lines.select(*keep, "line_text_key", "lines", F.array_compact(filled).alias("starts"))


def rolling_hashes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, rolling, digests) of every text of two lines or more.

    ``rolling`` has the hash of each line with text together with the next such line and what lies between them, and
    ``digests`` the SHA-256 of the same bytes, so that repeated spans can be compared without their texts.
    """
    lines = _cut(docs, "doc_id").where(F.size("starts") > 1)
    hashed = lines.select("doc_id", "line_text_key", "starts", "lines", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"))
    windows = lambda of, hashed_by: F.transform(F.slice("starts", F.lit(1), F.size("starts") - 1), lambda s, k: hashed_by(F.slice(of, s + 1, F.get("starts", k + 1) - s + 1)))
    digests = windows("lines", lambda x: F.unhex(F.sha2(F.array_join(x, "\n"), 256)))
    return hashed.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("line_text_key").alias("text_key"), windows("hashes", F.xxhash64).alias("rolling"), digests.alias("digests"))


def _span(place: Column, n: Column) -> Column:
    """The span of ``n`` windows from ``place`` on, which has one line more than windows, with its hash."""
    return F.struct(place.alias("place"), n.alias("n"), F.xxhash64(F.slice("rolling", place + 1, n)).alias("hash"))


def content_chunks(hashes: DataFrame) -> DataFrame:
    """(doc_id, text_key, place, n, hash) of the chunks of each text. A chunk ends where the rolling hash says so.

    Neighbouring chunks share the line between them, so each has two lines at least.
    """
    ends = F.filter(F.sequence(F.lit(0), F.size("rolling") - 1), lambda k: (F.get("rolling", k).bitwiseAND(F.lit(SPREAD - 1)) == 0) | (k == F.size("rolling") - 1))
    cut = hashes.select("doc_id", "text_key", "rolling", ends.alias("ends"))
    begin = lambda i: F.coalesce(F.get("ends", i - 1) + 1, F.lit(0))
    return cut.select("doc_id", "text_key", F.explode(F.transform("ends", lambda end, i: _span(begin(i), end - begin(i) + 1))).alias("s")).select("doc_id", "text_key", "s.*")


def _again(spans: DataFrame, name: str) -> DataFrame:
    """The spans whose hash occurs more than once. Only hashes and places are exchanged."""
    hashes = materialize(spans.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("hash"), f"{name}-hashes")
    return materialize(spans.join(hashes, "hash"), name)


def _later(spans: DataFrame, *same: str) -> DataFrame:
    """The spans that have an earlier copy, equal in the columns ``same``, in the order of doc_id (NULL last), text and place.

    A copy that shares a line with the first one, as in a line three times over, must not take that line from it.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "place")
    first = materialize(spans.groupBy(*same).agg(F.min(order).alias("first")), "first-spans")
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return spans.join(first, list(same)).where(~(own & (F.col("place") <= F.col("first.place") + F.col("n")))).select("doc_id", "text_key", "place", "n")


def _per_text(spans: DataFrame, *fields: str) -> DataFrame:
    """One row per text, under names that no table of documents is joined on by chance, with its spans."""
    found = spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(*fields)).alias("spans"))
    return found.select(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"), "spans")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, place, n) of every span of lines that an earlier document, or place, has already.

    Spans are found by a short hash; then those that occur again are compared by the SHA-256 of their lines. Texts stay
    where they are.
    """
    hashes = materialize(rolling_hashes(docs), "rolling-hashes")
    chunks = _again(content_chunks(hashes), "repeated-chunks")
    # What a later copy of a chunk covers needs no second look: the first copy has it too.
    covered = _per_text(_later(chunks, "hash"), "place", "n")
    rest = hashes.drop("digests").join(covered, F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key")), "left")
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["place"], s["place"] + s["n"] - 1)))
    every = F.sequence(F.lit(0), F.size("rolling") - 1)
    left = F.when(F.col("spans").isNull(), every).otherwise(F.array_except(every, places))
    single = rest.select("doc_id", "text_key", F.explode(F.transform(left, lambda k: _span(k, F.lit(1)))).alias("s")).select("doc_id", "text_key", "s.*")
    spans = materialize(_per_text(chunks.unionByName(_again(single, "repeated-windows")), "place", "n"), "spans-per-text")
    digests, _ = tables.parted(hashes.select("doc_id", "text_key", "digests"), F.col("text_key"), spans.select("span_key"))
    found = digests.join(spans, F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key")))
    found = found.select("doc_id", "text_key", "digests", F.explode("spans").alias("s"))
    digest = F.sha2(F.array_join(F.transform(F.slice("digests", F.col("s.place") + 1, F.col("s.n")), F.hex), ""), 256)
    return _later(materialize(found.select("doc_id", "text_key", "s.*", F.unhex(digest).alias("digest")), "repeated-spans"), "n", "digest")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with repeated runs of lines removed from text, and n_removed, the runs removed.

    A run has two lines with text at least: single lines are never removed, nor are the remaining lines changed.
    Rows with equal doc_id and text share one fate; a text that loses every line becomes empty, and NULL stays NULL.
    """
    columns = docs.columns
    gone = tables.settle(docs.sparkSession, "removed-spans", lambda: _per_text(repeated_runs(docs), "place", "n"))
    touched, others = tables.parted(docs, F.xxhash64("text"), gone.select("span_key"))
    # Each text that may change travels once, inside its row; the others stay where they are.
    whole = touched.select(F.struct(*columns).alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_key"))
    found = whole.join(gone, F.col("row_id").eqNullSafe(F.col("span_id")) & (F.col("row_key") == F.col("span_key")), "left").select("row", "row.text", "spans")
    taken = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(F.get("starts", s["place"]), F.get("starts", s["place"] + s["n"])))))
    kept = _cut(found, "row", "spans").select("row", "lines", taken.alias("taken"))
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "taken"), lambda i: F.get("lines", i))
    text = F.when(F.col("taken").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    fields = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns]
    runs = F.size(F.array_except("taken", F.transform("taken", lambda i: i + 1)))
    changed = kept.select(*fields, F.when(F.col("taken").isNull(), 0).otherwise(runs).alias("n_removed"))
    return changed.unionByName(others.withColumn("n_removed", F.lit(0)))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return without_repeated_lines(tables.read(spark, folder, "documents").select("doc_id", "text"))
