"""Quality rules: fixed limits on a text, then outliers among the texts of its language and source.

Outliers are judged on several statistics at once. Their usual values and how they vary together come from a
minimum-covariance-determinant estimate: the three quarters of a group's documents that lie closest together
define it, so bad documents cannot widen the limits that should catch them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.llm import tables
from orgspark.session import materialize

SPACE = r"[\x20\x09-\x0D]"
# Share of a group that defines its usual values, and rounds of choosing it anew.
CORE = 0.75
ROUNDS = 3
# A group of fewer documents is judged by its language, a small language by all documents.
LEAST_GROUP = 100
# Squared distance from which a document is an outlier: one in ten million of regular ones with four statistics.
FAR = 38.0
# Median squared distance of regular documents with four statistics.
MIDDLE = 3.357
# Transformed statistics and the least variance each is taken to have.
STATISTICS = {"x0": 0.02, "x1": 0.005, "x2": 0.01, "x3": 0.01}


def text_statistics(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns with counts on the whole text; a NULL text counts as empty.

    n_words: runs of characters other than ASCII white space; word_chars: their code points; n_symbols: characters
    of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in runs of
    three that occur again in the text, the first occurrence included.
    """
    text = docs.select(*keep, F.coalesce("text", F.lit("")).alias("qt"))
    lines = F.filter(F.split("qt", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    hashed = text.select(
        *keep, F.transform(F.array_remove(F.split("qt", f"{SPACE}+"), ""), lambda w: F.xxhash64(w)).alias("words"), lines.alias("lines"),
        (F.length("qt") - F.regexp_count("qt", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("qt", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    runs = F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = hashed.select(
        *keep, "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"), runs.alias("runs"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    # Sorting 40 bits of a run's hash with its place in the other 24 brings equal runs together; the whole hashes decide.
    places = F.transform(F.sort_array(F.transform("runs", lambda r, i: r.bitwiseAND(F.lit(-1 << 24)) + i)), lambda x: x.bitwiseAND(F.lit((1 << 24) - 1)).cast("int"))
    marked = hashed.select("*", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), places).alias("places"))
    same = F.zip_with("places", F.slice("places", F.lit(2), F.greatest(F.size("places") - 1, F.lit(0))), lambda a, b: F.when(F.get("runs", a) == F.get("runs", b), F.array(a, a + 1, a + 2, b, b + 1, b + 2)))
    covered = F.size(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))
    return marked.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", F.when(F.col("places").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"))


def _transformed() -> list[Column]:
    """Statistics on scales on which regular texts lie roughly evenly around their middle."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log(words + F.lit(1.0)).alias("x0"), F.log((F.col("word_chars") + 1) / words).alias("x1"),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("x2"), F.sqrt(F.col("n_repeat_words") / words).alias("x3"),
    ]


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from centre m_i, by forward substitution in the Cholesky factor l_i_j."""
    parts: list[Column] = []
    for i, x in enumerate(names):
        rest = reduce(lambda a, j: a - F.col(f"l_{i}_{j}") * parts[j], range(i), F.col(x) - F.col(f"m_{i}"))
        parts.append(rest / F.col(f"l_{i}_{i}"))
    return reduce(lambda a, b: a + b, [p * p for p in parts])


def _estimate(rows: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group and start, with the determinant's logarithm."""
    n = len(names)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    moments = rows.groupBy("group", "start").agg(
        *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)], *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    )
    for i, j in pairs:  # row by row, each entry from those before it
        left = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
        value = F.sqrt(F.greatest(left, F.lit(0.0)) + floors[i]) if i == j else left / F.col(f"l_{j}_{j}")
        moments = moments.withColumn(f"l_{i}_{j}", value)
    size = reduce(lambda a, i: a + F.log(f"l_{i}_{i}"), range(n), F.lit(0.0))
    return moments.withColumn("log_det", size).drop(*[f"c_{i}_{j}" for i, j in pairs])


def group_estimates(rows: DataFrame, statistics: dict[str, float] = STATISTICS) -> DataFrame:
    """Minimum-covariance-determinant estimates of each ``group`` in ``rows``.

    Two starts, from medians and from means, are each improved in rounds: keep the documents closest to the
    estimate, estimate again from those. The start that ends with the smaller determinant wins.
    """
    names, floors = list(statistics), list(statistics.values())
    middle = rows.groupBy("group").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m_{i}") for i, x in enumerate(names)])
    spread = rows.join(middle, "group").groupBy("group").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(names))],
        *[(1.4826 * F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{i}")), 0.5, 1000) + floors[i] ** 0.5).alias(f"l_{i}_{i}") for i, x in enumerate(names)],
    )
    off = [(i, j) for i in range(len(names)) for j in range(i)]
    spread = spread.select("*", F.lit("median").alias("start"), F.lit(0.0).alias("log_det"), *[F.lit(0.0).alias(f"l_{i}_{j}") for i, j in off])
    plain = _estimate(rows.withColumn("start", F.lit("mean")), names, floors)
    current = materialize(spread.unionByName(plain), "mcd-start")
    for _ in range(ROUNDS):
        far = rows.select("group", *names).join(current, "group").select("group", "start", *names, _distance(names).alias("d"))
        limit = far.groupBy("group", "start").agg(F.percentile_approx("d", CORE, 1000).alias("limit"))
        current = materialize(_estimate(far.join(limit, ["group", "start"]).where("d <= limit"), names, floors), "mcd-round")
    best = current.groupBy("group").agg(F.min_by(F.struct(*[c for c in current.columns if c != "group"]), F.struct("log_det", "start")).alias("e"))
    best = best.select("group", "e.*")
    scale = rows.join(best, "group").groupBy("group").agg((F.percentile_approx(_distance(names), 0.5, 1000) / MIDDLE).alias("scale"))
    return materialize(best.join(scale, "group"), "mcd-estimates")


def judged(counted: DataFrame) -> DataFrame:
    """Adds base_failed, distance (squared, from the usual texts of the group) and kept to text statistics with lang and source.

    A text fails the fixed limits with under 50 words or with over half of its words in repeated runs. Only
    texts that pass them take part in the estimates.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = counted.select("*", failed.alias("base_failed"), *_transformed())
    by_source = F.concat_ws("\x1f", F.lit("s"), F.coalesce("lang", F.lit("\x00")), F.coalesce("source", F.lit("\x00")))
    by_lang = F.concat_ws("\x1f", F.lit("l"), F.coalesce("lang", F.lit("\x00")))
    rows = rows.select("*", by_source.alias("by_source"), by_lang.alias("by_lang"))
    passed = rows.where("NOT base_failed")
    sizes = materialize(passed.groupBy("by_source", "by_lang").agg(F.count(F.lit(1)).alias("n")), "group-sizes")
    langs = sizes.groupBy("by_lang").agg(F.sum("n").alias("n_lang"))
    group = F.when(F.col("n") >= LEAST_GROUP, F.col("by_source")).when(F.col("n_lang") >= LEAST_GROUP, F.col("by_lang")).otherwise("all")
    groups = materialize(sizes.join(langs, "by_lang").select("by_source", group.alias("group")), "groups")
    own = rows.join(groups, "by_source", "left")
    # A language's estimate rests on all its documents, those of its large sources too.
    basis = passed.select(F.explode(F.array("by_source", "by_lang", F.lit("all"))).alias("group"), *STATISTICS)
    estimates = group_estimates(basis.join(groups.select("group").distinct(), "group", "left_semi"))
    distance = _distance(list(STATISTICS)) / F.greatest("scale", F.lit(1.0))
    result = own.join(estimates, "group", "left").withColumn("distance", distance)
    return result.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= FAR, F.lit(True)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document."""

    def build() -> DataFrame:
        counted = materialize(text_statistics(tables.read(spark, folder, "documents"), ("doc_id", "lang", "source")), "text-statistics")
        columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
        return judged(counted).select(*columns)

    return tables.settle(spark, "document-quality", build)
