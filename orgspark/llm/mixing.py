"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A document is expected in ``e`` copies, which follow from its source's
target and its own importance. The whole part of ``e`` is taken for certain. For the rest, documents are
ranked by random odds divided by their odds of inclusion, and the first ones are taken until the source's
target is met. The rank at which a source stops is a single number, so no document is looked up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from orgspark.llm import tables
from orgspark.session import materialize

# Documents under this many words are fragments; they count half when copies are handed out.
SHORT = 50
# Ranks are first summed in so many steps per source, then ordered exactly within the step that holds the cut.
STEPS = 4096


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _key(source: str = "source") -> Column:
    """The source as a join key that keeps NULL apart from every name."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def sized(docs: DataFrame, seed: int = 0, keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """The ``keep`` columns with mix_key, mix_size, mix_importance and mix_draw (random, from id and text)."""
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52))
    return docs.select(
        *keep, _key().alias("mix_key"), word_count().alias("mix_size"), ((draw + 0.5) / float(1 << 52)).alias("mix_draw")
    ).withColumn("mix_importance", F.when(F.col("mix_size") < SHORT, 0.5).otherwise(1.0))


def word_targets(sources: DataFrame, max_copies: int = 3) -> DataFrame:
    """Adds ``target`` to sources with columns mix_key, source_size and weight.

    All words are shared by weight. A source gets at most ``max_copies`` times its own words; what it cannot
    take is shared again among the others, until no target is above its limit.
    """
    limit = max_copies * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        above = F.col("weight") * share >= limit if full >= 0 else F.lit(False)
        row = sources.agg(
            F.sum(F.when(above, limit).otherwise(0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight"))), F.count(F.when(above, 1))
        ).first()
        if row[2] == full or not row[1]:
            break
        share, full = (total - row[0]) / row[1], row[2]
    return sources.withColumn("target", F.least(F.col("weight") * share, limit.cast("double")))


def _expected(scale: Column, importance: Column, max_copies: int) -> Column:
    return F.least(scale * importance, F.lit(float(max_copies)))


def _rank(expected: Column, draw: Column) -> Column:
    """Random odds divided by the odds of inclusion; NULL where no copy is left to chance."""
    part = expected - F.floor(expected + 1e-9)
    return F.when(part > 1e-9, (draw / (1 - draw)) / (part / (1 - part)))


def sampling_plan(sized_docs: DataFrame, weights: DataFrame, max_copies: int = 3) -> DataFrame:
    """One row per source: mix_key, source_size, target, scale (copies per importance) and cut (last rank taken).

    ``weights`` has mix_key and weight; a source that it lacks gets nothing.
    """
    classes = sized_docs.groupBy("mix_key", "mix_importance").agg(F.sum("mix_size").alias("size"))
    sizes = classes.groupBy("mix_key").agg(F.sum("size").alias("source_size"))
    targets = materialize(word_targets(sizes.join(weights, "mix_key", "left").fillna(0.0, "weight"), max_copies), "mix-targets")
    # Documents of the highest importance reach the limit of copies first; try each number of classes at it.
    falling = Window.partitionBy("mix_key").orderBy(F.desc("mix_importance"))
    tried = classes.join(targets, "mix_key").select(
        "mix_key", "source_size", "target", "mix_importance",
        (F.sum("size").over(falling) - F.col("size")).alias("at_limit"),
        F.sum(F.col("size") * F.col("mix_importance")).over(falling.rowsBetween(0, Window.unboundedFollowing)).alias("rest"),
    )
    scale = (F.col("target") - max_copies * F.col("at_limit")) / F.col("rest")
    fits = (F.col("rest") > 0) & (scale * F.col("mix_importance") <= max_copies * (1 + 1e-12))
    scales = tried.groupBy("mix_key", "source_size", "target").agg(
        F.coalesce(F.max_by(F.when(fits, scale), F.when(fits, F.col("mix_importance"))), F.lit(1e9)).alias("scale")
    ).withColumn("scale", F.when(F.col("target") > 0, F.col("scale")).otherwise(0.0))
    scales = materialize(scales, "mix-scales")

    expected = _expected(F.col("scale"), F.col("mix_importance"), max_copies)
    ranked = sized_docs.join(scales, "mix_key").select(
        "mix_key", "mix_size", _rank(expected, F.col("mix_draw")).alias("rank"), F.floor(expected + 1e-9).alias("whole")
    )
    step = F.least(F.floor(F.col("rank") / (1 + F.col("rank")) * STEPS), F.lit(STEPS - 1))
    ranked = ranked.withColumn("step", step)
    steps = materialize(
        ranked.groupBy("mix_key", "step").agg(
            F.sum("mix_size").alias("size"), F.sum(F.col("mix_size") * F.col("whole")).alias("certain"), F.max("rank").alias("top")
        ),
        "mix-steps",
    )
    left = steps.groupBy("mix_key").agg(F.sum("certain").alias("certain")).join(targets, "mix_key").select("mix_key", (F.col("target") - F.col("certain")).alias("left"))
    rising = Window.partitionBy("mix_key").orderBy("step")
    summed = steps.where("step IS NOT NULL").withColumn("before", F.sum("size").over(rising) - F.col("size")).join(left, "mix_key")
    whole_steps = summed.where("before + size <= left").groupBy("mix_key").agg(F.max("top").alias("cut"))
    split = summed.where("before <= left AND before + size > left").select("mix_key", "step", "before", "left")
    within = Window.partitionBy("mix_key").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    inside = ranked.join(split, ["mix_key", "step"]).withColumn("upto", F.col("before") + F.sum("mix_size").over(within))
    last = inside.where("upto - mix_size / 2 <= left").groupBy("mix_key").agg(F.max("rank").alias("cut"))
    cuts = whole_steps.unionByName(last).groupBy("mix_key").agg(F.max("cut").alias("cut"))
    return materialize(scales.join(cuts, "mix_key", "left").fillna(-1.0, "cut"), "mix-plan")


def copies(sized_docs: DataFrame, plan: DataFrame, max_copies: int = 3) -> DataFrame:
    """Adds ``copies``, the number of times the mix takes each document, and the columns of its source's plan."""
    expected = _expected(F.col("scale"), F.col("mix_importance"), max_copies)
    chosen = F.coalesce(_rank(expected, F.col("mix_draw")) <= F.col("cut"), F.lit(False))
    taken = (F.floor(expected + 1e-9) + chosen.cast("int")).cast("int")
    return sized_docs.join(plan, "mix_key", "left").withColumn("copies", F.coalesce(taken, F.lit(0)))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """(mix_key, weight): sources in code point order, NULL last, with the weights of ``cycle`` in turn.

    The order needs one row per source in one task, never one per document.
    """
    named = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return named.select(_key().alias("mix_key"), weight.alias("weight"))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, max_copies: int = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: ``docs`` with its own columns, each row as many times as the mix takes it.

    ``docs`` needs doc_id, text and source. Reruns take the same documents. A source of NULL is a source of its
    own; texts that are empty or NULL have no words and are free to take. Repeated rows share one fate.
    """
    columns = docs.columns
    small = materialize(sized(docs, seed), "mix-sizes")
    plan = sampling_plan(small, weights if weights is not None else cycled_weights(small), max_copies)
    key = F.struct(*columns)
    whole = docs.select(key.alias("row"), "doc_id", "text", "source")
    taken = copies(sized(whole, seed, ("row",)), plan, max_copies).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources the weights 5, 2, 1 in turn."""

    def build() -> DataFrame:
        small = materialize(sized(tables.read(spark, folder, "documents")), "mix-sizes")
        plan = sampling_plan(small, cycled_weights(small))
        return copies(small, plan).select(
            "doc_id", F.col("mix_size").alias("size"), "source_size", "target", (F.col("copies") * F.col("mix_size")).alias("taken"), "copies"
        )

    return tables.settle(spark, "document-mix", build)
