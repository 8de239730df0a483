"""Personal data in documents: by its form, and by what the corpus tells about the words around it.

Addresses and numbers have forms that patterns find. They are the protected values. Other words can give them away
without having such a form: a name that never occurs but near one telephone number tells whose number it is. The corpus
shows how strongly: the information that a word gives about a value is how much more often both occur together than by
chance, and the value is disclosed as far as that reaches the value's own information content. Words that disclose
nearly all of it are removed, those that disclose much of it are replaced by their general kind, wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.llm import tables
from orgspark.session import materialize_counted

# A run of characters is tried from its beginning only, or from where the last match ended, and never again with fewer
# characters. That finds the same as trying every place, in one pass.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Words that disclose a protected value, and those that only narrow it down.
REVEALS, HINTS = "reveals", "hints"
WORD = r"[\p{L}\p{M}\p{N}]+"
# Characters on both sides of a value whose words count as occurring with it.
REACH = 80
# Share of a value's information that a word may disclose before it is replaced, and before it is removed.
MOST_HINTED, MOST_REVEALED = 0.7, 0.9
# Different surroundings in which a word must occur with a value. Copies of one text count about once.
LEAST_SURROUNDINGS = 3.0
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _running_sums(values: Column) -> Column:
    """Sums of an array up to each place, by doubling the reach: a long array needs few passes."""
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(30)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda sums, step: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))))


def _located(found: Column, between: Column, kind: str) -> Column:
    """Matches with their places, from the matches and the texts between them: kind, start, end (code points) and text."""
    ends = _running_sums(F.zip_with(found, F.slice(between, 1, F.size(found)), lambda match, gap: F.length(match) + F.length(gap)))
    return F.zip_with(
        found, ends, lambda match, end: F.struct(F.lit(kind).alias("kind"), (end - F.length(match)).alias("start"), end.alias("end"), match.alias("value"))
    )


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""

    def counted(i: Column) -> Column:
        digit = F.substr(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + counted(i)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    return {
        "email": F.lit(True),
        "ip": match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        "card": F.when(n.between(13, 19), luhn(_digits(match))).otherwise(False),
        "phone": n.between(9, 15),
    }[kind]


def with_forms(rows: DataFrame, text: str = "text", found: str = "found") -> DataFrame:
    """Adds the array ``found``: kind, start, end and value of every address and number in ``text``, kind by kind."""
    hint = {"email": "@", "ip": ".", "phone": "+"}
    no_text = F.array().cast("array<string>")
    for kind, form in FORMS.items():
        matches = F.regexp_extract_all(text, F.lit(form), F.lit(0))
        rows = rows.withColumn(f"_{kind}", F.when(F.contains(text, F.lit(hint[kind])), matches).otherwise(no_text) if kind in hint else matches)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    parts = []
    for kind, form in FORMS.items():
        located = _located(F.col(f"_{kind}"), F.split(text, form, -1), kind)
        parts.append(F.when(F.size(f"_{kind}") > 0, F.filter(located, lambda m: _valid(kind, m["value"]))).otherwise(none))
    return rows.withColumn(found, F.concat(*parts)).drop(*[f"_{kind}" for kind in FORMS])


def _surroundings(rows: DataFrame) -> DataFrame:
    """(row, value, term, beside): the words near each protected value, and '' for the value itself."""
    text = F.col("text")

    def near(m: Column) -> Column:
        before = F.substr(text, F.greatest(m["start"] - REACH, F.lit(0)) + 1, F.least(m["start"], F.lit(REACH)))
        after = F.substr(text, m["end"] + 1, F.lit(REACH))
        # Words that the reach cuts through do not count.
        before = F.when(m["start"] > REACH, F.regexp_replace(before, f"^{WORD}", "")).otherwise(before)
        after = F.when(F.length(text) > m["end"] + REACH, F.regexp_replace(after, f"{WORD}$", "")).otherwise(after)
        before, after = (F.regexp_extract_all(F.lower(t), F.lit(WORD), F.lit(0)) for t in (before, after))
        value = F.concat(m["kind"], F.lit(":"), F.when(m["kind"].isin("card", "phone"), _digits(m["value"])).otherwise(F.lower(m["value"])))
        return F.struct(value.alias("value"), F.concat(before, F.array(F.lit("")), after).alias("words"))

    mentions = rows.where("size(found) > 0").select(F.monotonically_increasing_id().alias("row"), F.explode(F.transform("found", near)).alias("m"))
    beside = F.transform("m.words", lambda w, i: F.struct(w.alias("term"), F.xxhash64(F.get("m.words", i - 1), F.get("m.words", i + 1)).alias("beside")))
    return mentions.select("row", "m.value", F.explode(beside).alias("t")).select("row", "value", "t.*")


def _words(rows: DataFrame, *columns: Column) -> DataFrame:
    """Each different word of each text."""
    return rows.select(*columns, F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))


def disclosing_words(rows: DataFrame) -> tuple[DataFrame, int]:
    """The words that disclose a protected value, as (term, action), and how many there are.

    ``rows`` holds text and found. With N texts, of which n hold the value, m the word and k both near each other, the
    word discloses log(k N / (n m)) / log(N / n) of the value.
    """
    once = _surroundings(rows).groupBy("row", "value", "term").agg(F.min("beside").alias("beside"))
    counts = once.groupBy("value", "term", "beside").agg(F.count(F.lit(1)).alias("n"))
    together = counts.groupBy("value", "term").agg(F.sum("n").alias("together"), (F.sum("n") * F.sum("n") / F.sum(F.col("n") * F.col("n"))).alias("surroundings"))
    known, seen = materialize_counted(together.where(F.col("surroundings") >= LEAST_SURROUNDINGS), "words-near-values", {"terms": F.count_if(F.col("term") != "")})
    empty = rows.sparkSession.createDataFrame([], "term string, action string")
    if not seen["terms"]:
        return empty, 0
    # A value occurs in as many surroundings as any word near it, so its own count is there whenever it is needed.
    values = known.where("term = ''").select("value", F.col("together").alias("of_value"))
    terms = known.where("term <> ''")
    of_term = _words(rows).join(terms.select("term").distinct(), "term").groupBy("term").agg(F.count(F.lit(1)).alias("of_term"))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    share = F.log(F.col("together") * F.col("total") / (F.col("of_value") * F.col("of_term"))) / F.log(F.col("total") / F.col("of_value"))
    scored = terms.join(values, "value").join(of_term, "term").join(F.broadcast(total)).where("of_value < total").groupBy("term").agg(F.max(share).alias("share"))
    chosen = scored.where(F.col("share") > MOST_HINTED).select("term", F.when(F.col("share") > MOST_REVEALED, REVEALS).otherwise(HINTS).alias("action"))
    chosen, seen = materialize_counted(chosen, "disclosing-words", {"terms": F.count(F.lit(1))})
    return chosen, seen["terms"]


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the text of ``docs`` with ``spans``: kind, start and end (code points, end excluded).

    First come the addresses and numbers, kind by kind, then the words that reveal one or hint at it, where they stand
    outside of those. NULL texts count as empty and have no spans. Every row is searched, repeated ones too.
    """
    rows = with_forms(docs.select(F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text")))
    words, n_words = disclosing_words(rows)
    spans = F.transform("found", lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    rows = rows.select("kept", "text", spans.alias("spans"))
    if n_words:
        held = _words(docs.where("text IS NOT NULL").select("text"), F.xxhash64("text").alias("text_key")).join(words, "term").distinct()
        listed = held.groupBy("text_key").agg(*[F.sort_array(F.collect_list(F.when(F.col("action") == a, F.col("term")))).alias(a) for a in (REVEALS, HINTS)])
        listed, _ = materialize_counted(listed, "texts-with-disclosing-words", {"texts": F.count(F.lit(1))})
        rows = rows.join(listed, F.xxhash64("text") == F.col("text_key"), "left")
        for action in (REVEALS, HINTS):
            form = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}])(?:"), F.array_join(action, "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
            rows = rows.withColumn(f"{action}_form", F.when(F.size(action) > 0, form))
            rows = rows.withColumn(f"{action}_found", F.regexp_extract_all("text", f"{action}_form", F.lit(0)))
        added = []
        for action in (REVEALS, HINTS):
            located = _located(F.col(f"{action}_found"), F.split("text", F.col(f"{action}_form"), -1), action)
            free = F.filter(located, lambda m: ~F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
            plain = F.transform(free, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
            added.append(F.when(F.size(f"{action}_found") > 0, plain).otherwise(F.array().cast(SPANS)))
        rows = rows.withColumn("spans", F.concat("spans", *added))
    return rows.select("kept.*", "text", "spans")


def sanitized(text: str | Column, spans: str | Column) -> Column:
    """``text`` without the personal data in ``spans``: each address or number becomes the name of its kind in brackets, a
    word that hints at one becomes [NAME], [NUMBER] or [WORD], and one that reveals it is removed."""
    text = F.col(text) if isinstance(text, str) else text
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replaced(done: Column, s: Column) -> Column:
        word = F.substr(text, s["start"] + 1, s["end"] - s["start"])
        general = F.when(word.rlike("^[0-9]"), "[NUMBER]").when(word.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
        mark = F.when(s["kind"] == REVEALS, "").when(s["kind"] == HINTS, general).otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        # Of spans that overlap, the first one's mark stands for all.
        gap = F.substr(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        out = F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], gap, mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, replaced, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data every document holds, and where."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def build() -> DataFrame:
        found = find_personal_data(tables.read(spark, folder, "documents"), ["doc_id"])
        counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in FORMS]
        base = F.filter("spans", lambda s: s["kind"].isin(*FORMS))
        return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

    return tables.settle(spark, "personal-data", build)
