"""Questions are found with other parameters, and unrelated or inconsistent texts are left alone. All texts are made up."""

from __future__ import annotations

from orgspark.llm import decontamination

QUESTION = (
    "If Anna buys 3 baskets of plums for 12 dollars and then Anna sells every basket to Bert for 5 dollars, "
    "how much does Anna earn when Bert pays for all the baskets at once?"
)


def _found(spark, docs_of, rows, questions=((1, QUESTION), (2, None), (3, "too short"), (4, ""))):
    benchmark = spark.createDataFrame([(i, t, 1.0) for i, t in questions], "item_id long, text string, share double")
    return {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(docs_of(rows), benchmark).collect()}


def test_finds_questions_with_other_parameters(spark, docs_of):
    other = QUESTION.replace("Anna", "Maria Lopez").replace("Bert", "Chen").replace("dollars", "euros").replace(" 12 ", " 40 ").replace(" 3 ", " 1,750 ").replace(" 5 ", " 8 ")
    mixed = QUESTION.replace("Anna", "Olga", 1).replace("Anna", "Ivan", 1).replace("Bert", "Ugo", 1).replace("12", "5").replace("3", "5")
    rows = [
        (1, "Some words before. " + QUESTION + " And after."), (2, "Intro.\n" + other), (3, mixed), (4, "Plums are sold in baskets for 5 dollars each."),
        (5, None), (6, ""), (7, "filler " * 30000 + QUESTION), (1, "Some words before. " + QUESTION + " And after."), (None, QUESTION),
    ]
    found = _found(spark, docs_of, rows)
    assert set(found) == {(1, 1), (2, 1), (7, 1), (None, 1)}
    assert found[1, 1].n_replaced == 0 and found[1, 1].share == 1
    assert found[2, 1].n_replaced >= 4 and found[2, 1].consistent == 1


def test_finds_each_of_several_variants(spark, docs_of):
    """An exact copy counts, whatever other names the same exercise has elsewhere in the document."""
    variants = [QUESTION.replace("Anna", a).replace("Bert", b).replace(" 12 ", c) for a, b, c in (("Maria", "Chen", " 40 "), ("Anna", "Bert", " 12 "), ("Olga", "Ivan", " 7 "))]
    found = _found(spark, docs_of, [(1, "\n".join(variants)), (2, "\n".join(variants[::2]))])
    assert set(found) == {(1, 1), (2, 1)}
    assert found[1, 1].n_replaced == 0 and found[2, 1].n_replaced > 0 and found[1, 1].share == found[2, 1].share == 1


def test_finds_short_questions_and_those_of_numbers(spark, docs_of):
    """Exact copies only: their templates would fit too many texts."""
    numbers = "Add 17, 25, 308, 4, 59 and 6 to 71, 82, 93, 104, 115, 126, 137 and 148."
    questions = [(1, "Why is the night sky dark?"), (2, numbers), (3, "Who? Why?"), (4, QUESTION)]
    rows = [(1, "He asked: why is the night sky dark? Nobody knew."), (2, "filler " * 9000 + numbers), (3, "Why is the day sky dark? Who? Why?"), (4, numbers.replace("17", "18").replace("59", "60").replace("93", "94")), (5, None)]
    assert set(_found(spark, docs_of, rows, questions)) == {(1, 1), (2, 2)}


def test_removal_keeps_clean_rows_whole(spark, docs_of):
    docs = docs_of([(1, QUESTION), (2, "clean text"), (2, "clean text"), (3, None), (None, "")])
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["2", "2", "3", "None"]


def test_empty_tables(spark, docs_of):
    assert _found(spark, docs_of, []) == {} and _found(spark, docs_of, [(1, QUESTION)], [(None, None)]) == {}
