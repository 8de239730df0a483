"""Builds a training corpus from the ``documents`` table, stage by stage.

Each stage takes (spark, docs, folder), where docs is what the stage before it kept, and returns the documents
that it keeps itself, with the same columns; the last one returns the index of the token files. A stage works
on all of its input, and its result is written and read again before the next one begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.llm import decontamination, mixing, ngram_join, tables, token_files, toxicity
from orgspark.session import remove_folders, scratch_scope, work_path

# Documents at least as likely toxic as this go.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject. It is fitted to the labelled documents among ``docs``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~toxicity.held_out())
    with scratch_scope(spark):
        model = toxicity.train(docs, labels)
    score = "toxic_score" + "_" * sum(c.startswith("toxic_score") for c in docs.columns)
    return toxicity.score_documents(docs, model, docs.columns, score=score).where(F.col(score) < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are 80 % alike or more: the one with the smallest id.

    Documents without an id stay. Of rows that share an id, as of a group, one stays.
    """

    def dropped() -> DataFrame:
        groups = ngram_join.similar_documents(docs, size=5, percent=80)
        ids = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max("component_id").alias("first"))
        return ids.where("n > 1 OR doc_id <> first").select(F.col("doc_id").alias("dropped_id"), (F.col("doc_id") == F.col("first")).alias("repeated"))

    # What goes is less than what stays, and only rows that share an id have to meet.
    gone = tables.settle(spark, "dropped-documents", dropped)
    once = docs.join(gone, docs["doc_id"] == gone["dropped_id"], "left_anti")
    repeated = gone.where("repeated")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, docs["doc_id"] == repeated["dropped_id"], "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The index of the token files written from ``docs``."""
    return token_files.tokenize_documents(docs, token_files.tokenizer_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``. What a stage wrote is removed once the next one has its result."""
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        with scratch_scope(spark):
            kept = stage(spark, docs, folder)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
        if before:
            remove_folders(spark, [before])
        before = path
    return docs
