"""Prepare a training corpus from a table of documents.

The stages run one after another, each on all that the one before kept; the
result of each is written to the shared folder and read again, so a lost
executor or a long plan never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorscope import session
from creatorscope.llm import jaccard_join, mixing, piece_codec, quality_classifier, substring_dedup
from creatorscope.operators.ranking import global_rank
from creatorscope.sources.tables import read_table

USED = ("doc_id", "text", "source")


def apart(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a step while all columns that it does not use have names that no operator gives.

    Columns of the input thus come back unchanged, whatever they are called.
    """
    names = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c not in USED}
    return step(docs.withColumnsRenamed(names)).select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def numbered(docs: DataFrame) -> DataFrame:
    """Give each row a ``_number`` of its own, in the order of ids; rows without an id come last.

    Ids that tell all rows apart are their own numbers. Where some are missing,
    repeated or shared by different texts, the rows are sorted and numbered.
    """
    rows, ids, distinct = docs.agg(F.count("*"), F.count("doc_id"), F.count_distinct("doc_id")).first()
    if rows == ids == distinct:
        return docs.withColumn("_number", F.col("doc_id").cast("long"))
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    return global_rank(placed, [F.col("doc_id").asc_nulls_last(), F.col("_place")], "_number").drop("_place")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return apart(docs, lambda docs: quality_classifier.classify(docs).where("good"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by four fifths of their five-word shingles, keep one row, that with the smallest id."""

    def first_rows(docs: DataFrame) -> DataFrame:
        rows = numbered(docs)
        groups = jaccard_join.similar_documents(rows, doc_id="_number")
        return rows.join(groups.where("component_id < doc_id").select(F.col("doc_id").alias("_number")), "_number", "left_anti")

    return apart(docs, first_rows)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop what is then empty."""

    def cut(docs: DataFrame) -> DataFrame:
        kept = substring_dedup.remove_repeated_passages(numbered(docs), doc_id="_number").where("n_removed = 0 or n_removed < n_words")
        return kept.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))

    left = apart(docs, cut)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target weight."""
    return apart(docs, lambda docs: mixing.repeated(mixing.mix_sources(numbered(docs), doc_id="_number")))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the texts by their piece ids, in columns ``ids`` and ``n_ids``, which replace columns of these names."""
    ids = docs.withColumn("ids", piece_codec.encode("text", piece_codec.read_model())).drop("text")
    return ids.withColumn("n_ids", F.size("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_sources),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = session.materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
