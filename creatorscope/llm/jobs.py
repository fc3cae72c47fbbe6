"""Runnable jobs over the text tables of one folder.

Each has the signature ``job(spark, data_dir) -> DataFrame`` and applies one
operator, with production settings, to a whole table: ``documents`` (doc_id,
text, source), ``embeddings`` (vec_id, embedding) or ``conversations``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorscope import session
from creatorscope.llm import jaccard_join, language_model, mixing, piece_codec, quality_classifier, quality_rules, simhash, source_divergence, substring_dedup, token_alignment, vector_search
from creatorscope.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one holds the passage.

    ``kept_sha256`` digests the kept words, joined by single spaces.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace("kept_text", quality_rules.SPACES, " "))
    return substring_dedup.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"), "removed")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measurements, failure bits and the verdicts of both policies."""
    rows = quality_rules.ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base_failed = ~quality_rules.passes("basic")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), quality_rules.passes("strict").alias("kept"), "failed"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles or more."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.similar_documents(docs, words=3, least=Fraction(9, 10))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.integer_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, F.col("id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good, learnt from heuristics that vote."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_classifier.classify(docs).drop("text")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    model = piece_codec.read_model()
    ids = read_table(spark, data_dir, "documents").select("doc_id", "text", piece_codec.encode("text", model).alias("ids"))
    same = piece_codec.decode("ids", model).eqNullSafe(F.col("text"))
    return ids.select("doc_id", F.size("ids").alias("n_ids"), same.alias("restored"), "ids")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model trained on nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return language_model.score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart each language's sources are, and the terms that mark each source."""
    return source_divergence.audit(read_table(spark, data_dir, "documents").select("lang", "source", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates that it belongs to."""
    return simhash.similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual that is in the corpus.

    ``groups_sha256`` digests the groups; it is empty for a document without tokens.
    """
    models = token_alignment.read_models()
    aligned = token_alignment.align_texts(read_table(spark, data_dir, "documents"), models)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = session.materialise(aligned.select("*", digest).drop("groups"), "aligned-tokens")
    linked = token_alignment.look_up_links(stored, token_alignment.vocabulary_size(models[1]))
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
