"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import language, quality, toxicity
from tidepool.llm.clusters import cluster_vectors
from tidepool.llm.decontaminate import find_leaks
from tidepool.llm.lines import drop_shared_lines
from tidepool.llm.mixture import by_position, mix_sources
from tidepool.llm.passages import drop_repeated_passages
from tidepool.llm.phrases import collocations
from tidepool.llm.simhash import simhash_groups
from tidepool.llm.texts import fold, table
from tidepool.llm.tokens import count_tokens
from tidepool.llm.vectors import similar_vectors


def token_counts_job(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document; the model is ``piece_bpe_32k.model`` in TOKENIZER_DIR unless named."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, data_dir, "documents"), model_file)


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return similar_vectors(table(spark, data_dir, "embeddings"))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three of four folds."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked at 3 bits or fewer."""
    return simhash_groups(table(spark, data_dir, "documents"))


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage like a benchmark item, with the fewest word edits."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when each document is trained on when sources weigh 3, 1, 2 in turn."""
    return by_position(mix_sources(table(spark, data_dir, "documents")))


def shared_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of the text left, for every document."""
    left = drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def toxicity_model(docs: DataFrame, spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model learnt from the labelled documents in four of five folds."""
    return toxicity.fit_toxicity(docs.where(fold("doc_id", 5) != 0), table(spark, data_dir, "labels"))


def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four of five folds of the labels."""
    docs = table(spark, data_dir, "documents")
    score = toxicity.toxicity_of(spark, toxicity_model(docs, spark, data_dir), F.col("text"))
    return (docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from three of four folds of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = quality.fit_quality(docs.where(~held_out), table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def vector_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster among 16, after three rounds."""
    return cluster_vectors(table(spark, data_dir, "embeddings"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words before and removed, and a digest of those left, for every document."""
    left = drop_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(table(spark, data_dir, "documents"))
