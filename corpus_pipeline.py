"""Prepares a training corpus: from raw documents to a mixed training order.

Each stage takes ``(spark, docs, data_dir)`` and returns documents with the columns of
``docs``; the last adds each row's position in the training run.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.decontaminate import find_leaks
from tidepool.llm.jobs import toxicity_model
from tidepool.llm.lines import drop_shared_lines
from tidepool.llm.mixture import training_order
from tidepool.llm.simhash import simhash_groups
from tidepool.llm.texts import table
from tidepool.llm.toxicity import toxicity_of
from tidepool.session import scratch_path, stored


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_at``, each row's place in its Parquet file.

    It tells rows apart whose ids are null or repeated, and is the same at every reading.
    Documents that are no Parquet table yet are written as one first.
    """
    at = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("_at")
    try:
        return docs.select("*", at)
    except AnalysisException:
        return stored(docs, "documents").select("*", at)


def _without(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Placed ``docs`` less those at the places in the one column of ``places``."""
    gone = places.toDF("_gone")
    return docs.join(gone, F.col("_at") == F.col("_gone"), "left_anti").drop("_at")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    return docs.where(toxicity_of(spark, toxicity_model(docs, spark, data_dir), F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that three or more share; ``n_chars`` follows the text."""
    left = drop_shared_lines(docs).select(*docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    docs = _placed(docs)
    order = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "_at").alias("order")
    groups = simhash_groups(docs.select(order, "text"), key="order")
    return _without(docs, groups.where(F.col("order") != F.col("component_id")).select("order._at"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    docs = _placed(docs)
    return _without(docs, find_leaks(docs, table(spark, data_dir, "benchmark"), key="_at").select("_at"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training run: documents in order of position, each as often as it is taken."""
    return training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each over the Parquet table that the one before wrote."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
