"""Fraud scoring for decoded request-log records with Spark ML.

Features come from the decoded fields: request type, country and domain (indexed
and one-hot encoded), flags, whether optional fields are present, and the UTC hour
of the request. Records are split into training and held-out sets by a hash of the
transaction id, so redeliveries of one transaction never straddle the split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["request_type_s", "country_s", "domain_s"]
FLAGS = ["blocked", "bid", "has_network", "has_referrer", "has_description", "has_person", "has_device"]


def flag(c: str):
    """A boolean column as 0.0/1.0 (null as 0)."""
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def present(c: str):
    """1.0 when a column is not null."""
    return F.col(c).isNotNull().cast("double")


def features(decoded: DataFrame) -> DataFrame:
    """One row per transaction with the label, model inputs and the held-out flag."""
    return decoded.where(F.col("visitor_id").isNotNull()).dropDuplicates(["transaction_id"]).select(
        "partition", "offset", "transaction_id",
        F.coalesce(F.col("is_fraud").cast("double"), F.lit(0.0)).alias("label"),
        F.col("request_type").cast("string").alias("request_type_s"),
        F.coalesce("country", F.lit("?")).alias("country_s"),
        F.coalesce("domain", F.lit("?")).alias("domain_s"),
        flag("is_blocked").alias("blocked"), flag("is_bid").alias("bid"),
        present("network_id").alias("has_network"), present("referrer_url").alias("has_referrer"),
        present("description_url").alias("has_description"), present("person_id").alias("has_person"),
        present("device_type").alias("has_device"),
        (F.pmod(F.floor(F.col("logged_at") / 3_600_000), F.lit(24))).cast("double").alias("hour"),
        (F.abs(F.xxhash64("transaction_id")) % 5 == 0).alias("held_out"))


def train_and_score(decoded: DataFrame, reg: float = 0.01) -> tuple[DataFrame, float]:
    """Fit on the training split and return (held-out rows with score, held-out AUC)."""
    # The features come from decoding every record; keep them while the indexers,
    # the solver's iterations and the evaluation pass over them.
    data = features(decoded).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = data.where(~F.col("held_out")), data.where(F.col("held_out"))
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                                outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + FLAGS + ["hour"],
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    out = scored.select("partition", "offset", "transaction_id", F.col("label").cast("boolean").alias("is_fraud"),
                        vector_to_array("probability")[1].alias("score"))
    return out, auc
