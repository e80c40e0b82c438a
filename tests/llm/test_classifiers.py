"""Held-out accuracy on invented texts, and defined results for odd ones."""

import random

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tidepool.llm import language, quality, toxicity

#: Stand-ins for insults, made up for these tests.
RUDE = ["blarghead", "snotwaffle", "grubnose"]


def scores(spark, column, odd_documents):
    return {row.doc_id: row.found for row in odd_documents.select("doc_id", column.alias("found")).collect()}


def test_language(spark, odd_documents):
    draw = random.Random(2)
    rows = [(i, prose(draw, lang, draw.randint(3, 60)), lang) for i in range(200) for lang in ("xa", "yo")]
    docs = spark.createDataFrame([*rows, (999, "x", None), (998, None, "xa")], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 4 != 0 or doc_id > 900"))
    held = docs.where("doc_id % 4 = 0").select("lang", language.language_of(spark, model, F.col("text")).alias("found")).collect()
    assert sum(row.lang == row.found.lang for row in held) >= 0.97 * len(held)
    found = scores(spark, language.language_of(spark, model, F.col("text")), odd_documents)
    assert [tuple(found[i]) for i in (0, 1, 2, 8)] == [("und", 0.0)] * 4
    assert found[9].lang == "xa" and found[11].lang == "yo" and all(0 <= row.score <= 1 for row in found.values())


def test_quality(spark, odd_documents):
    draw = random.Random(3)
    good = [(prose(draw, draw.choice(["xa", "yo"]), 50), 1) for _ in range(300)]
    stutter = [(" ".join(word for word in prose(draw, "xa", 6).split() for _ in range(9)), 0) for _ in range(80)]
    junk = [(prose(draw, "yo", 50).replace(" ", "$$ "), 0) for _ in range(80)]
    sample = good + stutter + junk
    draw.shuffle(sample)
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(sample)], "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.where("doc_id % 4 != 0"))
    held = docs.where("doc_id % 4 = 0").select("quality", quality.quality_of(spark, model, F.col("text")).alias("score")).collect()
    assert sum((row.score >= 0.7) == row.quality for row in held) >= 0.95 * len(held)
    assert all(0 <= score <= 1 for score in scores(spark, quality.quality_of(spark, model, F.col("text")), odd_documents).values())


def test_toxicity(spark, odd_documents):
    draw = random.Random(4)

    def text(rude):
        words = prose(draw, draw.choice(["xa", "yo"]), 120).split()
        return " ".join(draw.choice(RUDE) if rude and draw.random() < 0.05 else word for word in words)

    docs = spark.createDataFrame([(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id % 5 != 0"))
    held = docs.where("doc_id % 5 = 0").select("toxic", toxicity.toxicity_of(spark, model, F.col("text")).alias("score")).collect()
    assert sum((row.score >= 0.5) == row.toxic for row in held) >= 0.93 * len(held)
    assert all(0 <= score < 0.5 for i, score in scores(spark, toxicity.toxicity_of(spark, model, F.col("text")), odd_documents).items() if i != 9)


def test_nothing_to_learn_from(spark, odd_documents):
    none = odd_documents.limit(0).withColumn("label", F.lit(1))
    assert {tuple(row) for row in scores(spark, language.language_of(spark, language.fit_languages(none), F.col("text")), odd_documents).values()} <= {("und", 0.0), ("und", 1.0)}
    assert set(scores(spark, quality.quality_of(spark, quality.fit_quality(none, label="label"), F.col("text")), odd_documents).values()) == {0.5}
    assert max(scores(spark, toxicity.toxicity_of(spark, toxicity.fit_toxicity(none, label="label"), F.col("text")), odd_documents).values()) < 1e-9
