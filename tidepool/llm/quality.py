"""Scoring the quality of texts with learned subword embeddings."""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tidepool.llm.texts import WordTable, character_grams, labelled_sample, per_text

GRAMS = (3, 5)
AGAIN = "\N{DITTO MARK}\N{DITTO MARK}"


def _words(text: str | None) -> list[str]:
    """A text's words; one that repeats the word before it is read as ditto marks.

    All stuttering texts then share features, whatever word they repeat.
    """
    words = (text or "").split()
    return [AGAIN if word == before else word for before, word in zip([None, *words], words)]


@dataclass
class QualityModel:
    """``vectors`` has an embedding for each bucket; ``output`` has a column for each label."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _features(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word: the whole word and its character n-grams.

    Whole words use the upper half of the buckets and n-grams the lower half.
    """
    from zlib import crc32

    owner, grams = character_grams(words, *GRAMS, buckets // 2)
    whole = np.fromiter((crc32(word.encode("utf-8", "replace")) for word in words), np.int64, len(words))
    return np.concatenate([owner, np.arange(len(words))]), np.concatenate([grams, buckets // 2 + whole % (buckets // 2)])


def train(sample: list[tuple[str, int]], buckets: int = 1 << 17, width: int = 8, passes: int = 6, batch: int = 16,
          rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Embeddings averaged over each document, and a softmax on top, by stochastic gradient descent.

    Labels are 0 and 1. The rate falls in a straight line to 0.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / width, 1 / width, (buckets, width)).astype(np.float32)
    output, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for text, label in sample:
        if words := _words(text):
            places, times = np.unique(_features(words, buckets)[1], return_counts=True)
            rows.append((places, (times / times.sum()).astype(np.float32), label))
    steps, done = passes * len(rows), 0
    for _ in range(passes):
        order = draw.permutation(len(rows))
        for first in range(0, len(order), batch):
            part = [rows[i] for i in order[first:first + batch]]
            now = rate * (1 - done / steps)
            done += len(part)
            means = np.stack([share @ vectors[places] for places, share, _ in part])
            scores = means @ output + bias
            wrong = np.exp(scores - scores.max(1, keepdims=True))
            wrong /= wrong.sum(1, keepdims=True)
            wrong[np.arange(len(part)), [int(label) for _, _, label in part]] -= 1
            back = wrong @ output.T
            output -= now * means.T @ wrong
            bias -= now * wrong.sum(0) / len(part)
            for (places, share, _), slope in zip(part, back):
                # Shares are tiny; a step relative to the largest keeps vectors moving.
                vectors[places] -= now * (share / share.max())[:, None] * slope
    return QualityModel(vectors, output, bias)


def _scorer(buckets: int, leaning: np.ndarray, bias: float):
    def rows(words: list[str]) -> np.ndarray:
        owner, places = _features(words, buckets)
        return np.stack([np.bincount(owner, leaning[places], len(words)), np.bincount(owner, minlength=len(words))], 1)

    known = WordTable(rows)

    def score(texts: list[str | None]) -> np.ndarray:
        sums = known.sums(map(_words, texts))
        return 1 / (1 + np.exp(-(sums[:, 0] / np.maximum(sums[:, 1], 1) + bias)))

    return score


def fit_quality(docs: DataFrame, labels: DataFrame | None = None, per_label: int = 3000, longest_text: int = 20_000,
                key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """A model of ``label`` (0 or 1), from up to ``per_label`` rows of each value.

    ``labels`` holds ``key, label``; without it, ``label`` is a column of ``docs``.

    Rows with a null label or text, and texts of over ``longest_text`` characters, are not
    learnt from. Without any rows, every text scores one half.
    """
    return train(labelled_sample(docs, labels, key, text, label, per_label, longest_text))


def quality_of(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability of label 1 for each whole text; null and empty texts get the bias alone.

    The softmax of two labels depends on one sum over the averaged embedding, so each
    bucket is reduced to one number before scoring, and each distinct word to one sum.
    """
    leaning = (model.vectors @ (model.output[:, 1] - model.output[:, 0])).astype(np.float32)
    start = functools.partial(_scorer, len(leaning), leaning, float(model.bias[1] - model.bias[0]))
    return per_text(spark, start, pa.float64())(text)
