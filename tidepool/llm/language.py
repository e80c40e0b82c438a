"""Predicting the language of texts."""

import functools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tidepool.llm.texts import WordTable, character_grams, labelled_sample, per_text

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """``weights`` has a row for each n-gram bucket (its IDF included) and a column for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _words(text: str) -> list[str]:
    words = _LETTERS.findall(text.lower())
    if "".join(words).isalpha() or not words:
        return words
    # Number signs such as fractions are no letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def _tf(words: list[str], buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct n-gram buckets and their frequencies, which sum to 1."""
    found, times = np.unique(character_grams(words, 1, longest, buckets)[1], return_counts=True)
    return found, times / max(1, times.sum())


def train(sample: list[tuple[str, str]], buckets: int = 1 << 16, longest: int = 4, passes: int = 3,
          rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-4, held: float = 0.2) -> LanguageModel:
    """Sparse multinomial logistic regression on TF-IDF character n-grams.

    Weights are trained by follow-the-regularised-leader (per-coordinate rates, elastic
    net: ``l1`` keeps weights at exactly 0). The temperature is then fitted on the last
    ``held`` of the sample, which training has not seen. Texts without letters are left out.
    """
    sample = [(words, label) for text, label in sample if (words := _words(text))]
    languages = sorted({label for _, label in sample})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((buckets, 1), np.float32), np.zeros(1), 1.0)
    rows = [(*_tf(words, buckets, longest), languages.index(label)) for words, label in sample]
    cut = len(rows) - int(len(rows) * held)
    fitted, calibration = rows[:cut], rows[cut:]
    seen = np.zeros(buckets)
    for places, _, _ in fitted:
        seen[places] += 1
    idf = np.log((1 + len(fitted)) / (1 + seen)) + 1
    # z and n are the leader's sums of gradients and of their squares; the last row is the bias.
    z, n = np.zeros((buckets + 1, len(languages))), np.zeros((buckets + 1, len(languages)))

    def weights(places: np.ndarray) -> np.ndarray:
        pull = z[places]
        return -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / ((1e-3 + np.sqrt(n[places])) / rate + l2)

    for _ in range(passes):
        for places, share, label in fitted:
            places, values = np.append(places, buckets), np.append(share * idf[places], 0.01)
            now = weights(places)
            wrong = _softmax(values @ now)
            wrong[label] -= 1
            step = values[:, None] * wrong
            z[places] += step - (np.sqrt(n[places] + step**2) - np.sqrt(n[places])) / rate * now
            n[places] += step**2
    final = weights(np.arange(buckets + 1))
    table, bias = (final[:-1] * idf[:, None]).astype(np.float32), final[-1] * 0.01
    temperature = 1.0
    if calibration:
        scores = np.array([share @ table[places] + bias for places, share, _ in calibration])
        truth = np.array([label for _, _, label in calibration])
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return LanguageModel(languages, table, bias, temperature)


def _predictor(model: LanguageModel, longest: int):
    width = len(model.languages)

    def rows(words: list[str]) -> np.ndarray:
        owner, places = character_grams(words, 1, longest, len(model.weights))
        sums = [np.bincount(owner, model.weights[places, i], len(words)) for i in range(width)]
        return np.stack([*sums, np.bincount(owner, minlength=len(words))], 1)

    known = WordTable(rows)

    def predict(texts: list[str | None]) -> list[dict]:
        sums = known.sums(_words(text or "") for text in texts)
        found = _softmax((sums[:, :width] / np.maximum(sums[:, width:], 1) + model.bias) / model.temperature)
        return [{"lang": model.languages[best], "score": float(row[best])} if total else {"lang": UNKNOWN, "score": 0.0}
                for row, best, total in zip(found, found.argmax(1), sums[:, width])]

    return predict


def fit_languages(docs: DataFrame, per_language: int = 1500, longest_text: int = 20_000, key: str = "doc_id",
                  text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of the languages in ``lang``, from up to ``per_language`` texts of each.

    Rows with a null language or text, and texts of over ``longest_text`` characters, are
    not learnt from. Without any rows, the model knows no language but ``und``.
    """
    return train(labelled_sample(docs, None, key, text, lang, per_language, longest_text))


def language_of(spark: SparkSession, model: LanguageModel, text: Column, longest: int = 4) -> Column:
    """A struct ``lang, score`` for each whole text; ``und`` with score 0 if it has no letter.

    N-gram sums are kept for distinct words, so a text costs one look-up for each word.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    return per_text(spark, functools.partial(_predictor, model, longest), kind)(text)
