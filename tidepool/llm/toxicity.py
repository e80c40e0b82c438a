"""Telling toxic from ordinary text by how well each kind's dictionary compresses it."""

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession

from tidepool.llm.texts import labelled_sample, per_text

GRAM = 5
DICTIONARY_BYTES = 2048
WINDOW_BYTES = 500
_NOT_LETTERS = re.compile(r"[\W_]+")


@dataclass
class ToxicityModel:
    """A dictionary for each kind of text, and a calibrated line through the window figures."""

    toxic: bytes
    ordinary: bytes
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _plain(text: str | None) -> str:
    """The text in lower case with one space for anything but letters and digits."""
    return f" {_NOT_LETTERS.sub(' ', (text or '').lower()).strip()} "


def _windows(text: str) -> Iterator[bytes]:
    """The whole text in windows of ``WINDOW_BYTES`` or more, cut at spaces where there are any."""
    raw, start = text.encode("utf-8", "replace"), 0
    while start < len(raw):
        end = start + WINDOW_BYTES
        space = raw.find(b" ", end, end + 64)
        end = space if space > 0 else end
        yield raw[start:end]
        start = end


def _without_copies(texts: list[str]) -> list[str]:
    """The texts, less those that share most runs of three words with earlier ones."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        words = text.split()
        runs = {hash(run) for run in zip(words, words[1:], words[2:])}
        if 2 * len(runs & seen) <= len(runs):
            kept.append(text)
        seen |= runs
    return kept


def _telling(own: Counter, own_texts: int, other: Counter, other_texts: int, ratio: float, sure: float) -> set[str]:
    """Character runs found in ``ratio`` times the share of own texts, by ``sure`` standard errors."""
    found = set()
    for run, n in own.items():
        p, q = (n + 0.5) / (own_texts + 1), (other[run] + 0.5) / (other_texts + 1)
        both = (n + other[run] + 1) / (own_texts + other_texts + 2)
        error = (both * (1 - both) * (1 / (own_texts + 1) + 1 / (other_texts + 1))) ** 0.5
        if n >= 5 and p >= ratio * q and p - q >= sure * error:
            found.add(run)
    return found


def _spans(text: str, telling: set[str]) -> str:
    """The parts of a text that telling runs cover, joined by bars."""
    spans, end = [], -1
    for i in range(len(text) - GRAM + 1):
        if text[i:i + GRAM] in telling:
            if i <= end:
                spans[-1] += text[end:i + GRAM]
            else:
                spans.append(text[i:i + GRAM])
            end = i + GRAM
    return "|".join(spans)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary's text, without its entropy tables.

    The tables follow letter frequencies, which say more of the language than of the kind
    of text; without them, lengths differ by matches alone. Samples too few or too small to
    train on are used as they are.
    """
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=32, d=6, level=3).as_bytes()
        return trained[150:]
    except zstandard.ZstdError:
        return b"|".join(samples)[:DICTIONARY_BYTES].ljust(8, b"|")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    kind = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters(
        window_log=12, hash_log=12, chain_log=12, search_log=5, min_match=6, target_length=32,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=kind, compression_params=how)


def _figures(toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor, text: str) -> list[float]:
    """What the toxic dictionary saves over the ordinary one, in bytes by window, summed up."""
    saved = np.sort([len(ordinary.compress(window)) - len(toxic.compress(window)) for window in _windows(text)])[::-1]
    shares = [(saved >= limit).mean() for limit in (2, 4, 8)]
    return [saved.mean(), saved[:max(1, len(saved) // 10)].mean(), *shares, saved[0], saved[:3].mean(), np.log1p(len(saved))]


def _line(figures: np.ndarray, truth: np.ndarray, l2: float = 1e-3) -> np.ndarray:
    """Logistic regression weights by Newton's method; the last is the constant."""
    figures = np.c_[figures, np.ones(len(figures))]
    weights = np.zeros(figures.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(figures @ weights, -30, 30)))
        slope = figures.T @ (p - truth) / len(truth) + l2 * weights
        bend = (figures * (p * (1 - p))[:, None]).T @ figures / len(truth) + l2 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def train(sample: list[tuple[str, int]], held: float = 0.4) -> ToxicityModel:
    """Dictionaries and calibrated thresholds from texts labelled 1 (toxic) and 0.

    Character runs that tell one kind from the other, by the share of texts that hold them,
    mark the passages on which that kind's dictionary is trained. The last ``held`` of each
    kind's texts, which the dictionaries have not seen, set the thresholds. A sample without
    both kinds scores every text 0.
    """
    kinds = [_without_copies([_plain(text) for text, label in sample if label == kind]) for kind in (0, 1)]
    if not all(len(texts) > 1 for texts in kinds):
        return ToxicityModel(b"|" * 8, b"|" * 8, np.zeros(8), np.ones(8), np.append(np.zeros(8), -30.0))
    cuts = [max(1, int(len(texts) * (1 - held))) for texts in kinds]
    seen = [texts[:cut] for texts, cut in zip(kinds, cuts)]
    runs = [Counter(run for text in texts for run in {text[i:i + GRAM] for i in range(len(text) - GRAM + 1)})
            for texts in seen]
    ordinary = _telling(runs[0], cuts[0], runs[1], cuts[1], 1.5, 3)
    toxic = _telling(runs[1], cuts[1], runs[0], cuts[0], 5, 5)
    contents = [_dictionary([spans.encode() for text in texts if (spans := _spans(text, telling))])
                for texts, telling in zip(seen, (ordinary, toxic))]
    packers = [_compressor(content) for content in contents]
    rest = [(text, kind) for kind in (0, 1) for text in kinds[kind][cuts[kind]:]]
    figures = np.array([_figures(packers[1], packers[0], text) for text, _ in rest])
    center, scale = figures.mean(0), figures.std(0) + 1e-9
    weights = _line((figures - center) / scale, np.array([kind for _, kind in rest], float))
    return ToxicityModel(contents[1], contents[0], center, scale, weights)


def _scorer(model: ToxicityModel):
    toxic, ordinary = _compressor(model.toxic), _compressor(model.ordinary)

    def score(texts: list[str | None]) -> np.ndarray:
        figures = np.array([_figures(toxic, ordinary, _plain(text)) for text in texts])
        return 1 / (1 + np.exp(-np.clip((figures - model.center) / model.scale @ model.weights[:-1] + model.weights[-1], -30, 30)))

    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame | None = None, per_label: int = 2500, longest_text: int = 20_000,
                 key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model of ``label`` (1: toxic, 0: not), from up to ``per_label`` rows of each value.

    ``labels`` holds ``key, label``; without it, ``label`` is a column of ``docs``.

    Rows with a null label or text, and texts of over ``longest_text`` characters, are not
    learnt from.
    """
    return train(labelled_sample(docs, labels, key, text, label, per_label, longest_text))


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The probability that a whole text is toxic, from all of its windows; null counts as empty."""
    return per_text(spark, functools.partial(_scorer, model), pa.float64())(text)
