"""Finding passages of benchmark items in documents, with room for small edits."""

import functools
import re
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import per_text
from tidepool.session import ship_package

#: The fewest words of an item that walks are long enough for; shorter ones are found by the words that edits leave.
SHORTEST = 6
#: Walks (each a hash table) and words drawn from each, which give the recall that tests measure.
TABLES, DRAWN = 24, 3
#: Bits of the two filters, whose size stays the same however many items there are.
FILTER_BITS = 1 << 24
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese characters, with the full-width forms.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u2e80-\u312f\u31a0-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]")


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits in lower case; characters beyond ASCII count as letters.

    In scripts that put no spaces between words, each character is a word.
    """
    text = text or ""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text.replace("\u3000", " "))
    return _WORDS.findall(text.lower().encode("utf-8", "replace"))


def edits_allowed(words: int, similarity: float) -> int:
    """Word edits that leave an item of ``words`` words similar enough."""
    return int(words * (1 - similarity) + 1e-9)


@functools.cache
def _size_class(words: int) -> tuple[int, int]:
    """The range of item lengths, from the first up to the second, that ``words`` falls in."""
    if words < SHORTEST:
        return words, words + 1
    low = SHORTEST
    while words >= low * 3 // 2:
        low = low * 3 // 2
    return low, low * 3 // 2


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def _trigrams(codes: np.ndarray) -> np.ndarray:
    """A place in the filter for each run of three words."""
    if len(codes) < 3:
        return np.zeros(0, np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    return (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(8)


def _left_by_edits(codes: np.ndarray, starts: np.ndarray, words: int, edits: int) -> np.ndarray:
    """A column of hashes for each start: of ``words`` words less any ``edits`` of them, in every way.

    Whatever the edits between an item and a passage, the item and the ``words`` words from the
    passage's start on have all but ``edits`` words in common, in the same order.
    """
    codes = np.concatenate([codes, np.zeros(edits, np.uint32)])
    hashes = []
    for kept in combinations(range(words), words - edits):
        mixed = np.full(len(starts), words, np.uint64)
        for place in kept:
            mixed = (mixed ^ codes[starts + place]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
        hashes.append(mixed)
    return np.stack(hashes)


def _signatures(codes: np.ndarray, starts: np.ndarray, low: int, similarity: float) -> np.ndarray:
    """A column of hashes for each start, one for each walk, for items of the class from ``low`` words.

    A walk reads the word it stands on, and a random function of the word and the step says
    whether it moves on. Walks over two texts that differ by few edits fall in step again
    after each, so edit distance becomes Hamming distance between the words read. Each
    signature hashes a few words read at random steps. Walks take ``1.4 * low`` steps and so
    move over about 0.7 of the shortest item of the class, seldom past its end. Items of
    fewer than ``SHORTEST`` words are too short to walk (see ``_left_by_edits``).
    """
    if low < SHORTEST:
        return _left_by_edits(codes, starts, low, edits_allowed(low, similarity))
    coins, drawn = _walks(low)
    padded = np.concatenate([codes, np.zeros(len(drawn) + 1, np.uint32)])
    at = np.tile(starts, (TABLES, 1))
    mixed = np.repeat(np.arange(TABLES, dtype=np.uint64)[:, None] + np.uint64(low * 1000), len(starts), 1)
    for coin, reading in zip(coins, drawn):
        word = padded[at]
        if reading.any():
            read = (mixed[reading] ^ word[reading]) * np.uint64(0x9E3779B97F4A7C15)
            mixed[reading] = read ^ (read >> np.uint64(31))
        at += (word * coin[:, None]) >> np.uint32(31)
    return mixed


@functools.cache
def _walks(low: int) -> tuple[np.ndarray, np.ndarray]:
    """For each step, each walk's random multiplier and whether it reads there."""
    steps = int(1.4 * low)
    draw = np.random.default_rng(low)
    coins = draw.integers(1 << 31, 1 << 32, (steps, TABLES), np.uint32) | np.uint32(1)
    gap = steps // DRAWN
    drawn = np.zeros((steps, TABLES), bool)
    for walk, first in enumerate(draw.integers(0, gap, TABLES)):
        drawn[first + gap * np.arange(DRAWN), walk] = True
    return coins, drawn


def _in_filter(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _filter(places: np.ndarray) -> np.ndarray:
    bits = np.zeros(FILTER_BITS, bool)
    bits[places] = True
    return np.packbits(bits, bitorder="little")


def _place(signatures: np.ndarray) -> np.ndarray:
    return (signatures >> np.uint64(40)).astype(np.int64)


def _prepared_items(similarity: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [(i, words) for i, text in enumerate(batch.column("text").to_pylist())
                if (words := words_of(text))]
        codes = [_codes(words) for _, words in kept]
        lows = [_size_class(len(words))[0] for _, words in kept]
        signatures = [np.unique(_signatures(c, np.zeros(1, np.int64), low, similarity)[:, 0]).view(np.int64) for c, low in zip(codes, lows)]
        yield pa.record_batch({
            "item": batch.column("item").take(pa.array([i for i, _ in kept], pa.int64())),
            "passage": pa.array([b" ".join(words) for _, words in kept], pa.binary()).cast(pa.string()),
            "low": pa.array(lows, pa.int32()),
            "trigrams": pa.array([_trigrams(c).astype(np.int64) for c in codes], pa.list_(pa.int64())),
            "signatures": pa.array(signatures, pa.list_(pa.int64()))})


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One filter of runs of three words and one of signatures for all items of the task."""
    runs, hashes = np.zeros((2, FILTER_BITS // 8), np.uint8)
    for batch in batches:
        runs |= _filter(batch.column("trigrams").flatten().to_numpy())
        hashes |= _filter(_place(batch.column("signatures").flatten().to_numpy().view(np.uint64)))
    yield pa.record_batch({"runs": pa.array([runs.tobytes()]), "hashes": pa.array([hashes.tobytes()])})


def _suspects(codes: np.ndarray, runs: np.ndarray, hashes: np.ndarray, lows: list[int],
              similarity: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """Stretches of a document, as first and last word, with signatures that items have too.

    An item of n words with e edits keeps at least ``n - 2 - 3e`` of its runs of three
    words; only starts of windows with as many known runs are walked. Items too short to walk are
    looked up at every word.

    A walk may start beside a passage and fall in step with the item's up to its first read,
    so stretches have room for those steps, and for edits, on both sides.
    """
    known = np.concatenate([[0], np.cumsum(_in_filter(runs, _trigrams(codes).astype(np.int64)))])
    for low in lows:
        lengths = range(low, _size_class(low)[1])
        if low < SHORTEST:
            room = edits_allowed(low, similarity)
            reach, starts = low, np.arange(len(codes) - low + room + 1)
        else:
            reach = max(n + edits_allowed(n, similarity) for n in lengths)
            room = edits_allowed(lengths[-1], similarity) + int(_walks(low)[1].argmax(0).max())
            need = max(1, min(n - 2 - 3 * edits_allowed(n, similarity) for n in lengths))
            if known[-1] < need:
                continue
            first = np.arange(len(known) - 1)
            starts = first[known[np.minimum(first + reach - 2, len(known) - 1)] - known[:-1] >= need]
        if not len(starts):
            continue
        signatures = _signatures(codes, starts, low, similarity)
        shared = _in_filter(hashes, _place(signatures.ravel())).reshape(signatures.shape)
        hit = np.flatnonzero(shared.any(0))
        for group in np.split(hit, np.flatnonzero(np.diff(starts[hit]) > reach) + 1) if len(hit) else []:
            first, last = int(starts[group[0]]), int(starts[group[-1]])
            yield max(0, first - room), last + reach + room, np.unique(signatures[:, group][shared[:, group]])


def _scan(runs: bytes, hashes: bytes, lows: list[int], similarity: float,
          batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs, hashes = np.frombuffer(runs, np.uint8), np.frombuffer(hashes, np.uint8)
    for batch in batches:
        rows, places, stretches, signatures = [], [], [], []
        for row, value in enumerate(batch.column("text").cast(pa.binary())):
            words = words_of((value.as_py() or b"").decode("utf-8", "replace"))
            for start, end, found in _suspects(_codes(words), runs, hashes, lows, similarity):
                rows.append(row)
                places.append(start)
                stretches.append(b" ".join(words[start:end]))
                signatures.append(found.view(np.int64))
        yield pa.record_batch({"id": batch.column("id").take(pa.array(rows, pa.int64())),
                               "place": pa.array(places, pa.int64()), "stretch": pa.array(stretches, pa.binary()).cast(pa.string()),
                               "signatures": pa.array(signatures, pa.list_(pa.int64()))})


def fewest_edits(stretch: list[str], item: list[str]) -> int:
    """Word edits (insert, delete, replace) from the item to the nearest part of the stretch."""
    if f" {' '.join(item)} " in f" {' '.join(stretch)} ":
        return 0
    numbers = {word: i for i, word in enumerate(dict.fromkeys(item))}
    text = np.fromiter((numbers.get(word, -1) for word in stretch), np.int64, len(stretch))
    along = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (text != numbers[word]))
        row = np.minimum.accumulate(best - along) + along
    return int(row.min())


def _checker():
    def edits(pairs: list[str]) -> list[int]:
        return [fewest_edits(*(side.split() for side in pair.split("\n"))) for pair in pairs]
    return edits


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a passage like a benchmark item: one row for each of both.

    Words are runs of letters and digits in lower case, so case, punctuation and line
    breaks don't matter; scripts without spaces count by character. A passage is like an item if the word edits between them are at
    most ``1 - similarity`` of the item's words. Windows of each item's size at every word
    of every document are hashed by random walks (see ``_signatures``) and meet the items'
    hashes in a join; the stretches found are then compared word by word. Items of fewer
    than six words are hashed without the words that edits may change, which misses none.
    Items without words and null texts have no leaks.

    Two filters of 2 MB, whatever the number of items, spare most windows the walk and the
    join; they drop none that could match.

    Returns ``key, item_key, edits``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type, item_type = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    prepared = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).mapInArrow(
        functools.partial(_prepared_items, similarity), f"item {item_type}, passage string, low int, trigrams array<long>, signatures array<long>")
    lows = sorted(row.low for row in prepared.select("low").distinct().collect())
    runs, hashes = np.zeros((2, FILTER_BITS // 8), np.uint8)
    for row in prepared.select("trigrams", "signatures").mapInArrow(_filters, "runs binary, hashes binary").toLocalIterator():
        runs |= np.frombuffer(row.runs, np.uint8)
        hashes |= np.frombuffer(row.hashes, np.uint8)
    scan = functools.partial(_scan, runs.tobytes(), hashes.tobytes(), lows, similarity)
    stretches = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        scan, f"id {id_type}, place long, stretch string, signatures array<long>")
    entries = prepared.select("item", "passage", F.explode("signatures").alias("signature"))
    met = (stretches.withColumn("signature", F.explode("signatures")).join(entries, "signature")
           .select("id", "stretch", "item", "passage").distinct())
    edits = per_text(spark, _checker, pa.int64())(F.concat_ws("\n", "stretch", "passage"))
    length = F.size(F.split("passage", " "))
    allowed = F.floor(length * F.lit(1 - similarity) + 1e-9)
    return (met.withColumn("edits", edits).where(F.col("edits") <= allowed)
            .groupBy(F.col("id").alias(key), F.col("item").alias(item_key)).agg(F.min("edits").alias("edits")))
