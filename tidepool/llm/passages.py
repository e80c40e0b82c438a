"""Dropping passages that an earlier document holds too."""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.runs import FACTOR, hashed_words, mixed, pack, unpack
from tidepool.llm.texts import free_name
from tidepool.session import ship_package, stored

#: Any two numbers have a common shift, below PERIOD, that brings both into COVER modulo PERIOD.
PERIOD, COVER = 7, (0, 1, 3)
#: Hashes that a task sorts at once, and bytes of text whose hashes meet in one group.
SORTED, GROUP_BYTES = 1_000_000, 32_000_000
#: Bytes of text that are hashed at once.
CHUNK = 1_000_000


def _windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` numbers in a row."""
    sums = np.zeros(max(0, len(hashes) - width + 1), np.int64)
    for place in range(width):
        sums = sums * np.int64(FACTOR) + hashes[place:place + len(sums)]
    return mixed(sums)


def _inside(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.minimum(starts, size), 1)
    np.add.at(edges, np.minimum(ends, size), -1)
    return np.cumsum(edges[:-1]) > 0


def _grouped(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns (hash, document, ...) sorted by both, and where each hash starts."""
    rows = rows[:, np.lexsort((rows[1], rows[0]))]
    return rows, np.flatnonzero(np.diff(rows[0], prepend=~rows[0, :1]))


def _blocks(parts: int, key: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Rows dealt out to ``parts`` groups by a hash and packed: the groups that get any, and their blocks."""
    group = ((key >> 32) + (1 << 31)) * parts >> 32
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(edges))
    return used.astype(np.int32), pa.array([pack(*columns[:, order[edges[g]:edges[g + 1]]]) for g in used], pa.binary())


def _around(parts: int, back: int, ahead: int, rows: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Spans around the places in the columns document, twin and place, packed by groups of documents."""
    rows = rows[:, np.lexsort(rows[::-1])]
    apart = (np.diff(rows[:2]) != 0).any(0) | (np.diff(rows[2]) > back + ahead)
    first, last = np.append(True, apart)[:rows.shape[1]], np.append(apart, True)[:rows.shape[1]]
    spans = np.vstack([rows[:2, first], np.maximum(rows[2, first] - back, 0), rows[2, last] + ahead])
    return _blocks(parts, mixed(spans[0]), spans)


def _sent(parts: int, first_too: bool, back: int, ahead: int, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What a task knows of its windows by itself, and what it has to ask.

    Where documents of one task share a hash, one of them speaks for all, so a hash that a
    third of all documents hold reaches its group once a task.
    """
    rows, new = _grouped(rows)
    sizes = np.diff(np.append(new, rows.shape[1]))
    smallest, largest = rows[1, new], rows[1, new + sizes - 1]
    later = rows[1] > np.repeat(smallest, sizes)
    shared = np.repeat(smallest < largest, sizes)
    known = shared if first_too else later
    if known.any():
        groups, blocks = _around(parts, back, ahead, rows[1:4, known])
        yield pa.record_batch({"part": -1 - groups, "packed": blocks})
    asked = ~later
    if first_too:
        speaker = np.zeros(rows.shape[1], bool)
        speaker[new] = True
        asked &= ~shared | speaker
    groups, blocks = _blocks(parts, rows[0, asked], np.vstack([rows[:, asked], shared[asked]]))
    yield pa.record_batch({"part": groups, "packed": blocks})


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows in lists of about ``CHUNK`` bytes of text, which comes as bytes."""
    rows, size = [], 0
    for batch in batches:
        names = [name for name in ("id", "twin", "starts", "ends") if name in batch.schema.names]
        for number, text in enumerate(batch["text"].cast(pa.binary())):
            raw = text.as_py() or b""
            rows.append({name: batch[name][number] for name in names} | {"text": raw})
            size += len(raw)
            if size >= CHUNK:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _joined(held: list[np.ndarray]) -> np.ndarray:
    """The columns of all parts; the list is emptied, so they are not kept twice."""
    rows = np.concatenate(held, axis=1)
    held.clear()
    return rows


def _hashed(parts: int, length: int, spans: bool, back: int, ahead: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every document's windows, in packed runs for their groups.

    Without ``spans`` these are short anchors at the places of the cover; with them, whole
    windows of ``length`` words that start in one of the document's spans.
    """
    width = length if spans else length - PERIOD + 1
    held, number = [], 0
    for rows in _chunks(batches):
        keys, twins = (np.array([row[name].as_py() for row in rows]) for name in ("id", "twin"))
        begins = np.cumsum([0] + [len(row["text"]) + 1 for row in rows])
        hashes, starts = hashed_words(b" ".join(row["text"] for row in rows))
        first = np.searchsorted(starts, begins)
        document = np.repeat(np.arange(len(rows)), np.diff(first))
        place = np.arange(len(hashes)) - first[document]
        hashes = _windows(hashes, width)
        if spans:
            begin, end = (np.concatenate([row[name].values.to_numpy() + at for row, at in zip(rows, first)]) for name in ("starts", "ends"))
            chosen = _inside(begin, end, len(hashes))
        else:
            chosen = np.isin(np.arange(PERIOD), COVER)[place[:len(hashes)] % PERIOD]
        chosen &= document[:len(hashes)] == document[width - 1:]
        at = np.flatnonzero(chosen)
        held.append(np.vstack([hashes[at], keys[document[at]], twins[document[at]], place[at]]))
        number += len(at)
        if number >= SORTED:
            yield from _sent(parts, not spans, back, ahead, _joined(held))
            number = 0
    if number:
        yield from _sent(parts, not spans, back, ahead, _joined(held))


def _met(parts: int, first_too: bool, back: int, ahead: int, table: pa.Table) -> pa.Table:
    """Spans around windows that a smaller document holds; with ``first_too``, around those that any other holds."""
    part = table["part"][0].as_py()
    if part < 0:  # a task knew these by itself
        return pa.table({"part": pa.array([-1 - part] * len(table), pa.int32()), "packed": table["packed"]})
    rows, new = _grouped(unpack(table["packed"].to_pylist(), 5))
    sizes = np.diff(np.append(new, rows.shape[1]))
    smallest, largest = rows[1, new], rows[1, new + sizes - 1]
    found = rows[1] > np.repeat(smallest, sizes)
    if first_too:
        found = np.repeat((smallest < largest) | (np.maximum.reduceat(rows[4], new) > 0), sizes)
    return pa.table(dict(zip(("part", "packed"), _around(parts, back, ahead, rows[1:4, found]))))


def _united(table: pa.Table) -> pa.Table:
    """The spans of each document in order; those that touch are one."""
    rows = unpack(table["packed"].to_pylist(), 4)
    rows = rows[:, np.lexsort((rows[2], rows[1], rows[0]))]
    document = np.cumsum(np.append(False, (np.diff(rows[:2]) != 0).any(0)))
    above = document << 40  # no text has as many words
    start, end = rows[2] + above, np.maximum.accumulate(rows[3] + above)
    new = np.append(True, start[1:] > end[:-1])
    first = np.flatnonzero(np.diff(document[new], prepend=-1))
    lists = lambda values: pa.ListArray.from_arrays(np.append(first, len(values)).astype(np.int32), values)
    return pa.table({"id": rows[0, new][first], "twin": rows[1, new][first], "starts": lists(rows[2, new]),
                     "ends": lists((end - above)[np.append(new[1:], True)])})


def _spans(docs: DataFrame, parts: int, length: int, whole: bool) -> DataFrame:
    """Spans of each document from windows that meet the same window of another (see ``_hashed``)."""
    back, ahead = (0, length) if whole else (PERIOD - 1, 1)
    found = docs.mapInArrow(functools.partial(_hashed, parts, length, whole, back, ahead), "part int, packed binary")
    return (found.groupBy("part").applyInArrow(lambda group: _met(parts, not whole, back, ahead, group), "part int, packed binary")
            .groupBy("part").applyInArrow(lambda group: _united(group), "id long, twin long, starts array<long>, ends array<long>"))


def _cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for texts, starts, ends in batches:
        left, before, dropped = [], [], []
        for text, begin, end in zip(texts.cast(pa.binary()), starts.to_pylist(), ends.to_pylist()):
            words = (text.as_py() or b"").split()
            before.append(len(words))
            if begin:
                words = [words[place] for place in np.flatnonzero(~_inside(begin, end, len(words)))]
            left.append(b" ".join(words))
            dropped.append(before[-1] - len(words))
        yield pa.StructArray.from_arrays([pa.array(left, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                                         ["text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, length: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words of any ``length`` in a row that also start in a document with a smaller key.

    Words are split at ASCII white space and compared as they are; the rest of a text is
    joined by single spaces. Every window is judged on the texts as they came.

    Only anchors of ``length - 6`` words are hashed at first, at places that are 0, 1 or 3
    modulo 7. Wherever two documents share ``length`` words, some shift brings both into
    this cover, so they share an anchor there. Around shared anchors alone, whole windows
    are then hashed and extend the match to its full length. Hashes travel in sorted, packed
    runs, one for each task and group of hashes, in which each hash is named for one
    document only.

    Keys are integers. A null key counts as larger than all others. Rows that repeat a key
    are documents of their own, neither of which is the smaller. A null text has no words.
    Adds ``n_words`` (before) and ``n_removed``, with underscores at the end if ``docs`` has
    such columns. ``length`` is at least 8.
    """
    spark = docs.sparkSession
    ship_package(spark)
    order = F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1))
    repeated = stored(docs.groupBy(order.alias("again")).count().where("count > 1").select("again"), "repeated-keys")
    id_, twin, again = (free_name(docs, name) for name in ("_id", "_twin", "_again"))
    # Texts tell rows with one key apart.
    rows = (docs.withColumn(id_, order).join(repeated.withColumnRenamed("again", again), F.col(id_) == F.col(again), "left")
            .withColumn(twin, F.when(F.col(again).isNull(), F.lit(0)).otherwise(F.coalesce(F.xxhash64(text), F.lit(0)))).drop(again))
    texts = rows.select(F.col(id_).alias("id"), F.col(twin).alias("twin"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = math.ceil((size + 1) / GROUP_BYTES)
    starts, ends, done = (free_name(docs, name) for name in ("_starts", "_ends", "_done"))
    likely = stored(_spans(texts, parts, length, whole=False), "passages").toDF(id_, twin, starts, ends)
    # All columns go along, as in the last join, so that Spark shuffles the texts once for both.
    others = ["text" if column == text else f"other{place}" for place, column in enumerate(docs.columns)]
    removed = _spans(rows.join(likely, [id_, twin]).toDF("id", "twin", *others, "starts", "ends"), parts, length, whole=True)
    cut = F.arrow_udf(_cut, returnType="text string, n_words long, n_removed long")
    return (rows.join(removed.toDF(id_, twin, starts, ends), [id_, twin], "left")
            .withColumn(done, cut(F.col(text), F.col(starts), F.col(ends)))
            .select(*(F.col(f"{done}.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns),
                    F.col(f"{done}.n_words").alias(free_name(docs, "n_words")), F.col(f"{done}.n_removed").alias(free_name(docs, "n_removed"))))
