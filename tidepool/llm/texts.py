"""What the text operators share: per-text column functions, word tables, samples."""

import functools
import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import ship_package

GROUP_CHARS = 2_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold from 0 to ``folds - 1``: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it in any case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _groups(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about ``GROUP_CHARS`` characters, so few are decoded at a time."""
    group, chars = [], 0
    for value in column.cast(pa.binary()):
        raw = value.as_py()
        text = None if raw is None else raw.decode("utf-8", "replace")
        group.append(text)
        chars += len(text or "")
        if chars >= GROUP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def _applied(start: Callable[[], Callable], kind: pa.DataType,
             batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    work = start()
    for batch in batches:
        done = [pa.array(work(group), kind) for group in _groups(batch)]
        yield pa.concat_arrays(done) if done else pa.array([], kind)


def per_text(spark: SparkSession, start: Callable[[], Callable], kind: pa.DataType) -> Callable:
    """A column function that gives one value of ``kind`` for each text.

    ``start`` runs once in each task and returns a function from a list of texts (None
    for null) to as many values. What it keeps, such as a word table, lasts for the task.
    """
    ship_package(spark)
    apply = functools.partial(_applied, start, kind)

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return apply(batches)

    return F.arrow_udf(texts, returnType=_sql_type(kind))


def _sql_type(kind: pa.DataType):
    from pyspark.sql.pandas.types import from_arrow_type
    return from_arrow_type(kind)


class WordTable:
    """Rows of numbers for distinct words, each worked out once, to be summed by document.

    ``rows_of`` takes a list of words and returns one row of numbers for each. The table
    starts anew when it has grown past ``limit`` words, so its memory stays bounded.
    """

    def __init__(self, rows_of: Callable[[list[str]], np.ndarray], limit: int = 300_000):
        self.rows_of, self.limit = rows_of, limit
        self.index: dict[str, int] = {}
        self.rows: np.ndarray | None = None

    def sums(self, documents: Iterable[list[str]]) -> np.ndarray:
        """For each document, the sum of its words' rows, repeats counted."""
        counts = [Counter(words) for words in documents]
        if len(self.index) > self.limit:
            self.index, self.rows = {}, None
        new = list(dict.fromkeys(word for count in counts for word in count if word not in self.index))
        if new or self.rows is None:
            rows = self.rows_of(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        lengths = np.fromiter(map(len, counts), np.int64, len(counts))
        total = int(lengths.sum())
        at = np.fromiter((self.index[word] for count in counts for word in count), np.int64, total)
        times = np.fromiter(itertools.chain.from_iterable(c.values() for c in counts), np.int64, total)
        sums = np.zeros((len(counts), self.rows.shape[1]), self.rows.dtype)
        if total:
            filled = np.flatnonzero(lengths)
            starts = (np.cumsum(lengths) - lengths)[filled]
            sums[filled] = np.add.reduceat(self.rows[at] * times[:, None].astype(self.rows.dtype), starts)
        return sums


def character_grams(words: list[str], shortest: int, longest: int,
                    buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of every word between ``<`` and ``>``.

    Returns two arrays of one length: each n-gram's word (its place in ``words``) and its
    bucket from 0 to ``buckets - 1``.
    """
    marked = "".join(f"<{word}>" for word in words)
    codes = np.frombuffer(marked.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter((len(word) + 2 for word in words), np.int64, len(words)))
    owners, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    mixed = codes + np.uint64(1)
    for length in range(1, min(longest, len(codes)) + 1):
        if length > 1:
            mixed = mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[length - 1:] + np.uint64(length)
        if length >= shortest:
            inside = owner[:len(mixed)] == owner[length - 1:]
            spread = mixed[inside] ^ (mixed[inside] >> np.uint64(29))
            spread = (spread * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(20)
            owners.append(owner[:len(mixed)][inside])
            places.append((spread % np.uint64(buckets)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(places)


def labelled_sample(docs: DataFrame, labels: DataFrame | None, key: str, text: str, label: str, per_label: int,
                    longest: int) -> list[tuple[str, object]]:
    """(text, label) of up to ``per_label`` rows of each label, for fitting a classifier.

    ``labels`` holds ``key, label``; without it, ``label`` is a column of ``docs``. Rows are
    chosen by the hashes of their ids, so reruns take the same ones. Null labels and texts,
    and texts of more than ``longest`` characters, are left out of the sample, so the driver
    gets at most ``per_label * labels * longest`` characters. Ids are chosen first and sent
    to the scan that picks their texts, so no text is shuffled.
    """
    short = docs.where(F.char_length(text) <= longest)
    known = (short if labels is None else labels).select(F.col(key).alias("key"), F.col(label).alias("label")).where("label is not null")
    if labels is not None:
        known = known.join(short.select(F.col(key).alias("key")), "key")
    order = Window.partitionBy("label").orderBy("drawn", "key")
    chosen = (known.distinct().withColumn("drawn", F.xxhash64("key"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).drop("place"))
    own = {"key": F.col(key), "label": F.col(label)} if labels is None else {"key": F.col(key)}
    found = (short.select(*(column.alias(name) for name, column in own.items()), F.col(text).alias("text"))
             .join(F.broadcast(chosen), list(own)).collect())
    return [(row.text, row.label) for row in sorted(found, key=lambda row: (row.drawn, row.key, row.text))]
