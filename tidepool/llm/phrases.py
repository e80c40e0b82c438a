"""Phrases whose words occur together more often than apart."""

import functools
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.runs import hashed_words, mixed, pack, unpack
from tidepool.session import ship_package, stored

#: Phrases have at most this many words.
LONGEST = 4
#: Bits of a word's number within a phrase's key, and distinct words that a task keeps.
BITS, WORDS = 21, 500_000
#: Characters cut into words at once, phrases that a trie holds, and those that a container holds before it bursts.
CHARS, HELD, BURST = 4_000_000, 1_500_000, 50_000
#: Words of text whose phrases meet in one group, and most frequent words known to every task.
GROUP_WORDS, KNOWN_WORDS = 2_000_000, 4_000_000
BREAK = b"."
_TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Languages with much of their text at a time; ``BREAK`` stands as a word wherever a piece ends."""
    def cut(lang, texts):
        return lang, BREAK.join(texts).replace(BREAK, b" . ")

    held: dict[str, list[bytes]] = {}
    size: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            raw = (text.as_py() or b"").translate(_TABLE)
            held.setdefault(lang, []).append(raw)
            size[lang] += len(raw)
            if size.total() >= CHARS:
                largest = size.most_common(1)[0][0]
                yield cut(largest, held.pop(largest))
                del size[largest]
    for lang, texts in held.items():
        yield cut(lang, texts)


def _codes(lang: str, raw: bytes) -> np.ndarray:
    """A hash of each word in its language, told from small numbers by a bit that is always set."""
    from xxhash import xxh64_intdigest

    return mixed(hashed_words(raw)[0] ^ (xxh64_intdigest(lang) >> 1)) | np.int64(1 << 62)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    def sent():
        for lang, words in counts.items():
            words.pop(BREAK, None)
            yield pa.record_batch({"lang": pa.array([lang] * len(words), pa.string()), "word": pa.array(words.keys(), pa.binary()).cast(pa.string()),
                                   "code": _codes(lang, b" ".join(words)), "n": pa.array(words.values(), pa.int64())})
    for lang, text in _pieces(batches):
        counts.setdefault(lang, Counter()).update(text.split())
        if sum(map(len, counts.values())) > WORDS:
            yield from sent()
            counts = {}
    yield from sent()


class PhraseTrie:
    """Counts phrases of 2 to ``LONGEST`` words, given as numbers from 1 to ``2**BITS - 1``.

    A node is either a hash container, from the rest of a phrase to its count, or, once that
    has burst, a branch to nodes by the next word. A phrase's rest is one number: its words
    from high to low bits, with zeros at the end of short phrases.
    """

    def __init__(self, burst: int = BURST):
        self.burst, self.root, self.size = burst, {}, 0

    def add(self, words: np.ndarray) -> None:
        """Counts all phrases of a text; 0 stands where no phrase may pass."""
        padded = np.append(words, np.zeros(LONGEST, np.int64))
        first, rest, alive = padded[:len(words)], np.zeros(len(words), np.int64), words > 0
        keys = []
        for place in range(1, LONGEST):
            following = padded[place:place + len(words)]
            alive = alive & (following > 0)
            rest = rest | (following << (BITS * (LONGEST - 1 - place)))
            keys.append((first[alive], rest[alive]))
        self._deal(self.root, np.concatenate([k[0] for k in keys]), np.concatenate([k[1] for k in keys]), LONGEST - 2)

    def _deal(self, branch: dict, word: np.ndarray, rest: np.ndarray, depth: int) -> None:
        """Passes every rest to the child of its word. ``depth`` words may follow the next one."""
        order = np.argsort(word, kind="stable")
        word, rest = word[order], rest[order]
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        for child, begin, end in zip(word[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(word)]):
            node = branch.setdefault(child, Counter())
            if isinstance(node, Counter):
                before = len(node)
                node.update(rest[begin:end].tolist())
                self.size += len(node) - before
                if len(node) > self.burst and depth:
                    branch[child] = self._burst(node, depth)
            else:
                shift = BITS * depth
                self._deal(node, rest[begin:end] >> shift, rest[begin:end] & ((1 << shift) - 1), depth - 1)

    def _burst(self, container: Counter, depth: int) -> dict:
        branch, shift = {}, BITS * depth
        for rest, number in container.items():
            branch.setdefault(rest >> shift, Counter())[rest & ((1 << shift) - 1)] = number
        return branch

    def spill(self, keep: int) -> np.ndarray:
        """Takes out whole subtrees, the largest first, until ``keep`` phrases are left.

        Returns the columns first word, rest and count, sorted by phrase.
        """
        sizes = {word: self._size(node) for word, node in self.root.items()}
        runs: list[tuple[int, int, Counter]] = []
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            self._collect(runs, self.root.pop(word), word, 0, LONGEST - 2)
            self.size -= sizes[word]
        lengths = [len(container) for _, _, container in runs]
        whole = lambda numbers: np.fromiter(numbers, np.int64, sum(lengths))
        first, above = (np.repeat(np.array([run[i] for run in runs], np.int64), lengths) for i in (0, 1))
        rest = whole(chain.from_iterable(container for _, _, container in runs)) | above
        number = whole(chain.from_iterable(container.values() for _, _, container in runs))
        order = np.lexsort((rest, first))
        return np.vstack([first, rest, number])[:, order]

    def _size(self, node: dict) -> int:
        return len(node) if isinstance(node, Counter) else sum(map(self._size, node.values()))

    def _collect(self, runs: list, node: dict, word: int, above: int, depth: int) -> None:
        if isinstance(node, Counter):
            runs.append((word, above, node))
        else:
            for child, below in node.items():
                self._collect(runs, below, word, above | child << (BITS * depth), depth - 1)


def _run_rows(parts: int, codes: np.ndarray, run: np.ndarray) -> pa.RecordBatch:
    """A sorted run cut by the partition of each phrase's first three words, with words as codes."""
    words = np.vstack([run[0], *((run[1] >> (BITS * place)) & ((1 << BITS) - 1) for place in range(LONGEST - 2, -1, -1))])
    words = np.append(codes, 0)[words - 1]
    part = _hashes(words[:3]).view(np.uint64) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    rows, edges = np.vstack([words, run[2]])[:, order], np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(edges))
    return pa.record_batch({"part": used.astype(np.int32), "run": pa.array([pack(*rows[:, edges[p]:edges[p + 1]]) for p in used], pa.binary())})


def _hashes(words: np.ndarray) -> np.ndarray:
    """A hash of every column."""
    found = np.zeros(words.shape[1], np.int64)
    for row in words:
        found = mixed(found ^ row)
    return found


def _count_phrases(parts: int, known, complete: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed runs of phrase counts. Words get codes: their place among the known, from 1, or else their hash."""
    tries: dict[str, tuple[dict[int, int], PhraseTrie]] = {}

    def sent(lang, keep):
        numbers, trie = tries[lang]
        return _run_rows(parts, np.fromiter(numbers, np.int64, len(numbers)), trie.spill(keep))

    for lang, text in _pieces(batches):
        numbers, trie = tries.setdefault(lang, ({}, PhraseTrie()))
        codes, word = np.unique(_codes(lang, text), return_inverse=True)
        place = np.searchsorted(known.value, codes)
        codes = np.where(np.append(known.value, 0)[place] == codes, place + 1, 0 if complete else codes)
        codes[np.isin(codes, _codes(lang, BREAK))] = 0
        # The trie takes small numbers; each language has its own.
        small = [code and numbers.setdefault(code, len(numbers) + 1) for code in codes.tolist()]
        trie.add(np.array(small, np.int64)[word])
        if len(numbers) > WORDS:
            yield sent(lang, 0)
            del tries[lang]
        elif sum(t.size for _, t in tries.values()) > HELD:
            largest = max(tries, key=lambda name: tries[name][1].size)
            yield sent(largest, tries[largest][1].size // 2)
    for lang in tries:
        yield sent(lang, 0)


def _merged(least: int, known, table: pa.Table) -> pa.Table:
    """Counts of the phrases of one partition that reach ``least``, with words as hashes."""
    rows = unpack(table["run"].to_pylist(), LONGEST + 1)
    key = _hashes(rows[:LONGEST])
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    counts = np.add.reduceat(rows[LONGEST][order], new) if len(new) else np.zeros(0, np.int64)
    often = counts >= least
    words, counts = rows[:LONGEST, order[new[often]]], counts[often]
    length = (words != 0).sum(0)
    place = (words > 0) & (words <= len(known.value))
    words = np.where(place, np.append(known.value, 0)[np.where(place, words - 1, 0)], words)
    flat = words.T[np.arange(LONGEST) < length[:, None]]
    codes = pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), flat)
    return pa.table({"codes": codes, "a": counts})


def _frequent_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Phrases of 2 to ``LONGEST`` words found at least ``least`` times: ``lang, phrase, a``.

    ``words`` holds all words that often. Up to ``KNOWN_WORDS`` of the most frequent go to
    every task, as 8 bytes each. If that is all of them, other words end a phrase at once;
    if not, phrases with other words are counted too and fall out when runs are merged.
    """
    spark = docs.sparkSession
    levels = sorted(((row.level, row.words, row.n) for row in words.groupBy(F.log2("n").cast("int").alias("level"))
                     .agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()), reverse=True)
    taken = [level for at, (level, _, _) in enumerate(levels) if sum(w for _, w, _ in levels[:at + 1]) <= KNOWN_WORDS]
    known = words.where(F.log2("n").cast("int").isin(taken)).select("code").toArrow()["code"].to_numpy()
    known = spark.sparkContext.broadcast(np.sort(known))
    parts = math.ceil((sum(n for _, _, n in levels) + 1) / GROUP_WORDS)
    count = functools.partial(_count_phrases, parts, known, len(taken) == len(levels))
    coded = (docs.mapInArrow(count, "part int, run binary").groupBy("part")
             .applyInArrow(lambda runs: _merged(least, known, runs), "codes array<long>, a long"))
    return (coded.select("codes", "a", F.posexplode("codes").alias("place", "code")).join(words, "code")
            .groupBy("codes", "a").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
            .select("lang", F.array_join("words.word", " ").alias("phrase"), "a"))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language whose words belong together.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends, and those
    into words at spaces and tabs; phrases lie within a piece. A phrase found ``a`` times,
    at least ``least``, is cut in two where its parts are the most frequent: it scores
    ``floor(2000000 * a / (l + r))`` for parts found ``l`` and ``r`` times at the cut where
    that is lowest, the first of equal ones. Phrases that lie in a longer one at least
    ``covered`` percent as frequent are dropped.

    Tasks count phrases in tries (see ``PhraseTrie``), which spill whole subtrees as sorted
    runs. Runs meet by the first three words of their phrases and are merged there, so each
    task sends a phrase a few times at most, however common it is. A null language is
    ``und``; a null text has no words. Ties in score are ordered by ``a``, then by phrase in
    UTF-8 byte order. Other columns are ignored.

    Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n``, all words of the language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = stored(docs.mapInArrow(_count_words, "lang string, word string, code long, n long")
                   .groupBy("lang", "word", "code").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    often = words.where(F.col("n") >= least)
    phrases = stored(_frequent_phrases(docs, often, least), "phrases")

    found = phrases.union(often.select("lang", "word", "n"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    split = phrases.withColumn("words", F.split("phrase", " "))
    cuts = (split.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right")))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.join(found.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
              .join(found.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # Each phrase's shorter parts of two words or more, with their most frequent container.
    inner = (split.withColumn("size", F.explode(F.sequence(F.lit(2), F.greatest(F.size("words") - 1, F.lit(2)))))
             .where(F.col("size") < F.size("words")).withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * covered)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
