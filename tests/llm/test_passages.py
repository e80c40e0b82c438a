"""Repeated passages against a table of all windows."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from tidepool.llm import passages, runs
from tidepool.llm.passages import drop_repeated_passages


def plain_passages(rows, length=13):
    """Key, words before, words removed and text left by the definition."""
    split = [(float("inf") if key is None else key, re.findall("[^\x20\x09-\x0d]+", text or "")) for key, text in rows]
    first = {}
    for key, words in split:
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            first[window] = min(first.get(window, key), key)
    found = []
    for (key, _), (order, words) in zip(rows, split):
        gone = {j for i in range(len(words) - length + 1) if first[tuple(words[i:i + length])] < order for j in range(i, i + length)}
        found.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(found, key=str)


def check(frame, rows, **settings):
    found = drop_repeated_passages(frame, **settings)
    n_words, n_removed = found.columns[-2:]
    assert sorted(((r.doc_id, r[n_words], r[n_removed], r.text) for r in found.collect()), key=str) == plain_passages(rows, **settings)


@pytest.mark.parametrize("held", [1_000_000, 300])
def test_passages_equal_table_of_windows(spark, monkeypatch, held):
    monkeypatch.setattr(passages, "GROUP_BYTES", 5000)
    if held < 1000:
        # Functions sent to workers by name keep their own settings, so the small one is bound here.
        hashed = passages._hashed
        def small(*args):
            passages.SORTED = held
            return hashed(*args)
        monkeypatch.setattr(passages, "_hashed", small)
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 5)))
    shared = [[word() for _ in range(size)] for size in (12, 13, 14, 19, 40, 200)]
    rows = []
    for key in draw.sample(range(1000), 120):
        words = []
        for _ in range(draw.randint(0, 5)):
            words += [word() for _ in range(draw.randint(0, 20))]
            if draw.random() < 0.7:
                passage = draw.choice(shared)
                start = draw.randrange(3)
                words += passage[start:] if draw.random() < 0.5 else passage
        rows.append((key, "".join(w + draw.choice([" ", "  ", "\n", "\t ", "\x0b"]) for w in words)))
    rows += [(2000 + i, rows[0][1]) for i in range(40)] + [(3000, "same " * 50), (3001, "same " * 30), (3002, "same x " * 20)]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), rows)


def test_odd_documents(spark, odd_documents):
    rows = [(row.doc_id, row.text) for row in odd_documents.collect()]
    check(odd_documents, rows)
    assert drop_repeated_passages(odd_documents).columns[:len(odd_documents.columns)] == odd_documents.columns
    check(odd_documents.limit(0), [])


def test_repeated_and_null_ids_keep_their_own_words(spark):
    long = " ".join(f"w{i}" for i in range(30))
    other = " ".join(f"v{i}" for i in range(30))
    rows = [(1, long), (5, f"{other} own"), (5, f"x {long} y"), (5, f"x {long} y"), (None, other), (None, f"{other} z"), (None, None)]
    check(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def test_memory_of_a_task_is_bounded():
    draw = random.Random(6)
    texts = [" ".join(str(draw.randrange(10**6)) for _ in range(300)) for _ in range(6000)]
    rows = pa.record_batch({"id": pa.array(range(6000)), "twin": pa.array([0] * 6000), "text": pa.array(texts)})
    runs._powers.cache_clear()
    tracemalloc.start()
    try:
        for _ in passages._hashed(10, 13, False, 6, 1, iter([rows])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 190e6
    finally:
        tracemalloc.stop()


def test_texts_are_shuffled_once(spark, capsys):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        passage = " ".join(f"w{i}" for i in range(20))
        rows = [(i, f"own{i} {passage}") for i in range(30)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = drop_repeated_passages(docs)
        assert found.agg({"n_removed": "sum"}).first()[0] == 29 * 20
        found.collect()
        found.explain()
    finally:
        spark.conf.set(setting, before)
    assert "ReusedExchange [doc_id" in capsys.readouterr().out.partition("Initial Plan")[0]
