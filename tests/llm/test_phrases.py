"""Phrases against plain counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidepool.llm import phrases
from tidepool.llm.phrases import PhraseTrie, collocations


def plain_collocations(rows, least, covered=80, top=2000):
    """Language, rank, phrase, a, l, r, n and score by the definition."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], a)
        scored = []
        for p, a in often.items():
            if 100 * longer[p] < covered * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def sentences(draw, count):
    vocabulary = ["a", "b", "the", "The", "ß", "é", "new", "york", "san", "francisco", "x-y"]
    fixed = ["new york city", "San Francisco bay area", "one of the few"]
    for _ in range(count):
        words = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(vocabulary) for _ in range(draw.randint(0, 25))]
        yield "".join(w + draw.choice([" ", " ", " ", "\t", ". ", ",", "\n", "!"]) for w in words)


@pytest.mark.parametrize("known", [4_000_000, 5])
def test_collocations_equal_plain_counts(spark, monkeypatch, known):
    monkeypatch.setattr(phrases, "KNOWN_WORDS", known)
    monkeypatch.setattr(phrases, "GROUP_WORDS", 500)
    draw = random.Random(8)
    rows = [(draw.choice(["xa", "yo", None, "und"]), text) for text in sentences(draw, 400)] + [("xa", None), ("zz", ""), (None, "again " * 300)]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, score int").repartition(4)
    found = collocations(frame, least=5, top=60).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 5, top=60)
    assert len({row.lang for row in found}) == 3


def test_odd_and_no_documents(spark, odd_documents):
    rows = [(row.lang, row.text) for row in odd_documents.collect()]
    assert sorted(map(tuple, collocations(odd_documents, least=20).collect())) == plain_collocations(rows, 20)
    assert collocations(odd_documents.limit(0)).count() == 0


def test_trie_counts_through_bursts_and_spills():
    draw = np.random.default_rng(3)
    trie, runs, plain = PhraseTrie(burst=20), [], Counter()
    for _ in range(12):
        words = draw.integers(0, 6, 300)
        trie.add(words)
        for size in (2, 3, 4):
            plain.update(tuple(words[i:i + size].tolist()) for i in range(len(words) - size + 1) if words[i:i + size].all())
        if trie.size > 400:
            runs.append(trie.spill(200))
            assert trie.size <= 200
    runs.append(trie.spill(0))
    assert trie.size == 0 and not trie.root
    found = Counter()
    for run in runs:
        assert (np.lexsort((run[1], run[0])) == np.arange(run.shape[1])).all()
        for first, rest, number in run.T.tolist():
            words = [first, *((rest >> shift) & (2**21 - 1) for shift in (42, 21, 0))]
            found[tuple(w for w in words if w)] += number
    assert found == plain
