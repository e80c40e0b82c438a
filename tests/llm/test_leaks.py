"""Benchmark passages with edits in them are found, and clean documents are not."""

import random

import numpy as np

from tidepool.llm import decontaminate
from tidepool.llm.decontaminate import edits_allowed, fewest_edits, find_leaks, words_of


def plain_edits(stretch, item):
    row = [0] * (len(stretch) + 1)
    for i, word in enumerate(item, 1):
        before, row = row, [i]
        for j, other in enumerate(stretch, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (word != other)))
    return min(row)


def test_fewest_edits():
    draw = random.Random(1)
    for _ in range(200):
        item, stretch = ([draw.choice("abcd") for _ in range(n)] for n in (draw.randint(1, 8), draw.randint(0, 15)))
        assert fewest_edits(stretch, item) == plain_edits(stretch, item)


def edited(words, edits, draw):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        kind = draw.randrange(3)
        words[at:at + (kind != 1)] = [] if kind == 2 else ["edit"]
    return words


def test_leaks(spark, odd_documents):
    draw = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("mor", "tel", "vin", "sa", "kru") for b in ("ta", "lo", "ne", "dic", "né")] + ["the", "of"] * 5
    text = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    items = [(i, text(draw.randint(8, 60))) for i in range(60)]
    rows, planted = [], {}
    for i, item in items:
        for share in (0, 0.5, 1):
            key = len(rows)
            passage = edited(item, int(edits_allowed(len(item), 0.8) * share), draw)
            rows.append((key, " ".join(text(40)) + " " + ",\n".join(passage).upper() + " " + " ".join(text(40)), "x"))
            planted[key] = (i, share)
    rows += [(1000 + i, " ".join(text(300)), "x") for i in range(50)]
    odd = [(900, None), (901, ""), (902, "the of"), (903, "!!! ???")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items] + odd, "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.edits for row in find_leaks(docs, benchmark).collect()}
    for key, edits in found.items():
        item = (dict(items) | {902: ["the", "of"]})[key[1]]
        assert edits == plain_edits([w.decode() for w in words_of(dict((r[0], r[1]) for r in rows)[key[0]])], item) <= edits_allowed(len(item), 0.8)
    assert {doc for doc, item in found if item == 902} == {
        row[0] for row in rows if " the of " in f" {' '.join(w.decode() for w in words_of(row[1]))} "}
    caught = [share for key, (i, share) in planted.items() if (key, i) in found]
    assert caught.count(0) == 60 and caught.count(0.5) >= 58 and caught.count(1) >= 54
    assert find_leaks(odd_documents, benchmark).count() == 0
    assert find_leaks(docs.limit(0), benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    # Invented sentences, not taken from a real benchmark.
    items = [(1, "Blue whales sing"), (2, "水在一百度时会沸腾吗？"), (3, "ปลาว่ายน้ำในทะเล"), (4, "猫です"), (5, "Who sings best at night?")]
    docs = [(1, "They say: blue\nwhales SING."), (2, "Blue whales never sing; who sings worst at night"), (3, "老师问我们水在一百度时会沸腾吗？我们说会。"),
            (4, "老师问我们水在一百度时不会沸腾吗？我们说会。"), (5, "เมื่อวานปลาว่ายน้ำในทะเลลึก"), (6, "これは猫です。"), (7, "これは犬です。"), (8, "who sings best at night"), (9, "sing")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(row) for row in find_leaks(*frames).collect()} == {(1, 1, 0), (3, 2, 0), (4, 2, 1), (5, 3, 0), (6, 4, 0), (2, 5, 1), (8, 5, 0)}


def test_stretches_hold_the_whole_passage():
    draw = random.Random(8)
    text = lambda n: [b"w%d" % draw.randrange(3000) for _ in range(n)]
    found = 0
    for i in range(200):
        item = text(draw.randint(20, 40))
        edits = [b"edit"] * edits_allowed(len(item), 0.8)
        passage = item[:1] + edits + item[1 + len(edits):] if i % 2 else item[:-1 - len(edits)] + edits + item[-1:]
        codes, low = decontaminate._codes(item), decontaminate._size_class(len(item))[0]
        hashes = decontaminate._place(decontaminate._signatures(codes, np.zeros(1, np.int64), low, 0.8).ravel())
        filters = [decontaminate._filter(places) for places in (decontaminate._trigrams(codes).astype(np.int64), hashes)]
        doc = decontaminate._codes(text(50) + passage + text(50))
        for start, end, _ in decontaminate._suspects(doc, *filters, [low], 0.8):
            assert start <= 50 and end >= 50 + len(passage), (i, start, end, len(passage))
            found += 1
    assert found >= 170


def test_short_items_are_found_with_every_edit(spark):
    draw = random.Random(9)
    text = lambda n: [draw.choice("abcdefgh") for _ in range(n)]
    items = {i: text(draw.randint(1, 5)) for i in range(40)}
    docs = {i: text(draw.randint(0, 12)) for i in range(150)}
    frames = (spark.createDataFrame([(i, " ".join(words)) for i, words in docs.items()], "doc_id long, text string"),
              spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string"))
    for similarity in (0.8, 0.6):
        expected = {(doc, item, edits) for doc, stretch in docs.items() for item, words in items.items()
                    if (edits := plain_edits(stretch, words)) <= edits_allowed(len(words), similarity)}
        assert {tuple(row) for row in find_leaks(*frames, similarity).collect()} == expected
