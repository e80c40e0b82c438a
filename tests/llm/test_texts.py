"""Token counts, shared lines and fingerprints against plain versions of the same rules."""

import os
import re
from collections import defaultdict

import pytest

from tidepool.llm.lines import drop_shared_lines
from tidepool.llm.simhash import close_fingerprints, simhash_groups
from tidepool.llm.tokens import count_tokens

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts_of(docs):
    return {row.doc_id: row.text for row in docs.select("doc_id", "text").collect()}


def test_token_counts_equal_the_library(odd_documents):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, found = SentencePieceProcessor(model_file=file), count_tokens(odd_documents, file, limit=5).collect()
    texts = texts_of(odd_documents)
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text))), text[:50]
        assert row.over_limit == (row.n_tokens > 5)


def test_shared_lines_go_but_for_the_last_document(odd_documents):
    texts, holders = texts_of(odd_documents), defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    found = drop_shared_lines(odd_documents).collect()
    assert len(found) == len(texts)
    for row in found:
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == row.doc_id]
        assert (row.text or "", row.n_lines_, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert row.N_LINES == 7


def plain_fingerprint(text):
    from xxhash import xxh64_intdigest

    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_fingerprints_and_groups(odd_documents):
    prints = {doc: plain_fingerprint(text) for doc, text in texts_of(odd_documents).items()}
    found = {row.doc_id: row for row in simhash_groups(odd_documents).collect()}
    assert {doc: int(row.fingerprint, 16) for doc, row in found.items()} == prints
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {doc: row.component_id for doc, row in found.items()} == group


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_all_close_fingerprints_are_found(spark, distance):
    import random

    draw = random.Random(distance)
    values = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(40):
        start = draw.getrandbits(64)
        values |= {start} | {start ^ sum(1 << bit for bit in draw.sample(range(64), n)) for n in (1, 2, 3, 4, 5)}
    signed = sorted(value - (1 << 64) if value >> 63 else value for value in values)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    found = close_fingerprints(spark.createDataFrame([(value,) for value in signed], "bits long"), distance).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_empty_tables(odd_documents):
    none = odd_documents.limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert [count_tokens(none, file).count(), drop_shared_lines(none).count(), simhash_groups(none).count()] == [0, 0, 0]


def test_rows_with_one_id_lose_only_their_own_lines(spark):
    shared = "a line that many documents share"
    rows = [(1, f"{shared}\nfirst of its own"), (1, f"second of its own\n{shared}\nthird"), (2, shared), (None, f"{shared}\nx"), (9, shared.upper())]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted([
        ("1", "first of its own"), ("1", "second of its own\nthird"), ("2", ""), ("None", f"{shared}\nx"), ("9", shared.upper())])
