"""Counting the tokens of texts under a SentencePiece model."""

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import WordTable, per_text

SPACE = "▁"
_PRE_TOKENS = re.compile(r" +[^ ]+| +")


def _load(model_file: str):
    """The model, once it is sure that texts can be cut before each run of spaces.

    That holds if spaces are kept, one is added in front, and no piece has a space after
    another character: then no merge reaches across such a cut.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    kept = "".join(model.encode("  x ", out_type=str)) == f"{SPACE * 3}x{SPACE}"
    if not kept or any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        raise ValueError(f"{model_file}: this model's tokens can reach across spaces")
    return model


def pre_tokens(text: str | None) -> list[str]:
    """A text's pre-tokens: runs of other characters, each with all spaces before it."""
    return _PRE_TOKENS.findall(" " + text.replace(SPACE, " ")) if text else []


def _counter(model_file: str):
    model = _load(model_file)

    def pieces(words: list[str]) -> np.ndarray:
        # The model itself puts one space in front; a lone space is one piece.
        found = model.encode([word[1:] for word in words], num_threads=1) if words else []
        return np.array([[len(ids) or 1] for ids in found], np.int64).reshape(-1, 1)

    known = WordTable(pieces)
    return lambda texts: known.sums(map(pre_tokens, texts))[:, 0]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokens of each whole text, without begin, end or other added tokens.

    Each distinct pre-token is encoded once in a task and its number of pieces is joined to
    the pre-token frequencies of the documents there, so no text's ids are ever listed and
    nothing is shuffled. A null or empty text has no bytes and no tokens. Other columns of
    ``docs`` are ignored.

    Returns ``key, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens).
    """
    count = per_text(docs.sparkSession, functools.partial(_counter, model_file), pa.int64())
    counted = docs.select(key, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                          count(F.col(text)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
