"""Words as numbers, and columns of numbers packed for the way between tasks."""

import functools
from collections.abc import Iterable

import numpy as np
import zstandard

FACTOR = -7046029254386353131
WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def mixed(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit spread over all others."""
    for shift in (30, 27, 31):
        numbers = (numbers ^ (numbers.view(np.uint64) >> np.uint64(shift)).view(np.int64)) * np.int64(FACTOR)
    return numbers ^ (numbers.view(np.uint64) >> np.uint64(32)).view(np.int64)


BYTES = mixed(np.arange(1, 257))


@functools.lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of ``FACTOR`` and of its inverse, modulo 2^64."""
    inverse = pow(FACTOR, -1, 1 << 64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, factor, np.uint64))).view(np.int64)
                 for factor in (FACTOR % (1 << 64), inverse))


def hashed_words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of ``raw`` and the byte at which it starts.

    Words are split at ASCII white space. Each byte of a text weighs by its place, so sums
    from the start of the text give every word's hash at once.
    """
    codes = np.frombuffer(raw, np.uint8)
    edges = np.flatnonzero(np.diff(WHITE[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(len(codes).bit_length())
    sums = np.append(0, np.cumsum(BYTES[codes] * powers[:len(codes)]))
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + ends - starts), starts


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit integers of one length as one compressed block.

    The first column is stored as differences, so it packs best when sorted. Bytes of equal
    weight lie together, so small numbers cost only the bytes that they fill.
    """
    first = np.diff(columns[0].astype(np.int64), prepend=np.int64(0))
    planes = [np.ascontiguousarray(c, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for c in (first, *columns[1:])]
    return zstandard.ZstdCompressor(1).compress(b"".join(planes))


def unpack(blocks: Iterable[bytes], width: int) -> np.ndarray:
    """The ``width`` columns of packed blocks, one block after the other."""
    parts = [np.zeros((width, 0), np.int64)]
    for block in blocks:
        planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(block), np.uint8).reshape(width, 8, -1)
        part = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0].copy()
        np.cumsum(part[0], out=part[0])
        parts.append(part)
    return np.concatenate(parts, axis=1)
