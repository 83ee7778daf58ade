"""Words of UTF-8 texts and their polynomial (Rabin-Karp) hashes, for use inside Arrow tasks.

A word is a maximal run of bytes that a ``WordRule`` does not name as separators. All rules here
separate at ASCII bytes only, so working on bytes never splits a character. Hashes are 64-bit
polynomials over the bytes of a word, or over the hashes of consecutive words, computed for a whole
batch at once from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 4 << 20
PIECE = 1 << 16


class WordRule(NamedTuple):
    """How bytes form words: the value of each byte in hashes, and which bytes separate."""

    codes: np.ndarray
    separates: np.ndarray


def word_rule(separators: bytes, lower_case: bool = False) -> WordRule:
    """Words are runs of bytes outside ``separators``, after lower-casing A-Z if asked."""
    byte = np.arange(256)
    if lower_case:
        byte[ord("A") : ord("Z") + 1] += 32
    codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    return WordRule(codes[byte], np.isin(byte, list(separators)))


WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

SPACED = word_rule(WHITE_SPACE)
SPACED_LOWER = word_rule(WHITE_SPACE, lower_case=True)
ALPHANUMERIC_LOWER = word_rule(NOT_ALPHANUMERIC, lower_case=True)


class Words(NamedTuple):
    """Words of a batch of texts, in order.

    ``offsets[i]:offsets[i + 1]`` are the words of text i; word w is
    ``data[starts[w]:ends[w]]`` and hashes to ``hashes[w]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_order(hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes in ascending order, equal ones as they come.

    Plain sorting is many times faster than sorting positions, so each position takes the place of
    its hash's lowest bits. Only where two hashes differ in those alone is the slow way needed.
    """
    low = np.uint64(len(hashes).bit_length())
    keys = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    order = (keys & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    ordered = hashes[order]
    return order if (ordered[1:] >= ordered[:-1]).all() else np.argsort(hashes, kind="stable")


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, as many as a piece needs."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(PIECE + 1, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None
) -> np.ndarray:
    """Polynomial hash of each ``values[start:end]``; equal content hashes alike anywhere.

    Both starts and ends ascend. With ``codes``, these stand for the values. Sums run over pieces of
    fixed size, so memory doesn't grow with the values; a span longer than a piece is added up.
    """
    def piece(first: int, end: int) -> np.ndarray:
        return values[first:end] if codes is None else codes[values[first:end]]

    powers, inverse = _powers()
    sums = np.zeros(PIECE + 1, np.uint64)
    out = np.empty(len(starts), np.uint64)
    span = 0
    while span < len(starts):
        first = int(starts[span])
        until = int(np.searchsorted(ends, first + PIECE, side="right"))
        if until > span:
            own = piece(first, int(ends[until - 1]))
            np.cumsum(own * powers[: len(own)], dtype=np.uint64, out=sums[1 : len(own) + 1])
            since = starts[span:until] - first
            out[span:until] = (sums[ends[span:until] - first] - sums[since]) * inverse[since]
            span = until
        else:
            total, end = 0, int(ends[span])
            for at in range(first, end, PIECE):
                own = piece(at, min(at + PIECE, end))
                total += int((own * powers[: len(own)]).sum(dtype=np.uint64)) * pow(BASE, at - first, 1 << 64)
            out[span] = total % (1 << 64)
            span += 1
    return mix(out + (ends - starts).astype(np.uint64))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and where each text starts and ends; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(at):
        at = np.zeros(1, np.int64)
    everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return everything[at[0] : at[-1]], at - at[0]


def words_of(texts: pa.Array, rule: WordRule) -> Words:
    """Words of every text. Null and empty texts have none."""
    data, at = text_buffers(texts)
    inside = ~rule.separates[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(data, starts, ends, rule.codes)
    return Words(data, starts, ends, np.searchsorted(starts, at), hashes)


def windows_of(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of ``length`` words within one text, and the runs' hashes."""
    starts = np.arange(max(0, len(words.hashes) - length + 1))
    text_end = np.repeat(words.offsets[1:], np.diff(words.offsets))[: len(starts)]
    starts = starts[starts + length <= text_end]
    return starts, span_hashes(words.hashes, starts, starts + length)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        _, at = text_buffers(batch[column])
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    starts, ends = words.starts[kept], words.ends[kept]
    lengths = ends - starts + 1
    at = np.concatenate([[0], np.cumsum(lengths)])
    source = np.arange(at[-1]) + np.repeat(starts - at[:-1], lengths)
    out = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else words.data[:0]
    out[at[1:] - 1] = 0x20
    before = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
    text_at = at[before]
    # The space after the last word of a text is left out.
    keep = np.ones(len(out), bool)
    keep[text_at[1:][np.diff(text_at) > 0] - 1] = False
    offsets = text_at - np.concatenate([[0], np.cumsum(np.diff(text_at) > 0)])
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(out[keep].tobytes())],
    ).cast(pa.string())
