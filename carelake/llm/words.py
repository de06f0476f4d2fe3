"""Words, shingles and their 64-bit hashes for many texts at once, in numpy.

Texts are UTF-8 bytes.  ASCII letters compare in lower case.  All functions work
on blocks of a few megabytes, so memory stays bounded whatever a batch holds;
a single longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words end at ASCII white space.
SPACE_BREAKS = bytes([32, *range(9, 14)])
#: Words end at every ASCII character that is neither a letter nor a digit.
PUNCTUATION_BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C17
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: list[Sized], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``size`` bytes each."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batches cut into blocks of rows, each with its ``text`` column as bytes; null texts are empty."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
        for start, end in blocks(list(map(range, sizes))):
            part = batch.slice(start, end - start)
            yield part, [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = 1 << max(16, (n - 1).bit_length())
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 1 << 22:
            _POWERS[base] = known
    return known[:n]


def hashed_words(
    texts: list[bytes], breaks: bytes = SPACE_BREAKS, beginnings: tuple[int, ...] = ()
) -> tuple[np.ndarray, ...]:
    """The hash of every word of the texts in order, and the number of words in each text.

    For each length in ``beginnings`` follow the hashes of the words' first bytes.
    """
    data = np.frombuffer(b" ".join(texts).translate(_LOWER) + b" ", np.uint8)
    is_break = np.zeros(256, bool)
    is_break[list(breaks)] = True
    gap = is_break[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[0::2], edge[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=total[1:])
    scale = _powers(_BASE_INVERSE, len(data))[starts]
    borders = np.cumsum([0] + [len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, borders))
    parts = [mix((total[np.minimum(ends, starts + n)] - total[starts]) * scale) for n in beginnings]
    return mix((total[ends] - total[starts]) * scale), counts, *parts


def word_hash(word: str) -> int:
    """The hash that ``hashed_words`` gives one word."""
    return int(hashed_words([word.encode()], b" ")[0][0])


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingle hashes of each text, sorted, and their number per text.

    A text with fewer words gives one shingle of all its words, one without words none.
    """
    words, counts = hashed_words(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    position = np.arange(len(words)) - first[owner]
    length = np.minimum(counts, width)[owner]
    value = np.zeros(len(words), np.uint64)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    for k in range(width):
        within = k < length
        value += np.where(within, padded[k : k + len(words)], np.uint64(0)) * np.uint64(2 * pow(0x5851F42D4C957F2D, k + 1, 1 << 63) + 1)
    keep = position <= counts[owner] - length
    value = mix(value[keep])
    ends = np.cumsum(np.where(counts > width, counts - width + 1, np.minimum(counts, 1)))
    start = 0
    for end in ends.tolist():
        value[start:end].sort()
        start = end
    fresh = np.ones(len(value), bool)
    fresh[1:] = value[1:] != value[:-1]
    fresh[ends[(ends > 0) & (ends < len(value))]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))[ends]
    return value[fresh], np.diff(kept, prepend=0)


def positions(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """1 + the place of each value in the sorted ``known``, or 0 where it is missing."""
    if not len(known):
        return np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[place] == values, place + 1, 0)
