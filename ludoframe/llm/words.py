"""Words of whole Arrow text batches as byte spans and 64-bit hashes, without per-word Python.

Texts are handled as UTF-8 bytes. Both kinds of word used here are told apart by single bytes,
because every byte of a non-ASCII character is 0x80 or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = np.random.default_rng(20_240_301)
_BYTE_CODE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes from which on a word gets a digest: sums of codes can be made to clash for longer words than this.
LONG = 256

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Word bytes: everything but space and the control characters from tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Word bytes after lower-casing: ASCII digits and letters, and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of some texts: ``hashes``, byte spans ``starts`` and ``ends`` in ``data``.

    Text ``i`` has the words from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        self.data, self.offsets = LOWER[data], offsets
        inside = word_bytes[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[heads] = inside[heads]
        tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        closes[tails] = inside[tails]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        power, self._inverse = _powers_to(len(data) + 1)
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[self.data] * power[: len(data)], out=self._total[1:])
        self.hashes = mixed(self.span_hashes(self.starts, self.ends))
        for i in np.flatnonzero(self.ends - self.starts >= LONG):
            digest = blake2b(self.data[self.starts[i] : self.ends[i]], digest_size=8).digest()
            self.hashes[i] = int.from_bytes(digest, "little")

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between each start and end; equal bytes have equal hashes anywhere."""
        return (self._total[ends] - self._total[starts]) * self._inverse[starts]

    def runs(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; runs that leave the text mean nothing."""
        n = max(0, len(self.hashes) - length + 1)
        out = np.zeros(n, np.uint64)
        for k in range(length):
            out = out * _STEP + self.hashes[k : k + n]
        return mixed(out)


def text_blocks(texts: pa.Array, block_bytes: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of rows: first row, end row, their bytes and text offsets.

    A block holds up to ``block_bytes`` bytes, or one longer text, so memory stays bounded by the
    longest single text. NULL counts as an empty text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_blocks(texts: pa.Array, word_bytes: np.ndarray, block_bytes: int = 1 << 21) -> Iterator[tuple[int, Words]]:
    """Blocks of a text column as ``Words``, each with its first row's number."""
    for at, _, data, offsets in text_blocks(texts, block_bytes):
        yield at, Words(data, offsets, word_bytes)
