"""A wavelet matrix: a sequence of token ids as bit planes that answer rank and select questions.

Plane by plane, from the highest bit, the sequence is split into the tokens with a 0 and those with
a 1, each in their old order. The planes alone rebuild the sequence, and the running counts of ones
lead from a position in one plane to the next, so one token, the count of a token in a prefix, or
its k-th occurrence needs one step for each bit.

File format, little-endian: the 8 bytes ``WAVELET1``; unsigned 64-bit numbers of tokens, documents
and bits; then, compressed as one zstandard frame, the documents' ids (signed 64-bit), their lengths
in tokens (unsigned 64-bit) and the planes from the highest bit, each padded to whole bytes.
"""

from __future__ import annotations

import numpy as np
import zstandard

MAGIC = b"WAVELET1"


class WaveletMatrix:
    def __init__(self, planes: list[np.ndarray], doc_ids: np.ndarray, lengths: np.ndarray):
        self.planes, self.doc_ids, self.lengths = planes, doc_ids, lengths
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int, doc_ids: np.ndarray, lengths: np.ndarray) -> WaveletMatrix:
        planes = []
        for bit in reversed(range(bits)):
            plane = (tokens >> bit & 1).astype(bool)
            planes.append(plane)
            tokens = np.concatenate([tokens[~plane], tokens[plane]])
        return cls(planes, doc_ids, lengths)

    def __len__(self) -> int:
        return int(self.lengths.sum())

    def to_bytes(self) -> bytes:
        body = [self.doc_ids.astype("<i8").tobytes(), self.lengths.astype("<u8").tobytes(), *(np.packbits(p).tobytes() for p in self.planes)]
        head = np.array([len(self), len(self.doc_ids), len(self.planes)], "<u8").tobytes()
        return MAGIC + head + zstandard.compress(b"".join(body), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:8] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        n, docs, bits = map(int, np.frombuffer(data, "<u8", 3, 8))
        body = zstandard.decompress(data[32:])
        size, start = -(-n // 8), 16 * docs
        planes = [np.unpackbits(np.frombuffer(body, np.uint8, size, start + k * size), count=n).astype(bool) for k in range(bits)]
        return cls(planes, np.frombuffer(body, "<i8", docs), np.frombuffer(body, "<u8", docs, 8 * docs))

    def tokens(self) -> np.ndarray:
        """The whole sequence, by undoing the splits from the lowest bit."""
        out = np.zeros(len(self), np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            before, zeros = np.empty_like(out), len(plane) - np.count_nonzero(plane)
            before[~plane] = out[:zeros]
            before[plane] = out[zeros:] | np.uint32(1 << bit)
            out = before
        return out

    def _counts(self) -> list[np.ndarray]:
        """For each plane, the ones before each position."""
        if self._ones is None:
            self._ones = [np.r_[0, np.cumsum(p)] for p in self.planes]
        return self._ones

    def access(self, position: int) -> int:
        """The token at a position."""
        token = 0
        for plane, ones in zip(self.planes, self._counts()):
            bit = int(plane[position])
            position = len(plane) - ones[-1] + ones[position] if bit else position - ones[position]
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for k, ones in enumerate(self._counts()):
            if token >> len(self.planes) - 1 - k & 1:
                zeros = len(ones) - 1 - ones[-1]
                start, end = zeros + ones[start], zeros + ones[end]
            else:
                start, end = start - ones[start], end - ones[end]
        return int(start), int(end)

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before position ``end``; in all by default."""
        start, stop = self._range(token, len(self) if end is None else end)
        return stop - start

    def select(self, token: int, k: int) -> int:
        """The position of the token's occurrence number ``k``, from 0."""
        start, stop = self._range(token, len(self))
        if not 0 <= k < stop - start:
            raise IndexError(f"token {token} occurs {stop - start} times")
        position = start + k
        for plane, ones in zip(reversed(self.planes), reversed(self._counts())):
            zeros = len(plane) - ones[-1]
            if position >= zeros:  # the place before the split of the k-th one or zero
                position = int(np.searchsorted(ones, position - zeros + 1)) - 1
            else:
                position = int(_kth_zero(ones, position))
        return position


def _kth_zero(ones: np.ndarray, k: int) -> int:
    """The position of zero number ``k``: the last one with at most ``k`` zeros before it."""
    low, high = 0, len(ones) - 1
    while low < high:
        middle = (low + high) // 2
        if middle + 1 - ones[middle + 1] > k:
            high = middle
        else:
            low = middle + 1
    return low
