"""Words, lines and their hashes, for whole Arrow batches of texts at once.

A word is a run of bytes other than the six ASCII white-space characters
(tab, line feed, vertical tab, form feed, carriage return, space).  Hashes
are 64-bit polynomials over random byte codes: with running sums over the
whole buffer, the hash of any span takes one subtraction and one product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII letters and digits, and all bytes of other characters.
TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = 0x5851F42D4C957F2D
_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_latin(text: str) -> bool:
    """Whether all characters are below U+0100, which Unicode has settled long ago."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` neighbouring hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = mix(out) + hashes[k:k + n] * np.uint64(2 * k + 1)
    return mix(out)


@dataclass
class Texts:
    """A batch of texts as one byte buffer; text i is ``data[bounds[i]:bounds[i+1]]``."""
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Nulls become empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        return cls(data, bounds - bounds[0])

    def slices(self, size: int = BLOCK_BYTES):
        """Runs of whole texts of about ``size`` bytes together, with the first one's number."""
        first, n = 0, len(self.bounds) - 1
        while first < n:
            last = max(first + 1, int(np.searchsorted(self.bounds, self.bounds[first] + size, "right")) - 1)
            at = self.bounds[first:last + 1]
            yield first, Texts(self.data[at[0]:at[-1]], at - at[0])
            first = last

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order."""
        solid = ~SPACE[self.data]
        return runs(solid, self.bounds)

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of letters, digits and non-ASCII characters, in order."""
        return runs(TERM[self.data], self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every non-empty line, in order."""
        return runs(self.data != 10, self.bounds)

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """The number of the text that holds each span."""
        return np.searchsorted(self.bounds, starts, "right") - 1

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes of each text."""
        return between(flags, self.bounds[:-1], self.bounds[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
        """64-bit hash of each span; ``fold_case`` treats A-Z as a-z."""
        codes = _FOLDED if fold_case else _CODES
        out = np.zeros(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            at = int(starts[first])
            last = int(np.searchsorted(ends, at + BLOCK_BYTES, "right"))
            if last <= first:  # one span longer than a block: add up its blocks
                out[first] = self._long_hash(at, int(ends[first]), codes)
                first += 1
                continue
            block = self.data[at:int(ends[last - 1])]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(codes[block] * _UP[:len(block)], out=sums[1:])
            s, e = starts[first:last] - at, ends[first:last] - at
            out[first:last] = (sums[e] - sums[s]) * _DOWN[s]
            first = last
        return mix(out)

    def _long_hash(self, start: int, end: int, codes: np.ndarray) -> np.uint64:
        total, scale = 0, 1
        for at in range(start, end, BLOCK_BYTES):
            block = self.data[at:min(end, at + BLOCK_BYTES)]
            total = (total + int((codes[block] * _UP[:len(block)]).sum(dtype=np.uint64)) * scale) % (1 << 64)
            scale = scale * int(_UP[BLOCK_BYTES]) % (1 << 64)
        return np.uint64(total)


def between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of flags set in each span."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends] - sums[starts]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values that no text boundary cuts."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(inside) + 1, bool)
    cut[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1
