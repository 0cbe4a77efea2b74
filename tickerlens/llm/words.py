"""Words and word n-grams of whole batches of texts as numpy hash arrays.

Several operators look at every run of n words in a corpus.  Making a string
per run costs far more than the comparison itself, so a batch of texts is
treated as one byte buffer: word borders come from a byte table, and the hash
of any stretch is the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: The ASCII white-space characters that end a word: blank and 0x09 to 0x0D.
BLANKS = b" \t\n\x0b\x0c\r"

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

#: Bytes between words when only ASCII white space ends a word.
BETWEEN_WORDS = np.zeros(256, bool)
BETWEEN_WORDS[list(BLANKS)] = True
#: Bytes between words when a word is a run of letters and digits; every non-ASCII byte counts as a letter.
BETWEEN_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_byte_value = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and doubled when longer ones are asked for."""
    have = _powers.get(base)
    if have is None:
        have = np.ones(1, np.uint64)
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 1 << 64))
        have = np.concatenate([have, have * step])
    _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of the result can serve as a bucket."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def stretch_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each stretch, equal for equal content wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return mix((sums[ends] - sums[starts]) * _power(inverse, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per stretch of bytes."""
    return stretch_hash(_byte_value[data], starts, ends, _BYTE_BASE)


def run_hashes(words: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of n words, given the hashes of all words and the runs' first positions."""
    return stretch_hash(words, first, first + n, _WORD_BASE)


class Words:
    """The words of a batch of texts.

    ``starts`` and ``ends`` are byte offsets into ``buffer``; ``hashes`` holds
    one 64-bit hash per word; the words of text i are those from
    ``bounds[i]`` to ``bounds[i + 1]``; ``offsets[i]`` is where text i begins.
    """

    def __init__(self, texts: list[bytes], between: np.ndarray = BETWEEN_WORDS):
        self.buffer = b"\n".join(texts) + b"\n"
        data = np.frombuffer(self.buffer, np.uint8)
        blank = np.ones(len(data) + 1, bool)
        np.take(between, data, out=blank[1:])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = byte_hashes(data, self.starts, self.ends)
        self.offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.offsets[1:])
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Which text each word position belongs to."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First-word positions and hashes of all runs of n words within one text."""
        total = len(self.hashes)
        if total < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        inside = np.ones(total - n + 1, bool)
        for back in range(1, n):  # a run may not cross into the next text
            crossing = self.bounds[1:-1] - back
            inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
        first = np.flatnonzero(inside)
        return first, run_hashes(self.hashes, first, n)


def in_chunks(texts: Iterable[bytes | str | None], max_bytes: int = 1 << 19) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of whole texts of about ``max_bytes``, each with its first index.

    Null counts as empty.  One text longer than the limit makes a run of its own.
    """
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = b"" if text is None else text if isinstance(text, bytes) else text.encode("utf-8", "surrogatepass")
        if run and size + len(data) > max_bytes:
            yield first, run
            run, size, first = [], 0, i
        run.append(data)
        size += len(data)
    if run:
        yield first, run
