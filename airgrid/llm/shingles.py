"""Word shingles of many texts at once, as 64-bit hashes.

A-Z count as a-z, and words are what ASCII white space separates. A word's hash is the
sum of a scrambled number for each of its bytes at its place in the word, so the hashes of
all words of a batch come from one running sum, without a step per word in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 20

_is_space = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_lower = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)
_place_codes = np.random.default_rng(20240229).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, each to a different one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of `texts`, and where each text's words end."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = _is_space[data]
    change = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = change[::2], change[1::2]
    index = np.arange(len(data))
    place = index - np.maximum.accumulate(np.where(space, index, -1))
    codes = mix((place.astype(np.uint64) << np.uint64(8)) + _lower[data])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes)])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return mix(sums[ends] - sums[starts]), np.searchsorted(starts, text_ends)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `words` words.

    A text with fewer words has one shingle of them all; one without words has none."""
    hashes, ends = word_hashes(texts)
    n = max(0, len(hashes) - words + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(words):
        runs += hashes[i:i + n] * _place_codes[i]
    runs = mix(runs)
    out, start = [], 0
    for end in ends:
        if end - start >= words:
            out.append(np.unique(runs[start:end - words + 1]))
        elif end > start:
            own = hashes[start:end]
            out.append(mix((own * _place_codes[:len(own)]).sum(keepdims=True) + np.uint64(len(own))))
        else:
            out.append(np.empty(0, np.uint64))
        start = end
    return out


def text_batches(batch: pa.RecordBatch):
    """Slices of `batch` with their texts as bytes, of about BATCH_BYTES each; null texts are empty."""
    texts = batch.column("text").cast(pa.binary()).to_pylist()
    start, size = 0, 0
    for i, text in enumerate(texts):
        texts[i] = text or b""
        size += len(texts[i])
        if size >= BATCH_BYTES - 4096 or i + 1 == len(texts):
            yield batch.slice(start, i + 1 - start), texts[start:i + 1]
            start, size = i + 1, 0
