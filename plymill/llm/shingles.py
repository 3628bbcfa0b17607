"""Compute each document's set of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.llm.rows import map_rows

_PARITY_BITS = 1024


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Return the distinct hashes of all ``width``-word shingles. A shorter text forms a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = splitmix64_mix(shingles) + hashes[offset : offset + num_shingles]
    sorted_shingles = np.sort(shingles.view(np.int64))
    return np.concatenate(
        [
            sorted_shingles[:1],
            sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
        ]
    )


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Map each ``doc_id`` and ``text`` to a shingle set: ``id``, ``size``, ``tokens``, ``digest`` and ``parity``.

    ``parity`` is an XOR bitmap in which each token flips one bit (Sandes, Teodoro and Melo, 2020).
    """

    def build_shingle_row(doc_id: int, text: str) -> tuple:
        shingles = shingle_hashes(text, width)
        parity = np.packbits(
            np.bincount(shingles & (_PARITY_BITS - 1), minlength=_PARITY_BITS) & 1
        ).view(np.int64)
        return (
            doc_id,
            len(shingles),
            shingles,
            xxhash.xxh3_128_digest(shingles.tobytes()),
            parity,
        )

    return map_rows(
        texts,
        build_shingle_row,
        "id bigint, size int, tokens array<bigint>, digest binary, parity array<bigint>",
    )


def min_symmetric_difference(parity: Column, other_parity: Column) -> Column:
    """Return the Hamming distance between two parity bitmaps, a lower bound on the sets' symmetric difference."""
    return sum(
        F.bit_count(parity[i].bitwiseXOR(other_parity[i]))
        for i in range(_PARITY_BITS // 64)
    )
