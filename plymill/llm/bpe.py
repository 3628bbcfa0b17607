"""Byte-level byte-pair encoding and decoding, with a vocabulary in the JSON format of ``tokenizers``.

Text is pre-tokenised into pieces, roughly words. The bytes of a piece form a doubly linked list of symbols,
and a priority queue holds the merge rank of each adjacent pair. Entries invalidated by an earlier merge
are skipped when popped, so a piece of n bytes takes O(n log n) steps in the worst case.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.llm.documents import select_texts
from plymill.llm.rows import map_rows

# Maximum number of encoded pieces cached per task, at about 200 bytes each. Affects performance only.
PIECE_CACHE_SIZE = 170_000

# The pre-tokeniser pattern for byte-level vocabularies, with L for a letter and N for a number.
_PRETOKENIZER_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)

# Code points of letters and numbers added after Unicode 16. The ``tokenizers`` library classifies them as neither.
_RECENT_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF
    18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-3FFFF
""".split()
_RECENT_UNICODE_CLASS = (
    "["
    + re.sub(
        "[0-9A-F]+",
        lambda match: rf"\U{match[0]:0>8}",
        " ".join(_RECENT_UNICODE_RANGES),
    ).replace(" ", "")
    + "]"
)
_RECENT_UNICODE_PATTERN = re.compile(_RECENT_UNICODE_CLASS)
_PRETOKENIZER_PATTERN = regex.compile(
    _PRETOKENIZER_TEMPLATE.format(L=r"\p{L}", N=r"\p{N}")
)
_COMPAT_PRETOKENIZER_PATTERN = regex.compile(
    _PRETOKENIZER_TEMPLATE.format(
        L=rf"[\p{{L}}--{_RECENT_UNICODE_CLASS}]",
        N=rf"[\p{{N}}--{_RECENT_UNICODE_CLASS}]",
    ),
    regex.V1,
)
_HIGH_CODE_POINT_PATTERN = re.compile(r"[^\x00-\U00000500]")


@dataclass
class BytePairTokenizer:
    """A byte-level BPE tokeniser, defined by a vocabulary and its merge rules.

    Attributes:
        spellings: Maps each token id to its bytes.
        byte_ids: The token id of each of the 256 byte values.
        merges: Maps a pair of token ids to its merge rank and the merged token id.
        added: Maps added tokens, such as an end-of-text marker, to their ids. These are never split.
    """

    spellings: dict[int, bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairTokenizer:
        """Load a tokeniser file. Truncation and padding are ignored; other unsupported settings raise ValueError."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            spellings={
                token_id: (
                    bytes(map(char_to_byte.get, token))
                    if set(token) <= char_to_byte.keys()
                    else token.encode()
                )
                for token, token_id in (vocab | added_tokens).items()
            },
            byte_ids=[vocab[char] for char in alphabet],
            merges={
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            added=added_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text into token ids, as little-endian 32-bit integers."""
        pattern = (
            _COMPAT_PRETOKENIZER_PATTERN
            if _RECENT_UNICODE_PATTERN.search(
                "".join(_HIGH_CODE_POINT_PATTERN.findall(text))
            )
            else _PRETOKENIZER_PATTERN
        )
        packed = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                packed.append(struct.pack("<i", self.added[part]))
            else:
                packed.extend(map(self._cached_merge, pattern.findall(part)))
        return np.frombuffer(b"".join(packed), "<i4")

    def decode(self, ids: Iterable[int | None]) -> str:
        """Decode token ids into text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        return b"".join(filter(None, map(self.spellings.get, ids))).decode(
            errors="replace"
        )

    @cached_property
    def _cached_merge(self) -> Callable[[str], bytes]:
        return lru_cache(PIECE_CACHE_SIZE)(
            partial(_apply_merges, self.byte_ids, self.merges)
        )

    @cached_property
    def _added_pattern(self) -> re.Pattern[str]:
        longest_first = sorted(self.added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def __reduce__(self) -> tuple:
        """Exclude the cache when pickling the tokeniser for the executors."""
        return type(self), (self.spellings, self.byte_ids, self.merges, self.added)


def tokenize(
    docs: DataFrame, tokenizer: BytePairTokenizer, *, packed: bool = False
) -> DataFrame:
    """Encode each full text and decode its token ids again, in one pass and without a shuffle.

    Each input row yields one output row, including duplicates and rows with a null id. A null or empty
    text has no tokens and decodes to an empty string. Other columns are ignored.

    Args:
        packed: Return the ids as little-endian 32-bit binary, the training shard format, instead of an array.

    Returns:
        ``doc_id``, ``n_tokens``, ``token_ids`` and the ``decoded`` text.
    """

    def round_trip(doc_id: int | None, text: str) -> tuple:
        ids = tokenizer.encode(text)
        return (
            doc_id,
            len(ids),
            ids.tobytes() if packed else ids,
            tokenizer.decode(ids.tolist()),
        )

    ids_type = "binary" if packed else "array<int>"
    return map_rows(
        select_texts(docs),
        round_trip,
        f"doc_id bigint, n_tokens bigint, token_ids {ids_type}, decoded string",
    )


def detokenize(encoded: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode each ``token_ids`` array, returning ``doc_id`` and ``text``. A null array decodes to an empty string."""
    df = encoded.select(F.col("doc_id").cast("bigint"), "token_ids")
    return map_rows(
        df,
        lambda doc_id, ids: (doc_id, tokenizer.decode(ids or ())),
        "doc_id bigint, text string",
    )


def _apply_merges(
    byte_ids: list[int], merges: dict[tuple[int, int], tuple[int, int]], piece: str
) -> bytes:
    """Encode one piece into packed token ids. Merges apply in rank order, leftmost first on ties."""
    # None sentinels at both ends avoid bounds checks. A symbol consumed by a merge is also set to None.
    symbols = [None, *map(byte_ids.__getitem__, piece.encode()), None]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    queue = [
        (merges[pair][0], i, pair)
        for i, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]
    heapify(queue)
    while queue:
        _, i, pair = heappop(queue)
        if (symbols[i], symbols[next_index[i]]) != pair:
            continue
        left = prev_index[i]
        right = next_index[next_index[i]]
        merged_id = merges[pair][1]
        symbols[i], symbols[next_index[i]] = merged_id, None
        next_index[i], prev_index[right] = right, i
        if (pair := (symbols[left], merged_id)) in merges:
            heappush(queue, (merges[pair][0], left, pair))
        if (pair := (merged_id, symbols[right])) in merges:
            heappush(queue, (merges[pair][0], i, pair))
    ids = [symbol for symbol in symbols if symbol is not None]
    return struct.pack(f"<{len(ids)}i", *ids)


def _byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if visible, otherwise the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config.get("normalizer"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only byte-level BPE without normalisation, affixes or dropout is supported"
        )
