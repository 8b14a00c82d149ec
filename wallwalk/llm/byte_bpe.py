"""Byte-level BPE with a two-tier lookup.

Text is split into pre-tokens by a regex. Pre-tokens that are in the vocabulary are looked up in a minimal perfect
hash table. The rest are encoded by BPE merges over a linked list of their bytes, using a min-heap to find the
lowest-ranked pair. Each worker caches the words it has encoded.
"""

import base64
import itertools
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split
from xxhash import xxh3_64_intdigest

from wallwalk.llm.fragments import (
    letter_punctuation_boundaries,
    get_bytes_and_offsets,
    iter_chunk_slices,
    map_fragments,
)
from wallwalk.llm.frames import cache_per_worker, utf8_bytes

# Pre-tokenization pattern used by GPT-2 and compatible vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHED_WORDS = 800_000

_MAX_CACHED_WORD_LENGTH = 64
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line contains a Base64-encoded token and its rank, which is also its token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class PerfectHash:
    """A minimal perfect hash table built with hash-and-displace: n keys in n slots, and one comparison per lookup.

    Keys are hashed into buckets. Each bucket, largest first, is assigned a seed that maps its keys to free slots.
    A single-key bucket stores its slot index directly, encoded as a negative number.
    """

    def __init__(self, items: Mapping[bytes, int]) -> None:
        self.slots: list[tuple[bytes, int] | None] = [None] * len(items)
        self._seeds = [0] * len(items)
        buckets = defaultdict(list)
        for key in items:
            buckets[xxh3_64_intdigest(key) % len(items)].append(key)
        free_slots = (
            slot for slot, occupant in enumerate(self.slots) if occupant is None
        )
        for bucket, keys in sorted(buckets.items(), key=lambda entry: -len(entry[1])):
            self._seeds[bucket] = (
                self._displacing_seed(keys) if len(keys) > 1 else ~next(free_slots)
            )
            for key in keys:
                self.slots[self._slot(key, self._seeds[bucket])] = key, items[key]

    def get(self, key: bytes) -> int | None:
        stored_key, value = self.slots[
            self._slot(key, self._seeds[xxh3_64_intdigest(key) % len(self.slots)])
        ]
        return value if stored_key == key else None

    def _slot(self, key: bytes, seed: int) -> int:
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % len(self.slots)

    def _displacing_seed(self, keys: Sequence[bytes]) -> int:
        for seed in itertools.count(1):
            slots = {self._slot(key, seed) for key in keys}
            if len(slots) == len(keys) and not any(self.slots[slot] for slot in slots):
                return seed


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank first and leftmost on ties, and return the token ids."""
    size, get_rank = len(pretoken), ranks.get
    # Linked list of segments, indexed by start offset. A segment's next pointer is set to 0 once it is absorbed.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size + 1))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pretoken[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if (
            start
            and (rank := get_rank(pretoken[(left_start := prev_start[start]) : end]))
            is not None
        ):
            heappush(heap, (rank, left_start, start, end))
        if (
            end < size
            and (rank := get_rank(pretoken[start : (right_end := next_start[end])]))
            is not None
        ):
            heappush(heap, (rank, start, end, right_end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids


class _Encoder(dict):
    """A cache that maps a fragment of complete pre-tokens to its packed 32-bit token ids, encoding on a cache miss."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._whole = PerfectHash(ranks)
        self._pattern = regex.compile(pattern)
        self._rare_splitter = Split(Regex(SPLIT_PATTERN), "removed", invert=True)

    def __missing__(self, fragment: bytes) -> bytes:
        ids = array("i")
        for pretoken in map(
            str.encode, self._pretokens(fragment.decode(errors="replace"))
        ):
            rank = self._whole.get(pretoken)
            ids.fromlist(merge_bytes(pretoken, self._ranks) if rank is None else [rank])
        if len(fragment) <= _MAX_CACHED_WORD_LENGTH:
            self[fragment] = ids.tobytes()
        return ids.tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        data, text_offsets = get_bytes_and_offsets(texts)
        encoded = map_fragments(
            data,
            text_offsets,
            self._sure_cuts(data),
            lambda fragments: [self[fragment] for fragment in fragments],
        )
        id_bytes, byte_offsets = get_bytes_and_offsets(encoded)
        return pa.ListArray.from_arrays(byte_offsets // 4, id_bytes.view(np.int32))

    def _pretokens(self, text: str) -> list[str]:
        """Split text into pre-tokens, classifying letters and digits the same way as tiktoken.

        ``regex`` has newer Unicode tables, while the slower ``tokenizers`` engine has the same tables as tiktoken.
        They differ only in code points that Python treats as unassigned, and therefore not printable.
        """
        if (
            text.isascii()
            or text.isprintable()
            or self._pattern.pattern != SPLIT_PATTERN
        ):
            return self._pattern.findall(text)
        return [pretoken for pretoken, _ in self._rare_splitter.pre_tokenize_str(text)]

    def _sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of boundaries where the default pattern always splits, e.g. before a word's leading space."""
        boundaries = letter_punctuation_boundaries(data)
        boundaries[:-1] |= (data[1:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
            data[2:]
        ]
        return boundaries & (self._pattern.pattern == SPLIT_PATTERN)


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
    )


def _decode_token_ids(id_lists: pa.Array, token_lookup: pa.Array) -> pa.Array:
    in_range = pc.and_(
        pc.greater_equal(id_lists.values, 0),
        pc.less(id_lists.values, len(token_lookup)),
    )
    tokens = token_lookup.take(pc.if_else(in_range, id_lists.values, None))
    return pc.if_else(
        id_lists.is_valid(),
        pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, tokens), b""),
        None,
    )


class ByteBpe:
    """Column functions that encode and decode text with a given vocabulary. There are no special tokens."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have all 256 single bytes")
        self._encoder = cache_per_worker(spark, _Encoder, dict(ranks), pattern)
        self._tokens = cache_per_worker(spark, _build_token_lookup, dict(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null gives an empty array; invalid UTF-8 is replaced with U+FFFD."""
        get_encoder = self._encoder

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                get_encoder().encode(texts[chunk])
                for texts in batches
                for chunk in iter_chunk_slices(texts)
            )

        # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses the ids.
        return encode_udf.asNondeterministic()(utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        get_token_lookup = self._tokens

        @F.arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return _decode_token_ids(id_lists, get_token_lookup())

        return decode_udf(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning a struct of ``ids`` and ``decoded``. Uses one Python worker, not two."""
        get_encoder = self._encoder
        get_token_lookup = self._tokens

        @F.arrow_udf("ids array<int>, decoded binary")
        def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in (
                get_encoder().encode(texts[chunk])
                for texts in batches
                for chunk in iter_chunk_slices(texts)
            ):
                yield pa.StructArray.from_arrays(
                    [ids, _decode_token_ids(ids, get_token_lookup())],
                    ["ids", "decoded"],
                )

        return round_trip_udf.asNondeterministic()(utf8_bytes(text))


def encode_documents(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``token_ids`` column, replacing any existing column of that name.

    Each row is encoded independently, including duplicates and rows with nulls. Empty input gives empty output.
    """
    return docs_df.withColumn("token_ids", tokenizer.encode("text"))
