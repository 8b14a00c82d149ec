"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import itertools
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wallwalk.llm.frames import cache_per_worker, utf8_bytes
from wallwalk.llm.fragments import (
    letter_punctuation_boundaries,
    get_bytes_and_offsets,
    iter_chunk_slices,
    map_fragments,
)

ID_BYTES = 4
MAX_CACHED_WORDS = 1_200_000

_WORDS_PER_CALL = 256
# Normalizer and pre-tokenizer config of tokenizers that lowercase the text, drop whitespace and split it into
# runs of letters and runs of other characters.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class TextEncoder:
    """Encode texts with a ``tokenizers`` JSON definition, returning token ids as little-endian uint32 bytes.

    If the tokenizer encodes each word independently, the ids are cached per word. This is several times faster and
    produces identical ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._is_wordwise = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _WORDWISE_NORMALIZERS and (
            (config["pre_tokenizer"] or {}).get("pretokenizers", [None])[0]
            == _WORDWISE_SPLIT
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._is_wordwise:
            return list(map(self._encode_whole, texts.to_pylist()))
        data, offsets = get_bytes_and_offsets(texts)
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
        boundaries = (
            (data[1:] == ord(" "))
            | (data[1:] == ord("\n"))
            | letter_punctuation_boundaries(data)
        )
        wordwise_ids = map_fragments(
            data, offsets, boundaries, self._ids_of_words
        ).to_pylist()
        return [
            (
                self._encode_whole(text)
                if any(token in text for token in self._added_tokens)
                else ids
            )
            for text, ids in zip(texts.to_pylist(), wordwise_ids)
        ]

    def _encode_whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4").tobytes()

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        uncached_words = list(itertools.filterfalse(self._known.__contains__, words))
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            self._learn(uncached_words[start : start + _WORDS_PER_CALL])
        return list(map(self._known.get, words))

    def _learn(self, words: list[bytes]) -> None:
        decoded_words = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded_words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4").tobytes()
        offsets = (
            ID_BYTES * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        self._known.update(
            zip(words, (ids[start:end] for start, end in itertools.pairwise(offsets)))
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of at most ``max_tokens``.

    Returns ``(doc_id, piece, start, length, ids)``. ``ids`` holds little-endian uint32 values, and ``start`` is the
    piece's token offset within the document. Only ``doc_id`` and the full ``text`` are read. Null or empty text yields
    one piece containing only ``end_id``. Every row is tokenized, including duplicates and rows with a null id.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"])
        ):
            pieces = [
                (
                    row_index,
                    start,
                    ids[ID_BYTES * start : ID_BYTES * (start + max_tokens)],
                )
                for row_index, ids in enumerate(
                    text_ids + end_id_bytes
                    for text_ids in get_encoder().encode(batch["text"])
                )
                for start in range(0, len(ids) // ID_BYTES, max_tokens)
            ]
            row_indices, starts, ids = map(list, zip(*pieces))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "ids": ids,
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, start long, ids binary"
    ).selectExpr(
        "doc_id",
        f"int(start div {max_tokens}) AS piece",
        "start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
    )
