"""Tests for byte-level BPE against tiktoken, and for tokenization and packing against the tokenizers library."""

import hashlib
import random
import unicodedata
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    bag,
    create_corpus_df,
    load_sample_docs,
    with_conflicting_columns,
)
from wallwalk.llm import fragments, jobs
from wallwalk.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    PerfectHash,
    encode_documents,
    read_ranks,
)
from wallwalk.llm.packing import (
    PackingPattern,
    assemble_sequences,
    best_fit,
    pack_pieces,
    plan_patterns,
)
from wallwalk.llm.tables import get_tokenizer_path
from wallwalk.llm.token_pieces import tokenize_into_pieces


def generate_fuzz_docs() -> list[tuple]:
    """Generate random documents from characters that are edge cases for pre-tokenization."""
    rng = random.Random(0)
    alphabet = [*"   \n\r\tasT'.<=1é̸  　\x1f–Σ日", "'ll", "the"]
    return [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randint(1, 12))))
        for doc_id in range(200, 2200)
    ]


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    """Reduce the batch size so that even the small test inputs are encoded in many batches."""
    monkeypatch.setattr(fragments, "PORTION_BYTES", 5000)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(get_tokenizer_path(jobs.BYTE_VOCABULARY))


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+ ?|\s"])
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, ranks, pattern):
    rows = EDGE_CASE_DOCS + generate_fuzz_docs()
    codec = ByteBpe(spark, ranks, pattern)
    encode = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    encoded_df = encode_documents(
        with_conflicting_columns(
            create_corpus_df(spark, "documents", rows), "token_ids"
        ),
        codec,
    )
    results = encoded_df.select(
        "doc_id", "token_ids", codec.decode("token_ids")
    ).collect()
    assert results == [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]


def test_unicode_version_dependent_code_points_match_tiktoken(spark, ranks):
    """The texts are synthetic. Whether the apostrophe starts a token depends on whether it follows a letter."""
    unassigned = [
        chr(code)
        for code in range(0, 0x40000, 7)
        if unicodedata.category(chr(code)) == "Cn"
    ]
    texts = [
        " ".join(f"{char}'s" for char in unassigned[offset::20]) for offset in range(20)
    ]
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_rows = encode_documents(
        create_corpus_df(spark, "documents", enumerate(texts)), ByteBpe(spark, ranks)
    ).collect()
    assert [
        row.token_ids == encoding.encode_ordinary(row.text) for row in encoded_rows
    ] == [True] * len(texts)


def test_round_trip_reports_digests_of_ids_and_bytes(spark, small_dir, ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in load_sample_docs(small_dir):
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert bag(jobs.byte_bpe_round_trip(spark, small_dir)) == bag(expected)


def test_invalid_token_ids_decode_to_null(spark, ranks):
    id_lists = [None, [0, None], [-1], [10**6], [], [ranks[b"\xff"]]]
    decoded_df = spark.createDataFrame(zip(id_lists), "ids array<int>").select(
        ByteBpe(spark, ranks).decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        None,
        None,
        None,
        None,
        b"",
        b"\xff",
    ]


def test_hash_is_minimal_and_perfect(ranks):
    table = PerfectHash(ranks)
    assert len(table.slots) == len(ranks) and all(
        table.get(token) == rank for token, rank in ranks.items()
    )
    assert table.get(b"") is table.get(b"no such token") is None


def assert_packed(pieces: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_pieces_match_tokenizers_library_and_pack_near_optimally(spark, small_dir):
    rows = [
        *EDGE_CASE_DOCS,
        *generate_fuzz_docs(),
        *load_sample_docs(small_dir),
        (1, "a " * 4095),
        (2, "a " * 4096),
    ]
    expected = []
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.PACKING_VOCABULARY))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(ids[start:][:4096]),
                    zlib.crc32(ids[start:][:4096]),
                )
            )
    pieces = jobs.build_packing_manifest(
        with_conflicting_columns(
            create_corpus_df(spark, "documents", rows), "length", "ids"
        )
    ).collect()
    assert bag(piece[:5] for piece in pieces) == bag(expected)
    assert (
        assert_packed(pieces, 4096) <= sum(piece.length for piece in pieces) // 4096 + 2
    )


def test_assembled_sequences_contain_all_pieces_with_custom_tokenizer(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = generate_fuzz_docs()[:60]
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(
            create_corpus_df(spark, "documents", rows), path, 7, end_id=50256
        ),
        "offset",
    )
    packed_df = pack_pieces(pieces_df, 7)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored_ids = {doc_id: [] for doc_id, _ in rows}
    for piece in packed_df.orderBy("piece").collect():
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    tokenizer = Tokenizer.from_str(Path(path).read_text())
    assert restored_ids == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 50256]
        for doc_id, text in rows
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(
            spark.range(1).select(F.lit(length).cast("long").alias("length")), 10
        )


def test_fills_gaps_exactly_with_up_to_three_available_pieces():
    assert plan_patterns({70: 3, 30: 1, 19: 1, 11: 1, 10: 4}, 100) == [
        PackingPattern((70, 30), 1),
        PackingPattern((70, 19, 11), 1),
        PackingPattern((70, 10, 10, 10), 1),
        PackingPattern((10,), 1),
    ]


def test_exact_complements_beat_best_fit_on_its_worst_case():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    n_planned, n_best_fit = (
        sum(n for _, n in planner(counts, 100)) for planner in (plan_patterns, best_fit)
    )
    assert (n_planned, n_best_fit) == (9 * 10**9, 11 * 10**9)


def test_plan_uses_each_piece_exactly_once():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.choice([1, 7, 64, 200])
        counts = {
            rng.randint(1, capacity): rng.choice([1, 2, 3, 1000])
            for _ in range(rng.randint(0, 12))
        }
        used_counts = Counter()
        for lengths, n_sequences in plan_patterns(counts, capacity):
            assert sum(lengths) <= capacity and n_sequences > 0
            used_counts.update(
                {length: lengths.count(length) * n_sequences for length in lengths}
            )
        assert used_counts == counts
