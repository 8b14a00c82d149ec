"""Jobs that run the corpus operators on the tables in a data directory and report results for every input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.llm.byte_bpe import ByteBpe, read_ranks
from wallwalk.llm.exact_dedup import exact_duplicate_groups
from wallwalk.llm.frames import saved, utf8_bytes
from wallwalk.llm.html_extraction import extract_main_text, fit_block_weights
from wallwalk.llm.jaccard import similarity_classes
from wallwalk.llm.packing import pack_pieces
from wallwalk.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from wallwalk.llm.quality_rules import (
    BASE_COUNTS,
    RiskBound,
    calibrate_rules,
    apply_quality_rules,
)
from wallwalk.llm.sharding import assign_shards
from wallwalk.llm.shingles import Similarity
from wallwalk.llm.tables import read_corpus_table, get_tokenizer_path
from wallwalk.llm.token_pieces import tokenize_into_pieces
from wallwalk.llm.warc import read_warc, resolve_revisits, write_warc
from wallwalk.session import new_scratch_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout of ids that is excluded from classifier training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    return fit_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        docs,
        get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir),
        tokens,
        END_OF_DOCUMENT_ID,
    )
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), tokens
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, similarity: Similarity = Similarity(3, 90)
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their shingle sets."""
    return similarity_classes(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )


def quality_rule_verdicts(
    spark: SparkSession, data_dir: str, risk: RiskBound = RiskBound()
) -> DataFrame:
    """Apply quality rules to every document, using per-language thresholds calibrated on the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    calibration = calibrate_rules(
        docs, read_corpus_table(spark, data_dir, "labels"), risk=risk
    )
    return apply_quality_rules(docs, calibration).select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "failed_rules"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_block_weights(pages))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir, tokens
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again and report digests of both results."""
    codec = ByteBpe(
        spark, read_ranks(get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    )
    round_tripped = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign every document a shard and a slot within it, balancing the shards by size in bytes."""
    checksum = F.crc32(utf8_bytes("text")).alias("text_crc32")
    assignments = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards, carried=[checksum]
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and identify the canonical document in each group."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory ``out``, then read them back and summarize each record."""
    out = out or new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), out)
    record_summaries = read_warc(spark, out).select(
        "record_id",
        "record_type",
        "page_id",
        "refers_to",
        "status",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    resolved = resolve_revisits(
        saved(record_summaries.distinct(), "records"), "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
        "status",
    )
