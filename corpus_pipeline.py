"""Turn raw documents into packed training sequences: filter by quality, deduplicate, tokenize and pack.

Each stage processes the full output of the previous stage. The first four return a subset of their input rows
unchanged, including any extra columns; the last returns the packing manifest. Null text is treated as empty, text
length is unlimited, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from wallwalk.llm.exact_dedup import drop_exact_duplicates
from wallwalk.llm.frames import saved
from wallwalk.llm.jaccard import drop_near_duplicates
from wallwalk.llm.jobs import build_packing_manifest, train_quality_model
from wallwalk.llm.quality_classifier import drop_low_quality
from wallwalk.llm.quality_rules import calibrate_rules, drop_rule_failures
from wallwalk.llm.shingles import Similarity
from wallwalk.llm.tables import read_corpus_table


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows with a quality score below 0.3. Identical texts score the same; without labels, all rows are kept."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and those that fail the calibrated cutoffs for their language."""
    return drop_rule_failures(
        docs, calibrate_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per distinct text, choosing the largest ID. Duplicate rows are dropped too; null IDs rank lowest."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (five-word shingles, Jaccard >= 0.8). Null IDs are kept."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its pieces into sequences of 4,096 tokens."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("exact_dedup", deduplicate_exactly),
    ("ngram_jaccard_join", deduplicate_nearly),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
