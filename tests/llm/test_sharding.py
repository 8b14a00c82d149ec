import math
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    bag,
    create_corpus_df,
    load_sample_docs,
    with_conflicting_columns,
)
from wallwalk.llm import jobs
from wallwalk.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(assignments) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_sample_shards_are_size_balanced_and_colocate_duplicates(spark, medium_dir):
    assignments = jobs.document_shards(spark, medium_dir).toArrow().to_pandas()
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in load_sample_docs(medium_dir)
    ]
    assert bag(
        assignments[["doc_id", "size", "text_crc32"]].itertuples(index=False)
    ) == bag(expected)
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()
    )
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1
    assert_contiguous_slots(assignments)


def test_splits_at_exact_median_of_widest_dimension(spark):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "string(id + 1000) AS text", "id % 20 AS x", "id div 20 AS y"
    )
    assignments = assign_shards(
        grid_df,
        target_bytes=500,
        dimensions=["x", "y"],
        carried=[F.col("x"), F.col("y")],
    )
    assert (
        assignments.count() == 400
        and assignments.where("shard != 2 * int(x >= 10) + int(y >= 10)").isEmpty()
    )


def test_skewed_text_is_balanced_across_arbitrary_shard_count(spark):
    docs = create_corpus_df(
        spark, "documents", [(i, f"{i % 3 and i:04}", "en", "hot") for i in range(3000)]
    )
    assignments = assign_shards(docs, 5).toArrow().to_pandas()
    assert assignments.groupby("shard")["size"].sum().tolist() == [3000] * 5
    assert_contiguous_slots(assignments)


def test_shards_and_slots_are_independent_of_input_order_and_partitioning(spark):
    docs = create_corpus_df(
        spark, "documents", [(i, "copy" if i % 2 else str(i)) for i in range(200)]
    )
    assert bag(assign_shards(docs, 2)) == bag(
        assign_shards(docs.orderBy(F.desc("doc_id")).repartition(3), 2)
    )


def test_write_shards_preserves_edge_case_rows(spark, out):
    weights = F.get(
        F.array(*map(F.lit, (None, math.nan, math.inf, 1.0))),
        F.col("doc_id").cast("int") % 4,
    )
    docs = with_conflicting_columns(
        create_corpus_df(spark, "documents", EDGE_CASE_DOCS), "shard"
    ).withColumn("weight", weights)
    write_shards(docs, out, n_shards=3, dimensions=["weight", "lang", "size"])
    written_df = spark.read.parquet(out)
    assert bag(written_df.select(F.to_json("document"))) == bag(
        docs.select(F.to_json(F.struct("*")))
    )
    assert_contiguous_slots(written_df.select("shard", "slot").toArrow().to_pandas())


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(create_corpus_df(spark, "documents", []), 0)
