"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Texts are compared in *tiles* of bounded size, where signatures give an upper bound on each pair's overlap before the
sorted shingle arrays are intersected (``shingles.py``). Tiling a whole size band would be quadratic in corpus size,
so each band is first split into candidate *neighborhoods*. Every shingle set has blocking keys, at least one of which
any similar set must share. Each shared key is assigned to the smallest id that has it (the *anchor*), and an anchor's
neighborhood is every document that has one of its keys. Blocking produces no false negatives, and texts without a
candidate match never reach a tile.

Shingles are compared by 64-bit hashes, and identical sets are detected by a 128-bit hash.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wallwalk.llm.components import connected_components
from wallwalk.llm.frames import Store, with_join_hint, saved, scratch_tables, utf8_bytes
from wallwalk.llm.rare_shingles import rare_shingle_keys
from wallwalk.llm.shingles import (
    BAND_BITS,
    Similarity,
    find_similar_pairs_in_tile,
    blocking_keys,
    shingle_set,
)
from wallwalk.operators.joins import join_facts

BLOCK_DOCS = 256

_BLOCK_SHINGLES = 2**21
_NEIGHBORHOOD_KEYS = ["band", "anchor"]
_TILE_KEYS = [*_NEIGHBORHOOD_KEYS, "row", "column"]


class SimilarPairs(NamedTuple):
    """``membership`` is ``(doc_id, n_shingles, set_id)``; ``pairs`` is ``(set_id, other_id, n_common, n_union)``."""

    membership: DataFrame
    pairs: DataFrame


def similarity_classes(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Cluster documents into similarity classes, the connected components of the similarity graph.

    Returns ``(doc_id, n_shingles, component_id)`` for every row, where ``component_id`` is the smallest id in its
    class.

    A neighborhood that fits in one small tile is fully resolved there. A larger one is first hash-partitioned twice
    into small tiles, which connects a group of near-duplicates of any size in linear work. If several classes remain,
    for example when many texts quote the same passage, the members are regrouped by their rarest shingles and every
    remaining pair of classes is compared, in tiles of two blocks of about ``block_docs`` texts.

    Only ``doc_id`` and the full ``text`` are read. A text without words has no shingles and forms a singleton class.
    A row with a null id matches nothing and gets a null class. Rows with the same id share a class, which includes
    the matches of all their texts. Empty input produces an empty result.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        membership, members, texts = _generate_candidates(docs, similarity, materialize)
        sized_members = members.withColumn(
            "blocks", _block_count(F.col("n_members"), max(block_docs // 4, 2))
        )
        roots = connected_components(
            _find_class_merges(
                _build_overlapping_tiles(sized_members), texts, similarity
            ),
            materialize,
        )
        classes = _relabel_classes(
            membership.withColumnRenamed("set_id", "class"), roots
        )

        multi_block = materialize(
            _relabel_classes(sized_members.filter("blocks > 1"), roots)
        )
        unresolved = (
            multi_block.groupBy(*_NEIGHBORHOOD_KEYS)
            .agg((F.min("class") < F.max("class")).alias("open"))
            .filter("open")
        )
        unresolved_ids = materialize(
            join_facts(multi_block, unresolved, _NEIGHBORHOOD_KEYS)
            .select("doc_id")
            .distinct()
        )
        if not unresolved_ids.isEmpty():
            texts = materialize(
                texts.join(with_join_hint(unresolved_ids), "doc_id", "left_semi")
            )
            regrouped = _build_neighborhoods(
                materialize(rare_shingle_keys(texts, similarity))
            )
            tiles = _build_covering_tiles(
                materialize(_relabel_classes(regrouped, roots)), block_docs
            )
            classes = _relabel_classes(
                classes,
                connected_components(
                    _find_class_merges(tiles, texts, similarity), materialize
                ),
            )
        return saved(
            classes.select(
                "doc_id", "n_shingles", F.col("class").alias("component_id")
            ),
            "classes",
        )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = BLOCK_DOCS
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets.

    Each set is identified by the smallest document id that has it, and each pair lists the smaller id first. Unlike
    :func:`similarity_classes`, the output is quadratic in the size of a near-duplicate group. Null ids, duplicate ids
    and empty texts are handled as in that function.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        sets, sides = _unpack_tile(tile, similarity)
        matches = [
            (
                *sorted((ids[i], ids[j])),
                n_common,
                len(sets[i]) + len(sets[j]) - n_common,
            )
            for i, j, n_common in find_similar_pairs_in_tile(
                sets, sides, ids, similarity
            )
        ]
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 4).T),
            ["set_id", "other_id", "n_common", "n_union"],
        )

    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        membership, members, texts = _generate_candidates(docs, similarity, materialize)
        tiles = (
            _build_covering_tiles(members, block_docs)
            .join(texts, "doc_id")
            .groupBy(*_TILE_KEYS)
        )
        pairs = tiles.applyInArrow(
            find_tile_pairs, "set_id long, other_id long, n_common long, n_union long"
        )
        return SimilarPairs(saved(membership, "sets"), saved(pairs.distinct(), "pairs"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs`` by keeping the smallest id in each class. All columns and null-id rows are preserved."""
    duplicate_ids = (
        similarity_classes(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        with_join_hint(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _generate_candidates(
    docs: DataFrame, similarity: Similarity, materialize: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set id, the neighborhood members (one representative document per set) and their texts."""

    @F.arrow_udf("n_shingles long, digest binary, keys array<long>")
    def summarize_shingles(texts: pa.Array) -> pa.Array:
        sizes, digests, keys = [], [], []
        for text in texts:
            shingles = shingle_set(text.as_py(), similarity.shingle_words)
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles.tobytes()))
            keys.append(blocking_keys(shingles, similarity))
        columns = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(keys, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "keys"])

    docs = docs.select(F.col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    summaries = materialize(
        docs.select("doc_id", summarize_shingles("text").alias("set")).select(
            "doc_id", "set.*"
        )
    )
    valid_summaries = summaries.filter("doc_id IS NOT NULL AND n_shingles > 0")
    membership = materialize(_assign_set_ids(summaries, valid_summaries))

    representatives = membership.filter("doc_id = set_id").select("doc_id").distinct()
    members = _build_neighborhoods(
        valid_summaries.select("doc_id", F.explode("keys").alias("key"))
    )
    members = materialize(members.join(representatives, "doc_id"))
    sizes = (
        members.groupBy(*_NEIGHBORHOOD_KEYS)
        .agg(F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    members = materialize(join_facts(members, sizes, _NEIGHBORHOOD_KEYS))
    texts = docs.join(with_join_hint(members.select("doc_id")), "doc_id", "left_semi")
    return membership, members, materialize(texts.distinct())


def _assign_set_ids(summaries: DataFrame, valid_summaries: DataFrame) -> DataFrame:
    """Assign each row the smallest id with the same shingle set. An id with several distinct sets maps to itself."""
    min_ids = valid_summaries.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    single_set_flags = summaries.groupBy("doc_id").agg(
        (F.min(F.xxhash64("digest")) == F.max(F.xxhash64("digest"))).alias("plain")
    )
    joined = join_facts(
        join_facts(summaries, single_set_flags, "doc_id", "left"),
        min_ids,
        "digest",
        "left",
    )
    set_id = F.coalesce(F.when(F.col("plain"), F.col("first_id")), "doc_id")
    return joined.select("doc_id", "n_shingles", set_id.alias("set_id"))


def _build_neighborhoods(keys: DataFrame) -> DataFrame:
    """Convert ``(doc_id, key)`` rows to ``(band, anchor, doc_id, class)``, with each document in a singleton class."""
    key_stats = keys.groupBy("key").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("n_holders")
    )
    shared_keys = join_facts(keys, key_stats.filter("n_holders > 1"), "key")
    band = F.col("key").bitwiseAND(2**BAND_BITS - 1).cast("int")
    return (
        shared_keys.select(band.alias("band"), "anchor", "doc_id")
        .distinct()
        .withColumn("class", F.col("doc_id"))
    )


def _relabel_classes(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(
        with_join_hint(roots.withColumnRenamed("node", "class")), "class", "left"
    )
    return joined.withColumn("class", F.coalesce("root", "class")).drop("root")


def _block_count(n_docs: Column, block_docs: int) -> Column:
    """Return the number of blocks needed for ``n_docs`` texts in a band. Longer texts get fewer texts per block."""
    block_capacity = F.expr(f"shiftright({_BLOCK_SHINGLES}L, band)")
    return F.ceil(
        n_docs / F.least(F.greatest(block_capacity, F.lit(2)), F.lit(block_docs))
    )


def _assign_block(n_blocks_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("anchor", "doc_id", F.lit(seed)), F.col(n_blocks_col))


def _build_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash each member into two blocks of its neighborhood, each of which is compared only with itself.

    This pass only needs to connect most of a large neighborhood, so each text is included in just its first
    multi-block neighborhood per band.
    """
    single_block_anchor = F.when(F.col("blocks") == 1, F.col("anchor"))
    selected = members.groupBy("band", "doc_id", "class", single_block_anchor).agg(
        F.min(F.struct("anchor", "blocks")).alias("first")
    )
    block_ids = F.array_distinct(
        F.array(_assign_block("blocks"), _assign_block("blocks", 1))
    )
    assigned = selected.select("band", "doc_id", "class", "first.*").withColumn(
        "block", F.explode(block_ids)
    )
    return assigned.selectExpr(
        *_NEIGHBORHOOD_KEYS,
        "block AS row",
        "block AS column",
        "block",
        "doc_id",
        "class",
    )


def _build_covering_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Build tiles that cover every pair of members in a neighborhood, except pairs within its largest class."""
    class_sizes = members.groupBy(*_NEIGHBORHOOD_KEYS, "class").count()
    totals = class_sizes.groupBy(*_NEIGHBORHOOD_KEYS).agg(
        F.max(F.struct("count", "class")).alias("core"),
        (F.sum("count") - F.max("count")).alias("n_rest"),
    )
    layout = totals.filter("n_rest > 0").select(
        *_NEIGHBORHOOD_KEYS,
        F.col("core.class").alias("core_class"),
        _block_count(F.col("core.count"), block_docs).alias("core_blocks"),
        _block_count(F.col("n_rest"), block_docs).alias("rest_blocks"),
    )
    in_core = F.col("class") == F.col("core_class")
    rest_blocks = F.col("rest_blocks")
    block = F.when(in_core, rest_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block("rest_blocks")
    )
    n_paired_blocks = rest_blocks + F.when(in_core, 0).otherwise(F.col("core_blocks"))
    assigned = join_facts(members, layout, _NEIGHBORHOOD_KEYS).withColumn(
        "block", block
    )
    assigned = assigned.withColumn(
        "faced", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    return assigned.selectExpr(
        *_NEIGHBORHOOD_KEYS,
        "least(block, faced) AS row",
        "greatest(block, faced) AS column",
        "block",
        "doc_id",
        "class",
    )


def _unpack_tile(
    tile: pa.Table, similarity: Similarity
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a tile's shingle sets and the join side of each.

    In a diagonal tile, where a block is compared with itself, each set gets its own side.
    """
    sets = [
        shingle_set(text, similarity.shingle_words) for text in tile["text"].to_pylist()
    ]
    return sets, (
        np.arange(len(sets))
        if tile["row"][0] == tile["column"][0]
        else tile["block"].to_numpy()
    )


def _find_class_merges(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between classes connected by similar pairs within each tile, at most one edge per member."""

    def find_tile_merges(tile: pa.Table) -> pa.Table:
        old_labels = tile["class"].to_numpy()
        new_labels = old_labels.copy()
        for i, j, _ in find_similar_pairs_in_tile(
            *_unpack_tile(tile, similarity), new_labels, similarity
        ):
            min_label, max_label = sorted((new_labels[i], new_labels[j]))
            new_labels[new_labels == max_label] = min_label
        return pa.table(
            {
                "before": old_labels[old_labels != new_labels],
                "after": new_labels[old_labels != new_labels],
            }
        )

    return (
        tiles.join(texts, "doc_id")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(find_tile_merges, "before long, after long")
    )
