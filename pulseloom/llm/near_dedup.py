"""Near-duplicate document detection using BagMinHash, LSH banding and exact verification.

Two documents share an edge if the weighted Jaccard similarity of their word shingle multisets
meets a threshold, ignoring case and whitespace. Each connected component is a duplicate class.

1. Collapse documents with identical shingle multisets into one node, keyed by a 64-bit hash.
2. Treat nodes that share a signature band as candidates. Buckets with the same minimum node (the
   pivot) form one cell, so a node is shuffled once per cell rather than once per band or pair.
3. Partition each cell into blocks of bounded size. A task verifies one block plus the pivot and
   returns only the edges that merge classes. This resolves a large group of near duplicates in
   linear time.
4. In multi-block cells, compare the nodes outside the largest class against all other blocks. No
   candidate is skipped, and only candidates that are not duplicates incur extra work.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pulseloom.llm import arrays
from pulseloom.llm.bag_minhash import bag_minhash
from pulseloom.llm.corpus import (
    distinct_documents,
    document_key,
    select_documents_by_key,
    store,
    no_broadcast,
)
from pulseloom.llm.tasks import Arrays, map_texts, sanitized_text
from pulseloom.operators.components import find_connected_components
from pulseloom.operators.joins import join_lookup

# Fixed per-node overhead added to the shingle count. Limits the number of short texts per block.
_NODE_LOAD = 128
_TILE_KEYS = ("pivot", "low_block", "high_block")


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and LSH settings for near-duplicate detection.

    The false negative probability for a pair with similarity s is (1 - s**band_size)**bands. With
    the defaults, that is 5 in a million at the threshold and under one in a trillion for s >= 0.9.

    Attributes:
        block_shingles: Approximate block size in shingles. Does not affect the resulting classes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    block_shingles: int = 2**17
    seed: int = 0


def near_duplicate_classes(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` (minimum id in the class), `class_size` and `kept` for each row.

    Exactly one row per class is kept, even among identical rows. A row with a null id is kept only
    if all ids in its class are null. Texts shorter than a shingle count as one shingle, and long
    texts are not truncated. All texts that are null or have no words form a single class. Empty
    input produces empty output. Only `doc_id` and `text` are read.
    """
    return _assign_duplicate_classes(docs, settings).select(
        "key.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the rows marked `kept` by `near_duplicate_classes`, with all input columns."""
    kept_keys = _assign_duplicate_classes(docs, settings).where("kept").select("key")
    return select_documents_by_key(docs, store(kept_keys, "kept-keys"))


def _assign_duplicate_classes(
    docs: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    schema = "node bigint, load bigint, bands array<bigint>"
    signatures = map_texts(
        docs,
        lambda texts: _compute_band_hashes(texts, settings),
        schema,
        [document_key()],
    )
    precedence = struct(
        col("key.doc_id").isNull().alias("unnamed"),
        "key",
        monotonically_increasing_id().alias("serial"),
    )
    signatures = store(
        signatures.withColumn("row", precedence).drop("key"), "signatures"
    )

    rows_with_root = _with_root(
        signatures.select("row", "node"),
        _build_root_mappings(docs, signatures, settings),
    )
    classes = rows_with_root.groupBy("root").agg(
        F.min("row").alias("keeper"), count("*").alias("class_size")
    )
    return join_lookup(rows_with_root, classes, ["root"]).select(
        "row.key",
        col("keeper.key.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("keeper")).alias("kept"),
    )


def _compute_band_hashes(texts: list[str], settings: NearDedupSettings) -> Arrays:
    """Return the node id, load and LSH band hashes for each text."""
    shingles = arrays.shingles(texts, settings.shingle_words)
    node_ids = np.array([row.sum() for row in shingles.rows()], np.uint64).view(
        np.int64
    )
    signature_size = settings.bands * settings.band_size
    signatures = bag_minhash(*shingles.counted(), signature_size, settings.seed)
    # Each BagMinHash point belongs to one signature component, so a plain sum is enough to
    # distinguish bands and their order.
    band_hashes = signatures.reshape(-1, settings.band_size).sum(axis=1).view(np.int64)
    bands = arrays.RaggedArray(band_hashes, np.arange(len(texts) + 1) * settings.bands)
    return node_ids, shingles.lengths + _NODE_LOAD, bands.to_arrow()


def _build_root_mappings(
    docs: DataFrame, signatures: DataFrame, settings: NearDedupSettings
) -> list[DataFrame]:
    """Build `node` to `root` mappings that resolve each node to its class when applied in order."""
    members = store(_find_cell_members(signatures), "cells")
    texts = store(_get_member_texts(members, docs, signatures), "candidate-texts")

    block_counts = members.groupBy("pivot").agg(
        _block_count(F.sum("load"), count("*"), settings)
    )
    multi_block_cells = store(block_counts.where(col("blocks") > 1), "divided-cells")
    with_block_counts = members.join(multi_block_cells, "pivot", "left").fillna(
        1, ["blocks"]
    )
    root_mappings = [
        find_connected_components(
            _find_verified_edges(
                _build_single_block_tiles(with_block_counts), texts, settings
            )
        )
    ]
    if not multi_block_cells.isEmpty():
        pair_tiles = _build_block_pair_tiles(
            _with_root(members.join(multi_block_cells, "pivot"), root_mappings),
            settings,
        )
        root_mappings.append(
            find_connected_components(_find_verified_edges(pair_tiles, texts, settings))
        )
    return root_mappings


def _find_cell_members(signatures: DataFrame) -> DataFrame:
    node_bands = signatures.select("node", "load", explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    candidate_buckets = buckets.where(col("pivot") < col("last")).drop("last")
    return (
        join_lookup(node_bands, candidate_buckets, ["band"])
        .select("pivot", "node", "load")
        .distinct()
    )


def _get_member_texts(
    members: DataFrame, docs: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return one representative `text` for each `node` that belongs to a cell."""
    representative_keys = signatures.groupBy("node").agg(F.min("row.key").alias("key"))
    member_keys = representative_keys.join(members, "node", "left_semi")
    texts = distinct_documents(docs.select("doc_id", "text")).select(
        "key", "document.text"
    )
    return texts.join(no_broadcast(member_keys), "key").select("node", sanitized_text())


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to each to connect classes across blocks."""
    assigned_block = array(_assign_block(col("blocks")))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(col("node") == col("pivot"), all_blocks).otherwise(assigned_block)
    block = col("block")
    return members.withColumn("block", explode(blocks)).withColumns(
        {"low_block": block, "high_block": block, "root": col("node")}
    )


def _build_block_pair_tiles(
    members: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Build tiles that pair each outer block with every block in its cell, including itself.

    Outer blocks hold the nodes outside the cell's largest class (the core).
    """
    class_stats = members.groupBy("pivot", "root").agg(
        F.sum("load").alias("load"), count("*").alias("nodes")
    )
    core = F.max(struct("load", "nodes", "root"))
    outer_block_count = _block_count(
        F.sum("load") - core["load"], F.sum("nodes") - core["nodes"], settings
    )
    cells = class_stats.groupBy("pivot").agg(
        core["root"].alias("core"),
        outer_block_count.alias("outer_blocks"),
        _block_count(core["load"], core["nodes"], settings).alias("core_blocks"),
    )
    in_core = col("root") == col("core")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    block = when(in_core, outer_blocks + _assign_block(core_blocks))
    n_paired_blocks = when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
    return (
        join_lookup(members, cells.where(outer_blocks > 0), ["pivot"])
        .withColumn("block", block.otherwise(_assign_block(outer_blocks)))
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
    )


def _block_count(load: Column, n_nodes: Column, settings: NearDedupSettings) -> Column:
    return least(ceil(load / settings.block_shingles), ceil(n_nodes / 2)).alias(
        "blocks"
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "node"), n_blocks)


def _with_root(df: DataFrame, root_mappings: list[DataFrame]) -> DataFrame:
    df = df.withColumn("root", col("node"))
    for mapping in root_mappings:
        joined = df.join(mapping.toDF("root", "merged_into"), "root", "left")
        df = joined.withColumn("root", coalesce("merged_into", "root")).drop(
            "merged_into"
        )
    return df


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return at most one edge per tile row, from its root to the minimum root it merges with."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        old_roots = tile["root"].to_numpy()
        new_roots = _merge_tile_classes(tile, settings)
        return pa.table(
            {
                "node": old_roots[old_roots != new_roots],
                "root": new_roots[old_roots != new_roots],
            }
        )

    with_texts = (
        tiles.select(*_TILE_KEYS, "block", "node", "root")
        .join(texts, "node")
        .drop("node")
    )
    return with_texts.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node bigint, root bigint"
    )


def _merge_tile_classes(tile: pa.Table, settings: NearDedupSettings) -> np.ndarray:
    """Return each row's root after comparing shingle multisets within one block or across two."""
    bags = arrays.shingles(
        tile["text"].to_pylist(), settings.shingle_words
    ).occurrences()
    codes, uniques = pd.factorize(bags.values)
    in_current_row = np.zeros(len(uniques), np.int32)
    roots = tile["root"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    n_low_block_rows = int(np.sum(blocks < blocks[-1]))

    for row in range(n_low_block_rows or len(bags)):
        first_candidate = max(row + 1, n_low_block_rows)
        if (roots[first_candidate:] == roots[row]).all():
            continue
        row_codes = codes[bags.bounds[row] : bags.bounds[row + 1]]
        starts = bags.bounds[first_candidate:-1]
        in_current_row[row_codes] = 1
        overlaps = np.add.reduceat(
            in_current_row.take(codes[starts[0] :]), starts - starts[0]
        )
        in_current_row[row_codes] = 0
        similarities = overlaps / (
            len(row_codes) + bags.lengths[first_candidate:] - overlaps
        )
        matched_roots = np.union1d(
            roots[first_candidate:][similarities >= settings.threshold], roots[row]
        )
        roots[np.isin(roots, matched_roots)] = matched_roots[0]
    return roots
