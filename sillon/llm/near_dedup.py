"""Near-duplicate detection using DartMinHash signatures (``darts``), LSH banding and exact verification.

Two texts share an edge when the count-weighted Jaccard similarity of their lowercased word shingles
is at least the threshold. A duplicate class is a connected component of the resulting graph.

1. Texts with identical shingles are deduplicated into one node.
2. Nodes whose signatures match on an entire band share an LSH bucket.
3. Each node is compared with the most central node in its buckets. This resolves a cluster of near
   duplicates of any size with one comparison per member.
4. If a bucket still spans several components, nodes outside the largest are compared with all its
   other nodes. Nodes with the same centre are grouped into blocks of bounded size. Each task compares
   two blocks and emits only edges that merge components. Candidates are never capped, and node pairs
   are never materialized as rows.
5. Texts with shared boilerplate create large buckets without being near duplicates. Before the blocks
   of such a bucket are compared, the weight of each text's unique shingles is used to bound its
   similarity, which prunes most comparisons.

A text shorter than a shingle counts as one shingle, so null and blank texts form one class. Rows with
the same id are treated as one document. Rows with a null id are skipped: they have no class and are kept.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from sillon.llm import darts, shingles
from sillon.llm.arrays import to_binary_array, splitmix64, rebatch_by_text_size
from sillon.llm.components import connected_components
from sillon.llm.expressions import select_id_and_bytes, words
from sillon.llm.scratch import stored
from sillon.operators.joins import salted_join, sieved

# Bytes of text per signature batch, sized so that its darts fit in the CPU cache.
CACHE_BYTES = 1 << 18
# Per-node overhead added to the text size when sizing blocks, since work grows with the number of node pairs.
NODE_BYTES = 1024
# Above this many blocks, replicating a text costs more than pruning by shingle weight. Affects performance only.
CROWD_BLOCKS = 6


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and LSH search parameters.

    With the defaults, the probability that a pair shares no bucket is one in twenty thousand at the
    threshold, and one in two million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_bytes: int = 2 << 20


def near_duplicate_classes(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``kept`` flag."""
    ids = docs.select(col("doc_id").cast("long"))
    return ids.join(_find_duplicates(docs, settings), "doc_id", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        isnull("class_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all columns regardless of their names."""
    duplicates = _find_duplicates(docs, settings)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _find_duplicates(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return the ``doc_id`` and ``class_id`` of each document whose id is not the smallest in its class."""
    texts = select_id_and_bytes(docs).filter("doc_id IS NOT NULL")
    signatures = stored(_compute_lsh_buckets(texts, settings), "signatures")
    digest_groups = stored(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("count")
        ),
        "sets",
    )
    nodes = stored(
        signatures.withColumnRenamed("doc_id", "node").join(
            digest_groups, ["node", "digest"], "left_semi"
        ),
        "nodes",
    )

    members = stored(_bucket_members(nodes), "members")
    # Prefilter because a join would shuffle the whole corpus. The few false positives are never looked up.
    candidate_texts = stored(
        sieved(texts.withColumnRenamed("doc_id", "node"), members, "node"), "texts"
    )
    centres = stored(_assign_centres(members), "centres")
    centre_edges = stored(
        _edges_to_centres(centres, candidate_texts, settings), "links"
    )
    cross_edges = _edges_across_components(
        members, connected_components(centre_edges), centres, candidate_texts, settings
    )

    shared_digests = digest_groups.filter("count > 1")
    exact_matches = salted_join(
        signatures.select("doc_id", "digest"),
        shared_digests,
        "digest",
        key_counts=shared_digests,
    )
    edges = centre_edges.union(cross_edges).union(
        exact_matches.select("doc_id", "node")
    )
    return (
        connected_components(edges)
        .filter("node != component")
        .toDF("doc_id", "class_id")
    )


def _compute_lsh_buckets(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Compute each text's 128-bit shingle ``digest`` and its LSH ``buckets``, one per band."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, CACHE_BYTES):
            shingle_sets = shingles.shingle_counts(
                batch["text"], settings.shingle_words
            )
            offsets = np.arange(len(batch) + 1)
            hashes = splitmix64(
                splitmix64(shingle_sets.elements) + shingle_sets.weights.view(np.uint64)
            )
            digests = np.add.reduceat(
                np.column_stack((hashes, splitmix64(hashes))), shingle_sets.offsets[:-1]
            )
            bands = darts.compute_signatures(
                shingle_sets, settings.bands * settings.band_size
            ).reshape(-1, settings.band_size)
            buckets = pa.ListArray.from_arrays(
                offsets * settings.bands, bands.sum(axis=1).view(np.int64)
            )
            digest = to_binary_array(digests, offsets * 16)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": digest, "buckets": buckets}
            )

    return texts.mapInArrow(
        hash_batches, "doc_id LONG, digest BINARY, buckets ARRAY<LONG>"
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``bucket``, with the bucket's ``count``, excluding singleton buckets."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = stored(
        memberships.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    return salted_join(memberships, shared_buckets, "bucket", key_counts=shared_buckets)


def _assign_centres(members: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``centre``: the node in its buckets with the largest total bucket size."""
    centrality = struct(
        (-F.sum("count").over(Window.partitionBy("node"))).alias("rank"), "node"
    )
    bucket_centres = (
        members.withColumn("centre", centrality)
        .groupBy("bucket")
        .agg(F.min("centre").alias("centre"))
    )
    return (
        salted_join(members, bucket_centres, "bucket")
        .groupBy("node")
        .agg(F.min("centre")["node"].alias("centre"))
    )


def _edges_to_centres(
    centres: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return an edge from each node ``a`` to its centre ``b`` if their exact similarity meets the threshold."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, CACHE_BYTES):
            shingle_sets = shingles.shingle_counts(
                pa.concat_arrays([batch["text"], batch["other"]]),
                settings.shingle_words,
            )
            similarities = [
                shingles.weighted_jaccard(shingle_sets, row, row + len(batch))
                for row in range(len(batch))
            ]
            yield batch.select(["node", "centre"]).filter(
                np.array(similarities) >= settings.threshold
            )

    pairs = centres.filter("node != centre")
    centre_counts = pairs.groupBy("centre").count()
    with_texts = salted_join(
        pairs.join(texts, "node"),
        texts.toDF("centre", "other"),
        "centre",
        key_counts=centre_counts,
    )
    return with_texts.mapInArrow(verify_batches, "node LONG, centre LONG").toDF(
        "a", "b"
    )


def _edges_across_components(
    members: DataFrame,
    components: DataFrame,
    centres: DataFrame,
    texts: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    """Return edges between components that share a bucket and are connected by a near-duplicate pair."""

    def compare_blocks(nodes: pa.Table) -> pa.Table:
        shingle_sets = shingles.shingle_counts(
            nodes["text"].combine_chunks(), settings.shingle_words
        )
        edges = list(
            shingles.find_spanning_edges(
                shingle_sets, nodes["component"].to_numpy(), settings.threshold
            )
        )
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    node_blocks = _blocks(centres, texts, settings).join(components, "node", "left")
    node_blocks = stored(
        node_blocks.withColumn("component", coalesce("component", "node")), "blocks"
    )
    members = stored(members.drop("count").join(node_blocks, "node"), "members")
    mixed_buckets = stored(_multi_component_buckets(members), "buckets")
    outside_largest = expr("component != largest.component AS stray")
    candidates = salted_join(
        members, mixed_buckets, "bucket", key_counts=mixed_buckets
    ).select(*members.columns, outside_largest)
    block_pairs = _meetings(
        _prune_large_buckets(
            stored(candidates, "entrants"), mixed_buckets, centres, texts, settings
        ),
        mixed_buckets,
    )
    return (
        block_pairs.join(texts, "node")
        .groupBy("low", "high")
        .applyInArrow(compare_blocks, "a LONG, b LONG")
    )


def _blocks(
    centres: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Assign each ``node`` a ``block`` by hash-partitioning each centre's nodes into about ``block_bytes`` each."""
    node_sizes = centres.join(
        texts.select("node", (length("text") + NODE_BYTES).alias("size")), "node"
    )
    block_counts = node_sizes.groupBy("centre").agg(
        ceil(F.sum("size") / settings.block_bytes).alias("lanes")
    )
    block = xxhash64("centre", pmod(xxhash64("node"), "lanes"))
    return salted_join(centres, block_counts, "centre").select(
        "node", block.alias("block")
    )


def _multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return each ``bucket`` that spans multiple components, with its node ``count`` and ``largest`` component."""
    return (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("count"), F.max(struct("n", "component")).alias("largest")
        )
        .filter("largest.n < count")
    )


def _prune_large_buckets(
    entrants: DataFrame,
    divided: DataFrame,
    centres: DataFrame,
    texts: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    """Prune large buckets with ``_find_candidates`` and put their probe nodes (``seeks``) in separate blocks.

    In all other buckets, every node is a probe.
    """
    block_counts = (
        entrants.filter("stray")
        .groupBy("bucket")
        .agg(count_distinct("block").alias("blocks"))
    )
    large_buckets = stored(block_counts.filter(col("blocks") > CROWD_BLOCKS), "crowded")
    if large_buckets.isEmpty():
        return entrants.withColumn("seeks", lit(True))

    flagged = salted_join(entrants, large_buckets, "bucket", "left", key_counts=divided)
    in_large, in_small = (
        flagged.filter(f"blocks IS {null_check}").drop("blocks")
        for null_check in ("NOT NULL", "NULL")
    )
    candidates = stored(
        _find_candidates(texts.join(in_large, "node", "left_semi"), settings).join(
            centres, "node"
        ),
        "prospects",
    )
    blocks = _blocks(
        candidates.select("node", xxhash64("centre", "seeks").alias("centre")),
        texts,
        settings,
    )
    regrouped = (
        in_large.drop("block")
        .join(candidates.drop("centre"), "node")
        .join(blocks, "node")
    )
    return stored(
        in_small.withColumn("seeks", lit(True)).unionByName(regrouped), "entrants"
    )


def _find_candidates(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each ``node`` that may have a near duplicate in ``texts``, with ``seeks`` marking probe nodes.

    Let ``own`` be the weight of the shingles unique to a text. Its similarity to another text is at most
    ``(total - own) / (total + other_own)``. Both texts of a near-duplicate pair therefore meet the threshold
    with ``(total - own) / total``. The one with the smaller ``own`` also meets it with
    ``(total - own) / (total + own)``, which makes it a probe, so every such pair includes at least one probe.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, settings.block_bytes):
            shingle_sets = shingles.shingle_counts(
                batch["text"], settings.shingle_words
            )
            text_keys = np.repeat(
                batch["holder"].to_numpy(), np.diff(shingle_sets.offsets)
            )
            distinct, first_index, doc_freq = np.unique(
                shingle_sets.elements, return_index=True, return_counts=True
            )
            unique_weight = shingle_sets.weights[first_index] * (doc_freq == 1)
            yield pa.record_batch(
                {
                    "shingle": distinct.view(np.int64),
                    "holder": text_keys[first_index],
                    "own": unique_weight,
                }
            )

    # Rows with the same id form one node, but shingle weights are computed separately for each text.
    keyed_texts = texts.withColumn("holder", xxhash64("node", "text"))
    unique_weights = (
        keyed_texts.mapInArrow(explode_shingles, "shingle LONG, holder LONG, own LONG")
        .groupBy("shingle")
        .agg(
            count("*").alias("n"),
            F.min("holder").alias("holder"),
            F.min("own").alias("own"),
        )
        .filter("n = 1")
        .groupBy("holder")
        .agg(F.sum("own").alias("own"))
    )
    n_shingles = greatest(
        size(words(col("text").cast("string"))) - (settings.shingle_words - 1), lit(1)
    )
    total = col("total")
    unique_weight = coalesce("own", lit(0))
    return (
        keyed_texts.select("node", "holder", n_shingles.alias("total"))
        .join(unique_weights, "holder", "left")
        .filter((total - unique_weight) / total >= settings.threshold)
        .groupBy("node")
        .agg(
            bool_or(
                (total - unique_weight) / (total + unique_weight) >= settings.threshold
            ).alias("seeks")
        )
    )


def _meetings(entrants: DataFrame, divided: DataFrame) -> DataFrame:
    """Return one row per ``node`` and block pair (``low``, ``high``) in which the node must be compared."""
    bucket_blocks = entrants.groupBy("bucket", col("block").alias("other")).agg(
        bool_or("stray").alias("other_stray"), bool_or("seeks").alias("other_seeks")
    )
    return (
        salted_join(entrants, bucket_blocks, "bucket", key_counts=divided)
        .filter("(stray OR other_stray) AND (seeks OR other_seeks)")
        .select(
            "node",
            "component",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
        .distinct()
    )
