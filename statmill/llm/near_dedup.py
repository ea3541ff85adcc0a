"""Near-duplicate clustering using fast similarity sketches, LSH banding, and exact verification.

Documents that share a band of their sketches form a bucket. A bucket may hold a third of the
corpus, so its candidate pairs are never enumerated. Instead:

1. Documents with identical shingle sets are linked directly, and one representative is banded.
2. Each document is verified against the single bucket leader it shares the most bands with. This
   resolves typical duplicate groups of any size in linear time.
3. A bucket that still spans several components is unresolved. Its documents are regrouped by
   prefix filtering on their rarest shingles, which similar sets must share and which exclude
   boilerplate. Each resulting cluster is compared exactly, in tiles of bounded size, skipping pairs
   within its largest component. A sparse cluster made of chained short posting lists, typical of
   templated pages, is compared one posting list at a time.

Every edge is verified on the full sets, and an edge is missed only if its pair shares no band.
Aggregates are materialized before they are joined back to their rows: adaptive query execution can
split a skewed join key only if neither side reuses its existing partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill.llm import sketching
from statmill.llm.components import connected_components
from statmill.llm.corpus import document_id, select_id_and_text, get_shuffle_partitions
from statmill.llm.memory import on_one_heap
from statmill.llm.words import (
    build_binary_array,
    build_list_array,
    sizes_to_offsets,
    iter_text_blocks,
)
from statmill.operators.joins import broadcast_if_small
from statmill.storage.scratch import Materializer, materialize, scratch_steps

_EDGE_SCHEMA = "one bigint, other bigint"
_TILE_KEY = ("cluster", "left", "right")
# A tile compares two blocks. Each has about this many shingles, and at most about 512 documents.
_BLOCK_SHINGLES = 2**18
_MIN_WEIGHT = _BLOCK_SHINGLES // 512


@dataclass(frozen=True)
class Similarity:
    """Shingling, Jaccard threshold and LSH settings for near-duplicate detection.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`%. The default bands miss a pair at exactly 80% about 5 times in a million, and
    one at 85% about 6 times in a billion. Lower thresholds need more bands or fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6


def near_duplicate_classes(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id and kept per input row.

    `component_id` is the smallest doc_id in the row's connected component, and `kept` is true if it
    equals the row's doc_id. Text is split on ASCII whitespace, with A to Z lowercased. A text
    shorter than `shingle_words` yields one shingle. Null and blank texts yield none, match nothing
    and are kept, as are rows with a null id. Rows that share an id are treated as versions of one
    document and get the same component. Empty input returns no rows, and other columns are ignored.
    Long texts are not truncated, and a shingle set takes eight bytes per word wherever it is compared.
    """
    with scratch_steps(documents.sparkSession) as checkpoint:
        texts = select_id_and_text(documents)
        sketches = checkpoint(_compute_sketches(texts, similarity))
        components = _find_components(texts, sketches, similarity, checkpoint)
        classes = sketches.join(
            components, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return materialize(classes.withColumn("kept", is_kept))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` keeps, with all columns unchanged."""
    duplicate_ids = (
        near_duplicate_classes(documents, similarity)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    rows = documents.select(document_id().alias("doc_id"), F.struct("*").alias("row"))
    return rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        "row.*"
    )


def _find_components(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
    checkpoint: Materializer,
) -> DataFrame:
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = checkpoint(
        valid_sketches.groupBy("digest").agg(F.min("doc_id").alias("first"))
    )
    with_representative = checkpoint(
        valid_sketches.join(representatives, "digest").select(
            "doc_id", "first", "bands"
        )
    )
    duplicate_edges = with_representative.select("doc_id", "first")

    doc_buckets = with_representative.filter("doc_id = first").select(
        "doc_id", F.explode("bands").alias("bucket")
    )
    bucket_sizes = checkpoint(doc_buckets.groupBy("bucket").count().filter("count > 1"))
    members = doc_buckets.join(bucket_sizes, "bucket")
    members = checkpoint(
        members.withColumn(
            "standing", F.sum("count").over(Window.partitionBy("doc_id"))
        )
    )
    candidate_ids = broadcast_if_small(checkpoint(members.select("doc_id").distinct()))
    shingle_sets = checkpoint(
        _with_shingle_sets(texts.join(candidate_ids, "doc_id", "left_semi"), similarity)
    )

    leader_edges = _find_leader_edges(members, shingle_sets, similarity, checkpoint)
    components = connected_components(duplicate_edges.union(leader_edges), checkpoint)
    unresolved = checkpoint(_find_unresolved_documents(members, components, checkpoint))
    if unresolved.isEmpty():
        return components
    exact_edges = _find_exact_edges(
        shingle_sets.join(broadcast_if_small(unresolved), "doc_id"),
        similarity,
        checkpoint,
    )
    return connected_components(components.union(exact_edges), checkpoint)


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    @on_one_heap
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = sketching.shingle_sets(
                block["text"], similarity.shingle_words
            )
            sketches = sketching.fast_sketches(
                *shingle_sets, similarity.bands * similarity.band_rows
            )
            band_keys = sketching.band_keys(sketches, similarity.band_rows)
            row_offsets = np.arange(len(block) + 1)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": np.diff(shingle_sets[1]),
                    "digest": build_binary_array(
                        16 * row_offsets, sketching.compute_set_digests(*shingle_sets)
                    ),
                    "bands": build_list_array(
                        similarity.bands * row_offsets, band_keys.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>",
    )


def _with_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute shingle sets. They are larger than their texts, so only candidates get them."""

    @on_one_heap
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, offsets = sketching.shingle_sets(
                block["text"], similarity.shingle_words
            )
            shingles = build_list_array(offsets, hashes.view(np.int64))
            yield pa.record_batch({"doc_id": block["doc_id"], "shingles": shingles})

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def _find_leader_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    checkpoint: Materializer,
) -> DataFrame:
    """Return verified edges from documents to the bucket leader they share the most bands with.

    A bucket's leader is the member with the largest total bucket size, which among edited copies
    is typically the original.
    """
    leader = F.max_by("doc_id", F.struct("standing", F.bitwise_not("doc_id")))
    leaders = checkpoint(members.groupBy("bucket").agg(leader.alias("leader")))
    followers = members.join(leaders, "bucket").filter("doc_id != leader")
    shared_band_counts = followers.groupBy("doc_id", "leader").count()
    closest_leader = F.max_by("leader", F.struct("count", F.bitwise_not("leader")))
    pairs = shared_band_counts.groupBy("doc_id").agg(closest_leader.alias("leader"))
    pairs_with_shingles = pairs.join(
        shingle_sets.toDF("leader", "theirs"), "leader"
    ).join(shingle_sets, "doc_id")
    overlaps = pairs_with_shingles.select(
        "doc_id",
        "leader",
        F.size(F.array_intersect("shingles", "theirs")).cast("bigint").alias("shared"),
        (F.size("shingles").cast("bigint") + F.size("theirs")).alias("total"),
    )
    is_similar = (100 + similarity.percent) * F.col(
        "shared"
    ) >= similarity.percent * F.col("total")
    return overlaps.filter(is_similar).select("doc_id", "leader")


def _find_unresolved_documents(
    members: DataFrame, components: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return doc_id and component for documents in buckets that span several components."""
    labeled_members = members.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    unresolved = labeled_members.join(
        checkpoint(_find_cross_component_keys(labeled_members, "bucket")), "bucket"
    )
    return unresolved.select("doc_id", "component").distinct()


def _find_cross_component_keys(
    df: DataFrame, key: str, condition: Column | bool = True
) -> DataFrame:
    """Return the keys that span several components and have a row matching `condition`.

    `hub` is the smallest component id for each key.
    """
    is_candidate = (F.min("component") < F.max("component")) & F.bool_or(
        F.lit(condition)
    )
    keys = df.groupBy(key).agg(
        F.min("component").alias("hub"), is_candidate.alias("is_wanted")
    )
    return keys.filter("is_wanted").drop("is_wanted")


def _find_exact_edges(
    unresolved: DataFrame, similarity: Similarity, checkpoint: Materializer
) -> DataFrame:
    """Return enough edges between components to connect all similar unresolved documents."""
    prefixes = checkpoint(_select_prefix_shingles(unresolved, similarity, checkpoint))
    postings = prefixes.join(
        checkpoint(_find_cross_component_keys(prefixes, "shingle", F.col("is_early"))),
        "shingle",
    )
    clustered = unresolved.join(
        checkpoint(_build_candidate_clusters(postings, checkpoint)), "doc_id"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        sides = [
            tile.filter(tile[side]).combine_chunks() for side in ("is_left", "is_right")
        ]
        left, right = (_extract_shingle_sets(side) for side in sides)
        size_sums = np.add.outer(np.diff(left[1]), np.diff(right[1]))
        is_similar = sketching.is_similar(
            sketching.intersection_sizes(left, right), size_sums, similarity.percent
        )
        endpoints = (
            side["component"].to_numpy()[indices]
            for side, indices in zip(sides, np.nonzero(is_similar))
        )
        edges = sketching.spanning_forest(*(nodes.tolist() for nodes in endpoints))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    # Repartition, or Spark would reuse the partitioning by cluster and run all its tiles in one task.
    tiles = _assign_tiles(checkpoint(clustered), checkpoint).repartition(
        get_shuffle_partitions(unresolved), *_TILE_KEY
    )
    return tiles.groupBy(*_TILE_KEY).applyInArrow(compare_tile, _EDGE_SCHEMA)


def _build_candidate_clusters(
    postings: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Assign documents to candidate clusters, returning doc_id, `cluster` and `party`.

    A `party` is a group whose members need not be compared with each other. Similar documents that
    are not yet connected share at least one cluster in which their `party` differs.

    Each shingle has a posting list, and lists connected by shared components form a `family`. A
    dense family becomes one cluster, since its lists would repeat the same documents. In a sparse
    family each list is a cluster, and its rows without `is_early` form one party. The strategy that
    replicates fewer shingles across tiles is chosen; neither misses an edge.
    """

    def estimate_replication_cost(weight: Column, other_weight: Column) -> Column:
        return weight.cast("double") * F.ceil(other_weight / _BLOCK_SHINGLES)

    hub_edges = checkpoint(
        postings.select("doc_id", "weight", "component", "hub").distinct()
    )
    families = connected_components(hub_edges.select("component", "hub"), checkpoint)
    members = (
        hub_edges.drop("hub")
        .distinct()
        .join(families.toDF("component", "family"), "component")
    )
    members = checkpoint(members)
    component_weights = members.groupBy("family", "component").agg(
        F.sum("weight").alias("weight")
    )
    single_cluster_cost = estimate_replication_cost(
        F.sum("weight"), F.sum("weight") - F.max("weight")
    ).alias("as_one")

    posting_lists = postings.groupBy("shingle", "hub").agg(
        F.sum("weight").alias("weight"),
        F.sum(F.when(F.col("is_early"), F.col("weight"))).alias("early"),
        F.sum(F.xxhash64("doc_id", "is_early").cast("decimal(28,0)")).alias("holders"),
    )
    unique_lists = posting_lists.groupBy(*posting_lists.drop("shingle").columns).agg(
        F.min("shingle").alias("shingle")
    )
    family_lists = checkpoint(unique_lists.join(families.toDF("hub", "family"), "hub"))
    per_list_cost = F.sum(
        estimate_replication_cost(F.col("weight"), F.col("early"))
    ).alias("as_lists")
    costs = component_weights.groupBy("family").agg(single_cluster_cost)
    costs = costs.join(family_lists.groupBy("family").agg(per_list_cost), "family")
    sparse_families = broadcast_if_small(
        checkpoint(costs.filter("as_lists < as_one").select("family"))
    )

    dense_clusters = members.join(sparse_families, "family", "left_anti").select(
        "doc_id", "family", "component"
    )
    sparse_lists = checkpoint(family_lists.join(sparse_families, "family", "left_semi"))
    group_id = F.when(F.col("is_early"), F.col("component"))
    sparse_clusters = postings.join(sparse_lists, "shingle", "left_semi").select(
        "doc_id", "shingle", group_id
    )
    return (
        dense_clusters.union(sparse_clusters)
        .toDF("doc_id", "cluster", "party")
        .distinct()
    )


def _select_prefix_shingles(
    documents: DataFrame, similarity: Similarity, checkpoint: Materializer
) -> DataFrame:
    """Return each set's prefix in global frequency order, sized so similar sets' prefixes overlap.

    Shingles unique to one document sort first and match nothing, so they only count toward the
    prefix length. The smaller of two similar sets shares more than `percent`% of its shingles, so
    their first common shingle falls within a shorter prefix of it, which `is_early` flags.
    """
    size = F.size("shingles").cast("bigint")
    percent = similarity.percent
    set_columns = {"version": F.xxhash64("shingles"), "size": size}
    doc_keys = ["doc_id", "component", *set_columns]
    postings = documents.withColumns(set_columns).select(
        *doc_keys, F.explode("shingles").alias("shingle")
    )
    frequencies = checkpoint(postings.groupBy("shingle").count().filter("count > 1"))
    shared_by_doc = postings.join(frequencies, "shingle").groupBy(*doc_keys)
    sorted_shingles = shared_by_doc.agg(
        F.sort_array(F.collect_set(F.struct("count", "shingle"))).alias("ordered")
    )

    def prefix_length(numerator: int, denominator: int) -> Column:
        min_overlap = F.ceil(F.col("size") * numerator / denominator)
        return F.greatest(F.col("n_shared") - min_overlap + 1, F.lit(0)).cast("int")

    prefix = F.slice("ordered.shingle", 1, prefix_length(percent, 100))
    prefix_shingles = sorted_shingles.withColumn("n_shared", F.size("ordered")).select(
        *doc_keys, "n_shared", F.posexplode(prefix).alias("place", "shingle")
    )
    in_short_prefix = (
        F.col("place") < prefix_length(2 * percent, 100 + percent)
    ).alias("is_early")
    return prefix_shingles.select(
        "doc_id",
        "component",
        _document_weight(F.col("size")),
        "shingle",
        in_short_prefix,
    )


def _document_weight(n_shingles: Column) -> Column:
    return F.greatest(n_shingles, F.lit(_MIN_WEIGHT)).alias("weight")


def _assign_tiles(clustered: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Hash-partition each cluster into blocks, and replicate each document to its block's tiles.

    The largest `party` gets dedicated blocks with negative ids. They are compared with the
    other blocks but not with each other.
    """
    weight = F.sum(_document_weight(F.size("shingles"))).alias("weight")
    group_weights = clustered.groupBy("cluster", "party").agg(weight)
    block_counts = group_weights.groupBy("cluster").agg(
        F.max(F.struct("weight", "party"))["party"].alias("largest"),
        F.ceil(F.max("weight") / _BLOCK_SHINGLES).alias("n_own"),
        F.ceil((F.sum("weight") - F.max("weight")) / _BLOCK_SHINGLES).alias("n_rest"),
    )
    doc_hash = F.xxhash64("doc_id")
    in_largest_group = F.col("party").eqNullSafe(F.col("largest"))
    block = F.when(in_largest_group, -1 - F.pmod(doc_hash, "n_own")).otherwise(
        F.pmod(doc_hash, "n_rest")
    )
    partner_blocks = F.sequence(
        F.when(in_largest_group, 0).otherwise(-F.col("n_own")), F.col("n_rest") - 1
    )
    replicated = clustered.join(checkpoint(block_counts), "cluster").select(
        "cluster",
        "component",
        "shingles",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    return replicated.select(
        "cluster",
        "component",
        "shingles",
        F.least("block", "partner").alias("left"),
        F.greatest("block", "partner").alias("right"),
        (F.col("block") <= F.col("partner")).alias("is_left"),
        (F.col("block") >= F.col("partner")).alias("is_right"),
    )


def _extract_shingle_sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shingles = table["shingles"].combine_chunks()
    return shingles.flatten().to_numpy(), sizes_to_offsets(
        shingles.value_lengths().to_numpy()
    )
