"""Near-duplicate clustering with one-permutation MinHash, LSH banding and star-graph candidate edges.

Documents with identical shingle sets are collapsed into one node. The members of each bucket are then
compared with a single centre, so the number of candidate pairs is linear in the bucket size, not quadratic.
A star can miss an edge between two non-centre members, so buckets that still span several components get
another pass: members that provably cannot add an edge are pruned, and new centres are chosen from the rest.
Any members still unresolved are paired by prefix filtering on their rarest shingles. This guarantees that
any two similar documents that share a bucket end up in the same connected component.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.once import with_columns_no_pushdown
from surgecast.lake.folders import materialize, staged
from surgecast.llm.columns import row_key, text_or_empty
from surgecast.llm.components import connected_components
from surgecast.llm.groups import deduplicate_by_key, with_group_aggregates
from surgecast.llm.minhash import band_keys, shingle_sets
from surgecast.llm.ragged import Ragged
from surgecast.llm.tasks import map_texts, clean_up_shuffle_files

_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
_COMPONENT_RANGE_AGGS = {
    "lowest": (F.min, "component"),
    "highest": (F.max, "component"),
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    With the default bands, the probability that a pair shares no bucket is three in a million at exactly 80%
    similarity, and under one in a hundred million at 85%. A lower ``percent`` needs more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 5

    def allows(self, common: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets of the given sizes that share ``common`` shingles meet the Jaccard threshold."""
        return 100 * common >= self.percent * (size + other_size - common)


def _sketch_batch(batch: pa.RecordBatch, similarity: SimilarityConfig) -> list:
    sets = shingle_sets(batch["text"], similarity.shingle_words)
    buckets = band_keys(sets, similarity.bands, similarity.band_size)
    return [
        batch["key"],
        sets.lengths,
        list(map(xxhash.xxh3_128_digest, sets)),
        buckets.to_lists(),
    ]


def _shingle_batch(batch: pa.RecordBatch, similarity: SimilarityConfig) -> list:
    sets = shingle_sets(batch["text"], similarity.shingle_words)
    return [batch["node"], Ragged(sets.values.view(np.int64), sets.offsets).to_lists()]


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's unique ``number``, LSH buckets and ``node``.

    ``node`` is the smallest ``number`` among rows with the same shingle set. Empty sets are never merged.
    """
    schema = f"{_KEY_SCHEMA}, n_shingles long, set_digest binary, buckets array<long>"
    sketches = map_texts(texts, partial(_sketch_batch, similarity=similarity), schema)
    with staged(
        sketches.withColumn("number", F.monotonically_increasing_id()), "sketches"
    ) as numbered:
        merged = with_group_aggregates(
            numbered, "set_digest", "number", {"node": (F.min, "number")}
        )
        node = F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("number"))
        return materialize(merged.withColumn("node", node).drop("set_digest"), "nodes")


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the initial ``centre`` for buckets with more than one member."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    range_aggs = {"centre": (F.min, "node"), "last": (F.max, "node")}
    return with_group_aggregates(
        members, "bucket", "node", range_aggs, having=F.col("centre") < F.col("last")
    ).drop("last")


def _confirmed(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate ``(node, centre)`` pairs whose full shingle sets meet the similarity threshold."""
    pairs = (
        candidates.filter(F.col("node") != F.col("centre"))
        .select("node", "centre")
        .distinct()
    )
    joined = pairs.join(sets.toDF("centre", "centre_shingles"), "centre").join(
        sets, "node"
    )
    overlaps = with_columns_no_pushdown(
        joined,
        common=F.size(F.array_intersect("shingles", "centre_shingles")).cast("long"),
    )
    is_similar = similarity.allows(
        F.col("common"), F.size("shingles"), F.size("centre_shingles")
    )
    return overlaps.filter(is_similar).select("node", "centre")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_cross_component(
    rows: DataFrame, key: str, **extra_aggs: tuple
) -> DataFrame:
    """Keep the rows whose key occurs in more than one component."""
    spans_components = F.col("lowest") < F.col("highest")
    return with_group_aggregates(
        rows, key, "node", _COMPONENT_RANGE_AGGS | extra_aggs, having=spans_components
    ).drop(*_COMPONENT_RANGE_AGGS)


def _explode_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    nodes = sets.join(members.select("node", "component").distinct(), "node")
    return nodes.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )


def _find_unresolved_members(
    star_edges: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the non-centre members that could still connect components within their bucket.

    A node's overlap with another component is bounded by how many of its shingles occur outside its own.
    If that bound misses the threshold even against the smallest set in the bucket, the node is pruned from
    the bucket. This eliminates large buckets of documents that only share a passage.
    """
    non_centres = _with_component(
        star_edges.filter(F.col("node") != F.col("centre")).select("bucket", "node"),
        components,
    )
    with staged(_filter_cross_component(non_centres, "bucket"), "members") as members:
        shingles = _explode_shingles(members, sets)
        overlaps = (
            _filter_cross_component(shingles, "shingle")
            .groupBy("node", "size")
            .agg(F.count("*").alias("shared"))
        )
        size, shared = F.col("size"), F.col("shared")
        # The join yields one row per node and band. Stage it because the next step reads it twice.
        with staged(
            members.join(
                overlaps.filter(similarity.allows(shared, size, shared)), "node"
            ),
            "overlaps",
        ) as candidates:
            remaining = _filter_cross_component(
                candidates, "bucket", smallest=(F.min, "size")
            )
            eligible = remaining.filter(
                similarity.allows(shared, size, F.col("smallest"))
            )
            return materialize(
                eligible.select(
                    "bucket", "node", "component", (size - shared).alias("private")
                ),
                "unsettled",
            )


def _recentre_stars(members: DataFrame) -> DataFrame:
    """Centre each bucket on the member with the fewest unshared shingles, which is most likely the original."""
    ranked = with_group_aggregates(
        members, "bucket", "node", {"typical": (F.min, F.struct("private", "node"))}
    )
    return ranked.select("bucket", "node", F.col("typical.node").alias("centre"))


def _select_prefix_shingles(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select the shingles that could be the rarest one a member shares with a similar set in another component.

    A shingle's ``reach`` counts that shingle and the more frequent ones in the set, so it is an upper bound
    on the overlap of two sets whose rarest common shingle it is. Text shared by many near-duplicates is
    therefore pruned, except in documents where that text alone is enough to meet the threshold.
    """
    shared = _filter_cross_component(
        _explode_shingles(members, sets), "shingle", holders=(F.sum, F.lit(1))
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    ranked = shared.withColumn(
        "reach", F.row_number().over(frequency_window).cast("long")
    )
    size, max_overlap = F.col("size"), F.col("reach")
    with staged(
        ranked.filter(similarity.allows(max_overlap, size, max_overlap)), "prefixes"
    ) as prefixes:
        remaining = _filter_cross_component(
            prefixes, "shingle", smallest=(F.min, "size")
        )
        eligible = remaining.filter(
            similarity.allows(max_overlap, size, F.col("smallest"))
        )
        return materialize(
            eligible.select("shingle", "node", "component", "size", "reach"), "rarest"
        )


def _find_pairs_by_prefix_filter(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate all remaining candidate pairs by joining on prefix shingles.

    For each shingle, nodes outside its largest component are paired with the nodes of every other component.
    """
    prefixes = _select_prefix_shingles(members, sets, similarity)
    component_sizes = prefixes.groupBy("shingle", "component").count()
    largest = component_sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "component")).component.alias("component")
    )
    outside_largest = prefixes.join(
        largest, ["shingle", "component"], "left_anti"
    ).select(prefixes.columns)
    joined = prefixes.join(
        outside_largest.toDF("shingle", "centre", "own", "centre_size", "centre_reach"),
        "shingle",
    )
    may_match = similarity.allows(
        F.least("reach", "centre_reach"), F.col("size"), F.col("centre_size")
    )
    pairs = joined.filter((F.col("component") != F.col("own")) & may_match)
    return pairs.select(
        F.greatest("node", "centre").alias("node"),
        F.least("node", "centre").alias("centre"),
    )


def _compute_components(
    star_edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    components = connected_components(_confirmed(star_edges, sets, similarity))
    find_remaining_pairs = partial(
        _find_pairs_by_prefix_filter, sets=sets, similarity=similarity
    )
    for generate_candidates in (_recentre_stars, find_remaining_pairs):
        clean_up_shuffle_files(star_edges.sparkSession)
        members = _find_unresolved_members(star_edges, components, sets, similarity)
        if members.isEmpty():
            break
        star_edges = materialize(generate_candidates(members), "stars")
        components = connected_components(
            components.union(_confirmed(star_edges, sets, similarity))
        )
    return components


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper`` (the key with the smallest id in its component)."""
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    sketches = _compute_sketches(texts, similarity)
    nodes = sketches.filter(
        (F.col("number") == F.col("node")) & (F.col("n_shingles") > 0)
    )
    with staged(_find_candidate_buckets(nodes), "stars") as star_edges:
        clean_up_shuffle_files(docs.sparkSession)
        # Full shingle sets are as large as the texts, so build them only for nodes that share a bucket.
        candidates = texts.join(
            nodes.join(star_edges, "node", "left_semi").select("key", "node"), "key"
        ).dropDuplicates(["key"])
        shingled = map_texts(
            candidates,
            partial(_shingle_batch, similarity=similarity),
            "node long, shingles array<long>",
        )
        with staged(shingled, "shingles") as sets:
            clean_up_shuffle_files(docs.sparkSession)
            components = _compute_components(star_edges, sets, similarity)
    rows = _with_component(sketches.drop("buckets"), components)
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    grouped = with_group_aggregates(
        rows, "component", "number", {"first": (F.min, sort_key)}
    )
    return grouped.select("key", "n_shingles", F.col("first.key").alias("keeper"))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are.
    Every edge is verified against the full sets of 64-bit shingle hashes. Null, empty and blank texts never
    match, and long texts are not truncated. Duplicate rows get the same result. Empty input returns an empty
    result, and other columns are ignored.
    """
    clusters = _cluster_documents(docs, similarity).select(
        "key.doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id")
    )
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`find_near_duplicates` cluster, even if rows are duplicated."""
    canonical_keys = (
        _cluster_documents(docs, similarity)
        .filter(F.col("key") == F.col("keeper"))
        .select("key")
    )
    return deduplicate_by_key(docs, row_key(), canonical_keys)
