"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Identical shingle sets are deduplicated into one *node*, indexed by its coordinate-value pairs.
2. Prefix filtering: nodes that match on enough coordinates must share one of their rarest keys (the
   *prefix*). Most nodes share no prefix key and are pruned; boilerplate is too common to be in one.
3. The remaining nodes are partitioned into bounded *cells* that co-locate likely matches. Each cell
   counts collisions and verifies candidates against the full sets (see `posting_cells`).
4. If a posting list still spans multiple cells and components, its other cells are probed, first by
   one representative of its largest component and then by every node outside that component.

The last probe round covers every pair not yet connected, so candidates are never capped. Pairs are
never materialized, and a component of any size costs about one comparison per member. A node skips
probing if the shingles unique to it among unresolved nodes already rule out a match, as with pages
generated from one template. Runtime is quadratic only when many documents pass that bound but fall
just below the threshold, and that work is distributed across their cells.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.blocks import to_list_array, map_texts, lengths_to_offsets
from bankstrata.llm.posting_cells import link_cells
from bankstrata.llm.selection import select_retained_documents, filter_by_ids
from bankstrata.llm.shingles import (
    compute_match_threshold,
    hash_shingle_sets,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from bankstrata.operators.components import connected_components
from bankstrata.operators.dedup import first_per_key
from bankstrata.operators.joins import join_lookup
from bankstrata.sources.scratch import materialize, materialize_result

# Minimum weight of a node, in shingles, when sizing cells. This also bounds the nodes per cell.
NODE_OVERHEAD = 256

# One filter per round, selecting the nodes that probe an unresolved posting list's other cells.
PROBE_FILTERS = ("node = largest.delegate", "component != largest.component")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    coordinates: int = 64,
    miss_rate: float = 1e-5,
    cell_shingles: int = 250_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least `similarity`.
    `component_id` is the minimum id in the connected component, and that document is marked `kept`.
    Every link is verified against the full sets. The false negative rate is below `miss_rate` for
    pairs exactly at `similarity`, and much lower for more similar pairs.

    Texts that are null or have no words are never linked. Duplicate rows get the same result.
    A row with a null id is linked normally, but is kept only if its component has no non-null id.
    """
    matches = compute_match_threshold(coordinates, similarity, miss_rate)
    threshold = Fraction(similarity).limit_denominator()
    sketches = materialize(_compute_sketches(docs, shingle_words, coordinates))
    distinct_sketches = first_per_key(
        sketches.filter("n_shingles > 0"), ["digest"], [F.asc_nulls_last("doc_id")]
    )
    nodes = materialize(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )
    components = materialize_result(
        partial(
            _find_node_components,
            nodes,
            docs,
            matches,
            threshold,
            shingle_words,
            cell_shingles,
        )
    )
    return _assign_component_ids(sketches, nodes, components)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the lowest-id document of each group, unchanged. Duplicate rows are returned once."""
    return select_retained_documents(docs, find_near_duplicate_groups(docs, **options))


def _compute_sketches(
    docs: DataFrame, shingle_words: int, coordinates: int
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        keys = compute_minhash_signatures(shingle_sets, coordinates).ravel()
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        return [
            sizes,
            hash_shingle_sets(shingle_sets),
            to_list_array(keys, np.arange(len(shingle_sets) + 1) * coordinates),
        ]

    return map_texts(
        docs, sketch_batch, "n_shingles long, digest binary, signature array<long>"
    )


def _find_node_components(
    nodes: DataFrame,
    docs: DataFrame,
    matches: int,
    threshold: Fraction,
    shingle_words: int,
    cell_shingles: int,
) -> DataFrame:
    """Return `(node, component)` for every node that shares a prefix key with another node."""
    link_fn = partial(link_cells, matches=matches, similarity=threshold)
    assigned_nodes = materialize(
        _assign_cells(nodes, _build_prefix_postings(nodes, matches), cell_shingles)
    )
    indexed_nodes = materialize(_with_shingles(assigned_nodes, docs, shingle_words))

    components = assigned_nodes.selectExpr("node", "node AS component")
    initial_entries = indexed_nodes.withColumns(
        {"component": F.col("node"), "visitor": F.lit(False)}
    )
    components = _merge_components(
        components,
        _link_within_cells(initial_entries, partial(link_fn, among_residents=True)),
    )
    postings = assigned_nodes.select(
        "node", "cell", "n_shingles", F.explode("prefix").alias("key")
    )
    unresolved_postings = materialize(_find_unresolved_postings(postings, components))
    # Any missing link is between two unresolved nodes, so only their shingles are shuffled again.
    unresolved_nodes = materialize(
        indexed_nodes.join(unresolved_postings.select("node"), "node", "left_semi")
    )
    pending = _within_reach(unresolved_postings, unresolved_nodes, threshold)
    for probe_filter in PROBE_FILTERS:
        pending = materialize(pending)
        if pending.isEmpty():
            break
        probe_entries = _build_probe_entries(
            unresolved_nodes, components, _visits(pending, probe_filter)
        )
        components = _merge_components(
            components,
            _link_within_cells(probe_entries, partial(link_fn, among_residents=False)),
        )
        pending = _find_unresolved_postings(
            pending.select(*postings.columns, "reach"), components
        )
    return components


def _build_prefix_postings(nodes: DataFrame, matches: int) -> DataFrame:
    """Return `(node, key)` for each node's shared keys, except its `matches - 1` most frequent."""
    postings = nodes.select("node", F.explode("signature").alias("key"))
    shared_keys = materialize(postings.groupBy("key").count().filter("count > 1"))
    keys_by_frequency = F.sort_array(F.collect_list(F.struct("count", "key")))["key"]
    return materialize(
        postings.join(shared_keys, "key")
        .groupBy("node")
        .agg(keys_by_frequency.alias("keys"))
        .filter(F.size("keys") >= matches)
        .select(
            "node",
            F.explode(F.slice("keys", 1, F.size("keys") - matches + 1)).alias("key"),
        )
    )


def _assign_cells(
    nodes: DataFrame, postings: DataFrame, cell_shingles: int
) -> DataFrame:
    """Return the nodes that share a prefix key, with `prefix` and `cell` columns added.

    Nodes are grouped by the minimum node id across their posting lists. Large groups are salted.
    """
    key_stats = postings.groupBy("key").agg(
        F.min("node").alias("head"), F.count("*").alias("size")
    )
    anchored_nodes = materialize(
        join_lookup(postings, key_stats.filter("size > 1"), ["key"], "inner")
        .groupBy("node")
        .agg(F.min("head").alias("anchor"), F.collect_list("key").alias("prefix"))
        .join(nodes, "node")
    )
    total_weight = F.sum(F.greatest("n_shingles", F.lit(NODE_OVERHEAD)))
    cell_counts = anchored_nodes.groupBy("anchor").agg(
        F.ceil(total_weight / cell_shingles).alias("cells")
    )
    cell_id = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), F.col("cells")))
    return (
        join_lookup(anchored_nodes, cell_counts, ["anchor"])
        .withColumn("cell", cell_id)
        .drop("anchor", "cells")
    )


def _with_shingles(
    assigned_nodes: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Add the full shingle sets, recomputed for these few nodes to avoid storing them for all."""

    def shingle_batch(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        return [
            hash_shingle_sets(shingle_sets),
            to_list_array(np.concatenate(shingle_sets).view(np.int64), offsets),
        ]

    candidate_docs = filter_by_ids(docs.select("doc_id", "text"), assigned_nodes)
    doc_shingles = map_texts(
        candidate_docs, shingle_batch, "digest binary, shingles array<long>"
    )
    return assigned_nodes.join(
        first_per_key(doc_shingles, ["digest"], ["doc_id"]).drop("doc_id"), "digest"
    )


def _link_within_cells(entries: DataFrame, link_fn: partial) -> DataFrame:
    return (
        entries.select(
            "cell", "visitor", "component", "prefix", "signature", "shingles"
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "visitor", "component")
        .mapInArrow(lambda batches: link_fn(batches), "a long, b long")
    )


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge linked components and return each node's updated `component`."""
    component_mapping = connected_components(links).toDF("component", "united")
    joined = components.join(component_mapping, "component", "left")
    return materialize(
        joined.selectExpr("node", "coalesce(united, component) AS component")
    )


def _find_unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the postings whose posting list spans multiple cells and components.

    Adds each node's `component`, and its posting list's `largest` component and `smallest` set size.
    """
    component_postings = postings.join(components, "node")
    key_stats = (
        component_postings.groupBy("key", "component")
        .agg(
            F.count("*").alias("size"),
            F.min("node").alias("delegate"),
            F.min("n_shingles").alias("smallest"),
            F.min("cell").alias("low"),
            F.max("cell").alias("high"),
        )
        .groupBy("key")
        .agg(
            F.max(F.struct("size", "component", "delegate")).alias("largest"),
            F.min("smallest").alias("smallest"),
            F.expr("count(*) > 1 AND min(low) < max(high)").alias("unsettled"),
        )
    )
    return join_lookup(
        component_postings,
        key_stats.filter("unsettled").drop("unsettled"),
        ["key"],
        "inner",
    )


def _within_reach(
    unsettled: DataFrame, contested: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add `reach`, the maximum set size a node can match, and prune postings that cannot match.

    Two sets match if `overlap * (1 + threshold) >= threshold * (size + other size)`. A shingle that
    occurs in only one of the unresolved nodes (`contested`) cannot contribute to the overlap.
    """
    unique_shingle_counts = (
        contested.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("node")
        .count()
    )
    factor = 1 + 1 / threshold
    max_total_size = f"(n_shingles - zeroifnull(count)) * {factor.numerator} div {factor.denominator}"
    return (
        unsettled.join(unique_shingle_counts, "node", "left")
        .withColumn("reach", F.expr(f"{max_total_size} - n_shingles"))
        .filter("reach >= smallest")
        .drop("count", "smallest")
    )


def _visits(unsettled: DataFrame, travellers: str) -> DataFrame:
    """Return `(node, host)` for each other cell where a node's posting lists may hold a new match.

    `travellers` is the SQL predicate that selects the probing nodes.
    """
    cell_stats = unsettled.groupBy("key", F.col("cell").alias("host")).agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.min("n_shingles").alias("host_size"),
        F.max("reach").alias("host_reach"),
    )
    return materialize(
        join_lookup(unsettled.filter(travellers), cell_stats, ["key"], "inner")
        .filter("host != cell AND (low != component OR high != component)")
        .filter("host_size <= reach AND n_shingles <= host_reach")
        .select("node", "host")
        .distinct()
    )


def _build_probe_entries(
    indexed_nodes: DataFrame, components: DataFrame, probe_targets: DataFrame
) -> DataFrame:
    """Build cell entries for the probing nodes and for the nodes indexed in their target cells."""
    probe_side = probe_targets.selectExpr("node", "host AS cell", "true AS visitor")
    indexed_entries = indexed_nodes.selectExpr("node", "cell", "false AS visitor")
    build_side = indexed_entries.join(
        probe_side.select("cell").distinct(), "cell", "left_semi"
    )
    return probe_side.unionByName(build_side).join(
        components.join(indexed_nodes.drop("cell"), "node"), "node"
    )


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each component with its minimum `doc_id` and propagate it to identical shingle sets."""
    members = components.join(nodes.select("node", "doc_id"), "node")
    component_labels = members.groupBy("component").agg(F.min("doc_id").alias("name"))
    digest_labels = nodes.join(
        join_lookup(components, component_labels, ["component"]), "node", "left"
    ).select("digest", F.coalesce("name", "doc_id").alias("name"))
    return (
        join_lookup(sketches.drop("signature"), digest_labels, ["digest"])
        .select(
            "doc_id", "n_shingles", F.coalesce("name", "doc_id").alias("component_id")
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )
