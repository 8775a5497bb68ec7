"""Near-duplicate detection: a self-join of documents on word-shingle Jaccard similarity, with Bayesian pruning.

Identical texts are deduplicated before the join. MinHash LSH assigns the distinct texts to buckets, and large buckets
are split into tiles that together cover every pair. Each tile compares additional MinHash values incrementally and
prunes a pair once it is very unlikely to reach the threshold. Only then are the texts joined back in to verify the
remaining candidates exactly. Pairs are never materialized as rows: a task emits one row per text, with its link count
and one text it is connected to.

An oversized bucket of near duplicates would still take quadratic work, so its texts are first assigned to a ``group``
whose internal pairs can be skipped. For link counting, a group is a clique of texts so close to a pivot that all must
be linked; for deduplication, it is a known connected component. Only the texts outside a bucket's largest group are
then compared with all the others.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.batches import (
    binary_array,
    flatten_bytes,
    group_offsets,
    slice_batches,
    slice_batches_by_group,
)
from bidloom.llm.columns import doc_id, indexes, or_empty, sha256
from bidloom.llm.minhash import (
    SimilarityConfig,
    jaccard,
    component_roots,
    shingle,
    signatures,
    filter_candidate_pairs,
)
from bidloom.llm.storage import settle
from bidloom.operators.graph import connected_components
from bidloom.operators.joins import lookup_join

TILE = ["band", "bucket", "low", "high"]
# Within a tile, texts connected by candidate pairs are verified together.
CLUSTER = [*TILE, "first_node"]
CARRIED = [*TILE, "node", "digest", "copies"]
SHINGLES_PER_BLOCK = 1 << 19


def link_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 768,
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links)`` for every document.

    Two rows are linked if the Jaccard similarity of their shingle sets reaches the threshold. ``n_links`` counts the
    other rows that a row is linked to, including exact duplicates, and ``class_id`` is the smallest id in its connected
    component. A text shorter than the shingle size is a single shingle, so all null, empty and blank texts are linked
    to each other and to nothing else. A tile pairs two blocks of up to roughly ``block_size`` texts each; the block
    size does not affect the result.
    """
    rows = _texts(docs)
    nodes = _distinct_texts(rows, similarity)
    links = _count_links(rows, nodes, similarity, block_size)
    link_counts = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    classes = _duplicate_classes(nodes, connected_components(links)).join(
        link_counts, "node", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    classes = classes.select(
        "digest", F.col("keeper.doc_id").alias("class_id"), n_links.alias("n_links")
    )
    return lookup_join(rows.drop("text"), classes, "digest").select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 768,
) -> DataFrame:
    """Keep one full row per :func:`link_documents` class, choosing the smallest id (nulls last)."""
    rows = _texts(docs)
    nodes = _distinct_texts(rows, similarity)
    classes = _duplicate_classes(
        nodes, _find_components(rows, nodes, similarity, block_size)
    )
    canonical_keys = classes.where("digest = keeper.digest").select("keeper")
    keyed_docs = docs.select(
        F.struct(doc_id(), _digest()).alias("keeper"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["keeper"])
        .join(canonical_keys, "keeper", "left_semi")
        .select("row.*")
    )


def _digest() -> Column:
    return sha256(or_empty()).alias("digest")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), _digest(), or_empty().alias("text"))


def _distinct_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's band ``keys``, MinHash ``values``, ``copies``, smallest id and generated ``node`` id.

    Each text starts in its own ``group``.
    """
    if not (0 < similarity.threshold <= 1 and 0 < similarity.tolerance < 1):
        raise ValueError("the threshold must lie in (0, 1] and the tolerance in (0, 1)")
    schema = (
        "doc_id long, digest binary, shingles long, keys array<long>, values binary"
    )
    doc_signatures = rows.mapInArrow(
        partial(_compute_signatures, similarity=similarity), schema
    )
    texts = doc_signatures.groupBy("digest", "shingles", "keys", "values")
    texts = texts.agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    nodes = settle(
        texts.withColumn("node", F.monotonically_increasing_id()), "signatures"
    )
    return nodes.withColumn("group", F.col("node"))


def _duplicate_classes(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(node, digest, copies, keeper)`` for each distinct text.

    ``keeper`` holds the id and digest of the canonical document of its class.
    """
    doc_key = F.struct("doc_id", "digest")
    linked = settle(
        nodes.select("node", "digest", "doc_id").join(components, "node"), "linked"
    )
    canonical_keys = linked.groupBy("component").agg(
        F.min_by(doc_key, F.struct(F.isnull("doc_id"), doc_key)).alias("keeper")
    )
    linked = lookup_join(linked, canonical_keys, "component").select("node", "keeper")
    canonical_key = F.coalesce("keeper", doc_key).alias("keeper")
    return nodes.join(linked, "node", "left").select(
        "node", "digest", "copies", canonical_key
    )


def _count_links(
    rows: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return ``(src, dst, links)`` edges that span every class.

    Summing ``links`` by ``src`` gives each text's number of links to rows with a different text.
    """
    buckets = settle(_shared_buckets(nodes, block_size), "buckets")
    oversized_buckets = buckets.where("blocks > 1")
    if oversized_buckets.isEmpty():
        return _links(_diagonal_tiles(nodes, buckets), rows, similarity)
    cliques = _find_cliques(rows, nodes, oversized_buckets, similarity, block_size)
    nodes = _update_groups(nodes, cliques.drop("copies"))
    tiles = _diagonal_tiles(nodes, buckets.where("blocks = 1")).union(
        _non_core_tiles(nodes, oversized_buckets, block_size)
    )
    clique_sizes = cliques.groupBy("group").agg(F.sum("copies").alias("size"))
    implied_links = lookup_join(cliques, clique_sizes, "group").select(
        "node", "group", F.col("size") - F.col("copies")
    )
    return _links(tiles, rows, similarity).union(implied_links)


def _find_cliques(
    rows: DataFrame,
    nodes: DataFrame,
    oversized_buckets: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return ``(node, group, copies)`` for texts in oversized buckets within half the maximum distance of a pivot.

    Jaccard distance obeys the triangle inequality, so any two texts in a group are linked. Each text is tested against
    only one pivot.
    """
    pivot_keys = (
        lookup_join(_explode_bands(nodes), oversized_buckets, "bucket")
        .groupBy("node")
        .agg(F.array(F.min("pivot")).alias("keys"))
    )
    star_nodes = settle(nodes.drop("keys").join(pivot_keys, "node"), "stars")
    # The pivot gets its own block, numbered after the others.
    is_pivot = F.col("node") == F.col("pivot")
    num_blocks = F.col("blocks")
    members = _bucket_members(star_nodes, _shared_buckets(star_nodes, block_size))
    members = members.withColumn(
        "block", F.when(is_pivot, num_blocks).otherwise(_assign_block("blocks"))
    )
    tiles = _assign_tiles(
        members, F.when(is_pivot, indexes(num_blocks)).otherwise(F.array(num_blocks))
    )
    pivot_links = _links(
        tiles, rows, similarity._replace(threshold=(1 + similarity.threshold) / 2)
    )
    groups = pivot_links.select(
        F.col("src").alias("node"), F.col("dst").alias("group")
    ).distinct()
    return settle(groups.join(star_nodes.select("node", "copies"), "node"), "cliques")


def _find_components(
    rows: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return ``(node, component)`` for the full link graph, computing as few links as possible."""
    buckets = settle(_shared_buckets(nodes, block_size), "buckets")
    oversized_buckets = buckets.where("blocks > 1")
    components = connected_components(
        _links(_diagonal_tiles(nodes, buckets), rows, similarity)
    )
    if oversized_buckets.isEmpty():
        return components
    components = settle(components.select("node", "component"), "components")
    tiles = _non_core_tiles(
        _update_groups(nodes, components), oversized_buckets, block_size
    )
    cross_edges = _links(tiles, rows, similarity).select("src", "dst")
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(components))
    )


def _update_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    joined = nodes.join(groups.toDF("node", "joined"), "node", "left")
    return joined.withColumn("group", F.coalesce("joined", "group")).drop("joined")


def _diagonal_tiles(nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pair each block only with itself, replicating the bucket's ``pivot`` to every block to connect near duplicates."""
    block_ids = F.when(
        F.col("node") == F.col("pivot"), indexes(F.col("blocks"))
    ).otherwise(F.array(_assign_block("blocks")))
    return _assign_tiles(
        _bucket_members(nodes, buckets).withColumn("block", F.explode(block_ids)),
        F.array("block"),
    )


def _non_core_tiles(
    nodes: DataFrame, oversized_buckets: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles covering all pairs in each oversized bucket, except those within its largest group (``core``)."""
    group_stats = lookup_join(
        _explode_bands(nodes, "shingles", "group"), oversized_buckets, "bucket"
    ).groupBy("bucket", "group")
    group_stats = group_stats.agg(
        F.count("*").alias("size"), F.sum("shingles").alias("shingles")
    )
    core = F.max(F.struct("size", "shingles", "group"))
    block_counts = group_stats.groupBy("bucket").agg(
        core["group"].alias("core"),
        _block_count(core["size"], core["shingles"], block_size).alias("core_blocks"),
        _block_count(
            F.sum("size") - core["size"],
            F.sum("shingles") - core["shingles"],
            block_size,
        ).alias("stray_blocks"),
    )
    members = _bucket_members(
        nodes, settle(block_counts.where("stray_blocks > 0"), "crowds")
    )
    # Non-core blocks are numbered before core blocks.
    in_core = F.col("group") == F.col("core")
    num_non_core_blocks = F.col("stray_blocks")
    block = F.when(
        in_core, num_non_core_blocks + _assign_block("core_blocks")
    ).otherwise(_assign_block("stray_blocks"))
    num_paired_blocks = F.when(in_core, num_non_core_blocks).otherwise(
        num_non_core_blocks + F.col("core_blocks")
    )
    return _assign_tiles(members.withColumn("block", block), indexes(num_paired_blocks))


def _explode_bands(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    return nodes.select(
        "node", *extra_cols, F.posexplode("keys").alias("band", "bucket")
    )


def _shared_buckets(nodes: DataFrame, block_size: int) -> DataFrame:
    """Return buckets containing multiple texts, with their number of ``blocks`` and smallest node id (``pivot``)."""
    size = F.count("*")
    num_blocks = _block_count(size, F.sum("shingles"), block_size).alias("blocks")
    buckets = _explode_bands(nodes, "shingles").groupBy("bucket")
    return (
        buckets.agg(size.alias("size"), num_blocks, F.min("node").alias("pivot"))
        .where("size > 1")
        .drop("size")
    )


def _block_count(num_texts: Column, shingles: Column, block_size: int) -> Column:
    return F.least(
        num_texts,
        F.ceil(F.greatest(num_texts / block_size, shingles / SHINGLES_PER_BLOCK)),
    )


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("digest"), blocks)


def _bucket_members(nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    return lookup_join(_explode_bands(nodes), buckets, "bucket").join(nodes, "node")


def _assign_tiles(members: DataFrame, paired_blocks: Column) -> DataFrame:
    """Replicate each text once per block it is compared against. A tile is keyed by the two block ids, (low, high)."""
    return members.withColumn("other", F.explode(paired_blocks)).select(
        "band",
        "bucket",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "node",
        "digest",
        "copies",
        "group",
        "block",
        F.slice("keys", 1, F.col("band")).alias("earlier"),
        "values",
    )


def _links(
    tiles: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune each tile's pairs, verify the rest against the threshold and return ``(src, dst, links)``."""
    schema = (
        tiles.select(*CARRIED)
        .schema.add("first_node", "long")
        .add("partners", "binary")
    )
    tiles = tiles.repartition(*TILE).sortWithinPartitions(*TILE, "block", "node")
    candidates = settle(
        tiles.mapInArrow(partial(_prune_candidates, similarity=similarity), schema),
        "candidates",
    )
    with_texts = candidates.join(
        rows.select("digest", "text").dropDuplicates(["digest"]), "digest"
    ).drop("digest")
    partitioned = with_texts.repartition(*CLUSTER).sortWithinPartitions(
        *CLUSTER, "node"
    )
    return settle(
        partitioned.mapInArrow(
            partial(_verify_candidates, similarity=similarity),
            "src long, dst long, links long",
        ),
        "links",
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 1 << 20):
        shingles, offsets = shingle(batch["text"], similarity.shingle_words)
        keys, values = signatures(shingles, offsets, similarity)
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "shingles": np.diff(offsets),
                "keys": pa.ListArray.from_arrays(
                    row_offsets * keys.shape[1], keys.ravel()
                ),
                "values": binary_array(values.ravel(), row_offsets * values.shape[1]),
            }
        )


def _prune_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the texts in pairs that pass pruning. ``partners`` is a bitmask over the cluster's texts, in node order."""
    min_matches = similarity.least_matches()
    for batch, tile_offsets in slice_batches_by_group(batches, TILE, "values"):
        nodes, groups, blocks = (
            batch[name].to_numpy() for name in ("node", "group", "block")
        )
        keys = batch["earlier"].values.to_numpy()
        key_offsets = batch["earlier"].offsets.to_numpy()
        values = flatten_bytes(batch["values"])[0].reshape(len(batch), -1)
        row_indices = []
        first_nodes = []
        partner_masks = []
        for start, stop in pairwise(tile_offsets.tolist()):
            earlier_keys = keys[key_offsets[start] : key_offsets[stop]].reshape(
                stop - start, -1
            )
            split = blocks[start:stop].searchsorted(blocks[stop - 1])
            if not split and batch["low"][start] != batch["high"][start]:
                continue
            pairs = filter_candidate_pairs(
                earlier_keys, values[start:stop], split, min_matches
            )
            pairs = pairs[:, groups[start + pairs[0]] != groups[start + pairs[1]]]
            for members, bits in _clusters(nodes[start:stop], pairs):
                row_indices.extend(start + members)
                first_nodes.extend([nodes[start + members[0]]] * len(members))
                partner_masks.extend(map(bytes, bits))
        candidates = batch.select(CARRIED).take(pa.array(row_indices, pa.int64()))
        candidates = candidates.append_column(
            "first_node", pa.array(first_nodes, pa.int64())
        )
        yield candidates.append_column("partners", pa.array(partner_masks, pa.binary()))


def _clusters(
    nodes: np.ndarray, pairs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not pairs.size:
        return
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[pairs[0], pairs[1]] = True
    roots = component_roots(len(nodes), pairs)
    order = np.lexsort([nodes, roots])
    for start, stop in pairwise(group_offsets(roots[order])):
        if len(members := order[start:stop]) > 1:
            yield members, np.packbits(adjacency[members][:, members], axis=1)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs using exact Jaccard similarity.

    For each text with links in its cluster, emit the first node of its component and the number of rows it links to.
    """
    for batch, cluster_offsets in slice_batches_by_group(batches, CLUSTER, "text"):
        shingles, offsets = shingle(batch["text"], similarity.shingle_words)
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        bits, bit_offsets = flatten_bytes(batch["partners"])
        root_nodes = nodes.copy()
        link_counts = np.zeros(len(batch), np.int64)
        for start, stop in pairwise(cluster_offsets.tolist()):
            adjacency = np.unpackbits(
                bits[bit_offsets[start] : bit_offsets[stop]].reshape(stop - start, -1),
                axis=1,
            )
            pairs = np.stack(np.nonzero(adjacency))
            bounds = offsets[start : stop + 1]
            pairs = pairs[
                :,
                jaccard(shingles[bounds[0] : bounds[-1]], np.diff(bounds), pairs)
                >= similarity.threshold,
            ]
            root_nodes[start:stop] = nodes[start + component_roots(stop - start, pairs)]
            link_counts[start:stop] = np.bincount(
                pairs.ravel(), copies[start + pairs[::-1]].ravel(), stop - start
            )
        yield pa.record_batch(
            {"src": nodes, "dst": root_nodes, "links": link_counts}
        ).filter(link_counts > 0)
