"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each document's shingles with a single hash function and keep the ``k`` smallest values as
   its sketch. Documents with identical shingle sets are deduplicated into one node.
2. Apply prefix filtering. Similar sketches share most of their values, so they must share one of
   their rarest few. Only those are indexed, so common boilerplate produces no posting list.
3. Partition the posting lists into tiles of bounded size. Within a tile, the union-sketch estimate
   selects candidate nodes; only their texts are fetched and verified with exact Jaccard
   similarity. Each tile returns a spanning forest rather than all matching pairs.
4. For posting lists with many blocks, first run a linear-cost linking pass. Nodes that remain
   disconnected are then compared with the whole list block by block, so partitioning loses no links.
5. Pages generated from one template can fill a long posting list without being linked. Before the
   second pass, count the shingles unique to each node: two nodes with too many cannot be linked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from statcube.functions.arrow import iter_consecutive_groups
from statcube.functions.sql import named_columns, struct_expr
from statcube.llm import bottom_k
from statcube.llm.batches import iter_chunks, list_array, lengths_to_offsets
from statcube.llm.components import connected_components
from statcube.llm.corpus import (
    filter_kept_documents,
    row_key,
    get_shuffle_partitions,
    staged,
    select_texts,
)
from statcube.operators.joins import broadcast_if_small, hint_shuffle_join
from statcube.operators.skew import KeyLoad, salted_join

_SKETCH_SCHEMA = (
    "doc_id long, row_key string, n_bytes int, n_shingles long, set_digest binary,"
    " sketch array<long>"
)
_NODE_COLUMNS = ("node", "row_key", "n_shingles", "sketch")
_SHORT_LIST_MAX_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    The sketch estimate misses a pair whose similarity is exactly ``percent`` with probability below
    ``miss_rate``, and misses more similar pairs far less often. A block holds about ``block_nodes``
    nodes, or fewer if their texts exceed ``block_bytes``.
    """

    percent: int = 80
    shingle_words: int = 5
    k: int = 64
    miss_rate: float = 1e-6
    block_nodes: int = 1024
    block_bytes: int = 3 << 20

    @property
    def least_shared(self) -> int:
        """Minimum overlap of a candidate pair among ``k`` union values, from the binomial tail."""
        p, k = self.percent / 100, self.k
        cdf = accumulate(
            math.comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k + 1)
        )
        return max(1, sum(probability < self.miss_rate for probability in cdf))


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, n_shingles, component_id, kept and row_key per row.

    Texts are split into words on ASCII whitespace, with A to Z lowercased; shingles are compared by
    64-bit hash. ``component_id`` is the smallest id in the row's connected component, and ``kept``
    is true if it equals the row's own id.

    Texts without words, including null texts, never match, not even each other. Rows that share an
    id are still compared by their own texts, and duplicate rows get the same result. A null id is
    the smallest only if the component has no other id. Long texts are not truncated, other columns
    are ignored and empty input returns no rows.
    """
    sketch_fn = partial(_compute_sketches, similarity=similarity)
    sketches = (
        select_texts(documents)
        .withColumn("row_key", row_key())
        .mapInArrow(sketch_fn, _SKETCH_SCHEMA)
    )
    sketches = staged(
        sketches.withColumn("serial", monotonically_increasing_id()), "sketches"
    )
    nonempty_docs = sketches.filter("n_shingles > 0")
    # Nodes sort by document id, so a component's smallest node holds its smallest id.
    node = struct_expr(no_id="doc_id IS NULL", doc_id="doc_id", serial="serial")
    node_record = struct_expr(
        node=node, n_bytes="n_bytes", **{name: name for name in _NODE_COLUMNS[1:]}
    )
    nodes = nonempty_docs.groupBy("set_digest").agg(
        *named_columns(first=f"min({node_record})")
    )
    nodes = staged(nodes.select("set_digest", "first.*"), "nodes")

    roots = _cluster_nodes(nodes, documents, similarity)
    components = _with_roots(nodes, roots).selectExpr(
        "set_digest", "root.doc_id AS component_id"
    )
    clustered_docs = salted_join(nonempty_docs, components, ["set_digest"], "serial")
    empty_docs = sketches.filter("n_shingles = 0").withColumn(
        "component_id", col("doc_id")
    )
    return clustered_docs.unionByName(empty_docs).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the distinct rows kept by :func:`find_near_duplicates`, with all their columns."""
    return filter_kept_documents(documents, find_near_duplicates(documents, similarity))


def _cluster_nodes(
    nodes: DataFrame, documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    indexed_nodes = staged(_with_prefix_filter_values(nodes, similarity), "members")
    texts = select_texts(documents).select(row_key().alias("row_key"), "text")
    indexed_keys = broadcast_if_small(indexed_nodes.select("row_key"))
    texts = staged(texts.join(indexed_keys, "row_key", "semi"), "listed-texts")

    postings = indexed_nodes.select("*", posexplode("rarest")).selectExpr(
        *_NODE_COLUMNS, "weight", "col.*", "slice(rarest.value, 1, pos) AS earlier"
    )
    load = KeyLoad.measure(postings, ["value"])
    posting_lists = staged(_deduplicate_posting_lists(postings), "lists")
    tiles = _assign_initial_tiles(
        salted_join(postings, posting_lists, ["value"], "node", load=load)
    )
    roots = connected_components(_links(tiles, texts, similarity))

    long_lists = posting_lists.filter(f"blocks > {_SHORT_LIST_MAX_BLOCKS}")
    if long_lists.isEmpty():
        return roots
    postings = salted_join(postings, long_lists, ["value"], "node", "semi", load)
    postings = staged(_with_roots(postings, roots), "long-lists")
    unresolved_lists = postings.groupBy("value").agg(
        expr("min(root.serial) < max(root.serial) AS open")
    )
    unresolved_lists = staged(unresolved_lists.filter("open"), "open-lists")
    if unresolved_lists.isEmpty():
        return roots
    postings = salted_join(postings, unresolved_lists, ["value"], "node", "semi", load)
    tiles = _assign_remaining_tiles(
        staged(_prune_postings(postings, texts, similarity), "long-lists"), load
    )
    links = _links(tiles, texts, similarity)
    return roots if links.isEmpty() else connected_components(roots.union(links))


def _with_prefix_filter_values(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep nodes with enough shared values to match; add ``rarest`` and ``weight`` (in blocks)."""
    sketch_values = nodes.select("node.serial", explode("sketch").alias("value"))
    counts = sketch_values.groupBy("value").count().filter("count > 1")
    by_rarity = expr("sort_array(collect_list((count, value))) AS common")
    shared_values = (
        salted_join(sketch_values, counts, ["value"], "serial")
        .groupBy("serial")
        .agg(by_rarity)
    )
    min_overlap = (
        f"int(ceil(size(sketch) * {similarity.least_shared} / {similarity.k}))"
    )
    weight = (
        f"greatest(1 / {similarity.block_nodes}, n_bytes / {similarity.block_bytes})"
    )
    joined = nodes.join(hint_shuffle_join(shared_values), expr("node.serial = serial"))
    prefix = f"slice(common, 1, size(common) - {min_overlap} + 1)"
    eligible_nodes = joined.filter(f"size(common) >= {min_overlap}")
    return eligible_nodes.select(
        *_NODE_COLUMNS, *named_columns(rarest=prefix, weight=weight)
    )


def _deduplicate_posting_lists(postings: DataFrame) -> DataFrame:
    """Return each list's value and size in ``blocks``, keeping the first of identical lists."""
    aggregates = named_columns(
        size="count(*)",
        signature="(bit_xor(xxhash64(node)), bit_xor(xxhash64(1, node)))",
        blocks="ceil(sum(weight))",
    )
    posting_lists = (
        postings.groupBy("count", "value").agg(*aggregates).filter("size > 1")
    )
    first = expr("min((count, value, blocks)) AS first")
    return (
        posting_lists.groupBy("signature")
        .agg(first)
        .select("first.value", "first.blocks")
    )


def _assign_initial_tiles(postings: DataFrame) -> DataFrame:
    """Assign postings to tiles for the first pass.

    A short posting list gets one tile per pair of blocks and needs no second pass. A long list is
    hash-partitioned into blocks in two different ways, so that links can connect across blocks.
    """
    other_blocks = (
        "IF(blocks = 1, array(0L), array_remove(sequence(0, blocks - 1), block))"
    )
    short_list_tiles = f"transform({other_blocks}, other -> {_tile_id_expr('blocks')})"
    long_list_tiles = "array(block, blocks + pmod(xxhash64(value, node, 1), blocks))"
    tiles = f"explode(IF(blocks > {_SHORT_LIST_MAX_BLOCKS}, {long_list_tiles}, {short_list_tiles}))"
    with_blocks = postings.withColumn(
        "block", expr("pmod(xxhash64(value, node), blocks)")
    )
    return with_blocks.select("*", *named_columns(root="node", tile=tiles))


def _prune_postings(
    postings: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop postings that cannot gain a link; give those that cannot match each other one ``root``.

    Suppose a node has ``n`` shingles, ``s`` of which occur in other nodes. At a threshold of ``p``
    percent it can only have a link if ``100 s >= p n``. The overlap of two nodes is at most the mean
    of their ``s``, so they cannot match each other if ``(100 + p) s < 2 p n`` holds for both.
    """
    nodes = postings.select("node.serial", "row_key").distinct()
    nodes = nodes.join(hint_shuffle_join(texts.dropDuplicates(["row_key"])), "row_key")
    shingle_owners = nodes.mapInArrow(
        partial(_find_shingle_owners, similarity=similarity),
        "shingle long, serial long",
    )
    unique_shingles = shingle_owners.groupBy("shingle").agg(
        expr("IF(count(*) = 1, min(serial), NULL) AS serial")
    )
    unique_shingles = (
        unique_shingles.filter("serial IS NOT NULL")
        .groupBy("serial")
        .agg(count("*").alias("n_own"))
    )
    with_counts = postings.join(
        hint_shuffle_join(unique_shingles), expr("node.serial = serial"), "left"
    )
    n_shared = "(n_shingles - coalesce(n_own, 0))"
    percent = similarity.percent
    has_low_overlap = f"{100 + percent} * {n_shared} < {2 * percent} * n_shingles"
    sentinel_root = struct_expr(no_id="true", doc_id="-1L", serial="-1L")
    linkable = with_counts.filter(f"100 * {n_shared} >= {percent} * n_shingles")
    grouped = linkable.withColumn(
        "root", expr(f"IF({has_low_overlap}, {sentinel_root}, root)")
    )
    return grouped.select(postings.columns)


def _find_shingle_owners(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct shingles with the owning node, or null if there are several."""
    for batch in iter_chunks(batches):
        shingle_sets = bottom_k.build_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        serials = (
            batch["serial"].to_numpy().repeat([len(values) for values in shingle_sets])
        )
        shingles, first_indices, counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        owners = pa.array(serials[first_indices], mask=counts > 1)
        yield pa.record_batch({"shingle": shingles, "serial": owners})


def _assign_remaining_tiles(postings: DataFrame, load: KeyLoad) -> DataFrame:
    """Assign tiles that compare each node outside its list's largest component to the whole list."""
    component_weights = postings.groupBy("value", "root").agg(
        F.sum("weight").alias("weight")
    )
    aggregates = named_columns(
        parts="count(*)",
        main="max((weight, root)).root",
        loose="greatest(1, ceil(sum(weight) - max(weight)))",
        joined="ceil(max(weight))",
    )
    posting_lists = staged(
        component_weights.groupBy("value").agg(*aggregates).filter("parts > 1"),
        "open-lists",
    )
    block = "IF(root = main, loose + pmod(xxhash64(node), joined), pmod(xxhash64(node), loose))"
    other_block = "explode(sequence(0, IF(root = main, loose, loose + joined) - 1))"
    tiles = salted_join(postings, posting_lists, ["value"], "node", load=load)
    tiles = tiles.select("*", *named_columns(block=block, other=other_block))
    return tiles.withColumn("tile", expr(_tile_id_expr("loose")))


def _tile_id_expr(blocks: str) -> str:
    return f"greatest(block, other) * {blocks} + least(block, other)"


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(hint_shuffle_join(roots), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def partition_by_tile(df: DataFrame) -> DataFrame:
        # Tiles are small but compute-heavy, so Spark must not coalesce their partitions.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        return df.repartition(n_partitions, "tile").sortWithinPartitions("tile", "node")

    tile = xxhash64("value", "tile").alias("tile")
    sketches = tiles.select(
        tile, "node", "row_key", "root", "n_shingles", "sketch", "earlier"
    )
    screen_fn = partial(_screen_candidates, similarity=similarity)
    schema = sketches.select("tile", "node", "row_key").schema
    candidates = partition_by_tile(sketches).mapInArrow(screen_fn, schema)
    with_texts = candidates.join(
        hint_shuffle_join(texts.dropDuplicates(["row_key"])), "row_key"
    )
    verify_fn = partial(_verify_candidates, similarity=similarity)
    schema = sketches.select("node", "root").schema.toNullable()
    return staged(
        partition_by_tile(with_texts.drop("row_key")).mapInArrow(verify_fn, schema),
        "links",
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        shingle_sets = bottom_k.build_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        sizes = np.array([len(values) for values in shingle_sets])
        sketch_values = np.concatenate(
            [values[: similarity.k] for values in shingle_sets]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_bytes": pc.binary_length(batch["text"]),
                "n_shingles": sizes,
                "set_digest": [
                    xxhash.xxh3_128_digest(values) for values in shingle_sets
                ],
                "sketch": list_array(
                    lengths_to_offsets(np.minimum(sizes, similarity.k)), sketch_values
                ),
            }
        )


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Keep nodes in a candidate pair not already covered by an earlier list or a known link."""
    min_estimate = np.float32(similarity.least_shared / similarity.k)
    for tile in iter_consecutive_groups(batches, "tile"):
        sizes = tile["n_shingles"].to_numpy()
        roots = tile["root"].field("serial").to_numpy()
        estimates = bottom_k.estimate_jaccard(
            *_flatten_lists(tile["sketch"]), sizes <= similarity.k
        )
        is_candidate_pair = np.triu(estimates >= min_estimate, 1) & (
            roots != roots[:, None]
        )
        is_candidate_pair &= (
            bottom_k.count_pairwise_overlaps(*_flatten_lists(tile["earlier"])) == 0
        )
        passes_size_filter = 100 * sizes >= similarity.percent * sizes[:, None]
        is_candidate_pair &= passes_size_filter & passes_size_filter.T
        if is_candidate_pair.any():
            is_candidate = is_candidate_pair.any(axis=0) | is_candidate_pair.any(axis=1)
            yield tile.select(["tile", "node", "row_key"]).filter(is_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for tile in iter_consecutive_groups(batches, "tile"):
        shingle_sets = bottom_k.build_shingle_sets(
            tile["text"], similarity.shingle_words
        )
        roots = bottom_k.find_component_roots(
            bottom_k.exact_jaccard_adjacency(shingle_sets, similarity.percent)
        )
        forest = pa.record_batch(
            {"node": tile["node"], "root": tile["node"].take(roots)}
        )
        yield forest.filter(roots != np.arange(len(roots)))


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
