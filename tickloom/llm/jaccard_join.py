"""Exact Jaccard self-join on word shingles, with prefix filtering under several global orderings.

Documents with identical shingle sets are first deduplicated into one node. Two nodes are a candidate pair if their
prefixes overlap under the first ordering and pass the positional filter. That ordering comes from a frequency
sketch, which loses accuracy as the corpus grows. To compensate, its prefixes are extended, their shingles are
counted exactly, and each node then drops the most frequent ones. The full sets are compared only if the
prefixes also overlap under every other ordering.

Candidate pairs are never materialized. Nodes are partitioned into blocks of bounded size, two blocks that share
a token form a tile, and a task verifies the tile's pairs. This spreads a large cluster across many tasks.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tickloom.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    anti_join_and_deduplicate,
    select_keyed_texts,
)
from tickloom.llm.records import map_records
from tickloom.llm.shingles import Shingler
from tickloom.llm.similarity_tiles import (
    LEFT,
    EDGE_SCHEMA,
    RIGHT,
    links_in_tiles,
    stars,
)
from tickloom.llm.storage import materialize
from tickloom.plans.components import connected_components
from tickloom.plans.skew import join_lookup
from tickloom.sources.files import Location, work_folder

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
NUM_ORDERINGS = 3
TILE_NODES = 256

# A set with more shingles than this counts as multiple nodes when sizing a tile.
_NODE_SHINGLES = 4096
_LINKS_PER_TASK = 500_000
# At or below this many remaining pairs per posting, verifying them all is cheaper than another pivot pass.
_SMALL_PAIR_COUNT = 16


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    orders: int = NUM_ORDERINGS,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Cluster rows into connected components, where an edge is a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit fingerprint.
    A text with too few words is a single shingle. Null texts and texts without words match nothing. All rows are
    included regardless of id; a cluster with only null ids has a null ``component_id``. Empty input gives empty output.

    A cluster of near-duplicates is never expanded into all its pairs. Its members are first compared with a few
    pivots, after which only cross-cluster pairs are candidates. This pruning preserves connectivity.

    Returns:
        doc_id, text_hash, n_shingles, ``component_id`` (the minimum id in the cluster) and ``is_first``, which
        flags the id and text of the cluster's representative.
    """
    with work_folder(docs.sparkSession, "jaccard") as work_dir:
        join = _JaccardJoin(
            select_keyed_texts(docs),
            Shingler(shingle_words, percent, orders),
            tile_nodes,
            work_dir,
        )
        members = materialize(_assign_clusters(join.members, join.classes()), work_dir)
        representatives = members.groupBy("class").agg(
            F.min(struct(isnull("doc_id"), *ROW_KEY)).alias("first")
        )
        return materialize(
            join_lookup(members, representatives, ["class"]).selectExpr(
                *ROW_KEY,
                "size AS n_shingles",
                "first.doc_id AS component_id",
                "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep the lowest-id row of each ``cluster_near_duplicates`` cluster, unchanged. Duplicate rows count once."""
    return anti_join_and_deduplicate(
        docs,
        cluster_near_duplicates(docs, shingle_words, percent).filter("NOT is_first"),
    )


@dataclass(frozen=True)
class SimilarPairs:
    """``members`` (doc_id, text_hash, size, node) maps rows to nodes; ``links`` (node, other, similarity) holds the edges."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    orders: int = NUM_ORDERINGS,
    tile_nodes: int = TILE_NODES,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, using the matching rules of ``cluster_near_duplicates``.

    Exact duplicates share a node, but the number of edges among near-duplicates is quadratic in the cluster size.
    """
    with work_folder(docs.sparkSession, "jaccard") as work_dir:
        join = _JaccardJoin(
            select_keyed_texts(docs),
            Shingler(shingle_words, percent, orders),
            tile_nodes,
            work_dir,
        )
        return SimilarPairs(materialize(join.members), materialize(join.all_links()))


class _JaccardJoin:
    """The stages and intermediate tables of a Jaccard self-join.

    A posting pairs a ``token`` with a ``node``, its ``size`` and its cluster (``class``). ``unseen`` counts the node's
    shingles outside its prefix, ``shared`` counts its prefix shingles that also occur in other prefixes, and
    ``remaining`` is this token's rank among the shared ones, most frequent first.
    """

    def __init__(
        self, rows: DataFrame, shingling: Shingler, tile_nodes: int, work_dir: Location
    ):
        self._shingling = shingling
        self._tile_nodes = tile_nodes
        self._work = work_dir
        frequencies = shingling.frequencies(rows)
        with_node_ids = shingling.profiles(rows, frequencies).withColumn(
            "node", monotonically_increasing_id()
        )
        profiles = materialize(with_node_ids, work_dir)
        duplicate_groups = (
            profiles.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("node").alias("original"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        with_canonical_node = join_lookup(
            profiles, duplicate_groups, ["digest"], "left", size="copies"
        )
        self.members = with_canonical_node.selectExpr(
            *ROW_KEY, "size", "coalesce(original, node) AS node"
        )
        duplicate_rank = expr("row_number() OVER (PARTITION BY digest ORDER BY node)")
        deduplicated = (
            profiles.withColumn("copy", duplicate_rank)
            .filter("copy = 1")
            .select("node", "size", "prefix")
        )
        self._postings = self._shared_postings(materialize(deduplicated, work_dir))
        nodes = self._postings.groupBy("node", "size", "shared", "unseen").agg(
            collect_list("token").alias("tokens")
        )
        candidates = profiles.select(*ROW_KEY, "node").join(nodes.hint("merge"), "node")
        texts = (
            join_on_row_key(rows, candidates).filter("node IS NOT NULL").drop(*ROW_KEY)
        )
        self._details = materialize(shingling.details(texts, frequencies), work_dir)

    def all_links(self) -> DataFrame:
        return self._links(
            self._block_tiles(self._postings, self._open_tokens(self._postings)),
            spanning=False,
        )

    def classes(self) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has an edge."""
        postings = self._postings
        edges = None
        prev_num_pairs = float("inf")
        for iteration in count():
            new_edges = self._links(
                self._pivot_tiles(postings, iteration), spanning=True
            )
            edges = new_edges if edges is None else edges.union(new_edges)
            components = _find_components(edges.select("node", "other"))
            postings = materialize(
                _assign_clusters(self._postings.drop("class"), components), self._work
            )
            token_stats = self._open_tokens(postings)
            num_pairs, num_postings = token_stats.selectExpr(
                "zeroifnull(sum(pairs))", "zeroifnull(sum(members))"
            ).first()
            if (
                num_pairs <= _SMALL_PAIR_COUNT * num_postings
                or num_pairs > prev_num_pairs / 2
            ):
                break
            prev_num_pairs = num_pairs
        remaining_edges = self._links(
            self._block_tiles(postings, token_stats), spanning=True
        ).select("node", "other")
        return (
            components
            if remaining_edges.isEmpty()
            else _find_components(remaining_edges.union(components))
        )

    def _shared_postings(self, profiles: DataFrame) -> DataFrame:
        """Build postings for shared tokens, trimming each extended prefix by dropping its most frequent tokens."""
        postings = profiles.selectExpr(
            "node", "size", "size - size(prefix) AS unseen", "explode(prefix) AS token"
        )
        token_counts = materialize(
            postings.groupBy("token").count().filter("count > 1"), self._work
        )
        ranked = join_lookup(
            postings, token_counts, ["token"], size="count"
        ).selectExpr(
            *postings.columns,
            "node AS class",
            "row_number() OVER (PARTITION BY node ORDER BY count DESC, token DESC) AS remaining",
            "count(*) OVER (PARTITION BY node) AS shared",
        )
        return materialize(
            ranked.filter(f"100L * remaining >= {self._shingling.spare} * size"),
            self._work,
        )

    def _open_tokens(self, postings: DataFrame) -> DataFrame:
        """Return tokens that span multiple clusters, with their largest cluster and salt bucket count (``lanes``)."""
        weighted_size = F.sum(greatest(lit(1.0), col("size") / _NODE_SHINGLES))
        by_cluster = postings.groupBy("token", "class").agg(
            F.count("*").alias("members"), weighted_size.alias("room")
        )
        token_stats = by_cluster.groupBy("token").agg(
            max_by("class", "members").alias("largest"),
            F.sum("members").alias("members"),
            expr("(pow(sum(members), 2) - sum(pow(members, 2))) / 2 AS pairs"),
            ceil(F.sum("room") / self._tile_nodes).alias("lanes"),
            F.count("*").alias("classes"),
        )
        return materialize(token_stats.filter("classes > 1"), self._work)

    def _pivot_tiles(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Build tiles that pair each node with the pivots of its least and most frequent tokens.

        The first iteration picks the node with the lowest fraction of unique prefix shingles as the pivot, since it
        is closest to what a cluster's members have in common. Later iterations pick the pivot pseudorandomly.
        """
        boundary_postings = postings.filter(
            f"remaining = shared OR 100L * (remaining - 1) < {self._shingling.spare} * size"
        )
        pivot_score = (
            xxhash64("token", "node", lit(iteration))
            if iteration
            else expr("shared / (size - unseen)")
        )
        pivots = (
            postings.groupBy("token")
            .agg(
                max_by(struct("node", "class", "size"), pivot_score).alias("pivot"),
                F.count("*").alias("members"),
            )
            .filter("members > 1")
        )
        num_buckets = f"ceil(members * greatest(1, pivot.size / {_NODE_SHINGLES}) / {self._tile_nodes})"
        sides = f"array(struct(node, class, {LEFT} AS side), struct(pivot.node, pivot.class, {RIGHT} AS side))"
        return (
            join_lookup(boundary_postings, pivots, ["token"], size="members")
            .filter(
                f"class <> pivot.class AND {self._sizes_fit('pivot.size', 'pivot.size')}"
            )
            .selectExpr(
                f"xxhash64(pivot.node, pmod(xxhash64(node), {num_buckets})) AS tile",
                f"inline({sides})",
            )
        )

    def _block_tiles(self, postings: DataFrame, token_stats: DataFrame) -> DataFrame:
        """Build tiles that cover every cross-cluster candidate pair exactly once.

        A node's block is a salt bucket of its most frequent token, which colocates the members of a cluster.
        """
        salted_key = "xxhash64(token, pmod(xxhash64(node), lanes))"
        block_postings = join_lookup(
            postings, token_stats, ["token"], size="members"
        ).selectExpr(
            *postings.columns,
            "class = largest AS in_largest",
            f"first({salted_key}) OVER (PARTITION BY node ORDER BY members DESC, token) AS block",
        )
        block_postings = materialize(block_postings, self._work)
        agg_exprs = (
            "IF(min(class) = max(class), min(class), NULL) AS only_class",
            "min(size) AS least_size",
            "max(size) AS most_size",
            "max(remaining) AS most_remaining",
            "max(unseen) AS most_unseen",
            "every(in_largest) AS all_in_largest",
        )
        # The join key keeps nodes in a token's largest cluster from matching blocks that contain only that cluster.
        partner_blocks = (
            block_postings.groupBy("token", col("block").alias("partner"))
            .agg(*map(expr, agg_exprs))
            .withColumn(
                "in_largest",
                expr("explode(IF(all_in_largest, array(false), array(false, true)))"),
            )
        )
        # This upper bound holds at a pair's rarest shared token, which is enough to retain the pair.
        max_overlap = "least(remaining, most_remaining) + greatest(unseen, most_unseen)"
        percent = self._shingling.percent
        return (
            join_lookup(block_postings, partner_blocks, ["token", "in_largest"])
            .filter(
                f"NOT class <=> only_class AND {self._sizes_fit('least_size', 'most_size')}"
            )
            .filter(
                f"{100 + percent} * ({max_overlap}) >= {percent} * (size + least_size)"
            )
            .selectExpr(
                "xxhash64(least(block, partner), greatest(block, partner)) AS tile",
                "node",
                "class",
                f"IF(block <= partner, {LEFT}, 0) | IF(block >= partner, {RIGHT}, 0) AS side",
            )
        )

    def _sizes_fit(self, min_size_col: str, max_size_col: str) -> str:
        """Return the SQL length filter: whether a set of ``size`` can match a set in the given size range."""
        percent = self._shingling.percent
        return f"100 * size >= {percent} * {min_size_col} AND 100 * {max_size_col} >= {percent} * size"

    def _links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Shuffle each node's prefixes and shingles once to each of its tiles, and materialize the verified edges."""
        tile_rows = (
            tiles.groupBy("tile", "node", "class")
            .agg(bit_or("side").alias("side"))
            .join(self._details.hint("merge"), "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
        )
        find_edges = partial(
            links_in_tiles, shingling=self._shingling, spanning=spanning
        )
        return materialize(map_records(tile_rows, find_edges, EDGE_SCHEMA), self._work)


def _find_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components``, first contracting each partition's edges to star graphs to save iterations."""
    num_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    return connected_components(
        map_records(edges.coalesce(num_partitions), stars, EDGE_SCHEMA).select(
            "node", "other"
        )
    )


def _assign_clusters(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's cluster id as ``class``. An isolated node forms its own cluster."""
    joined = join_lookup(rows, components, ["node"], "left")
    return joined.withColumn("class", coalesce("component", "node")).drop("component")
