"""Near-duplicate detection using MinHash LSH and odd sketches, verified by exact Jaccard similarity.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are candidates, but a
bucket may hold millions of nodes, so its pairs are never fully enumerated:

1. Each bucket's anchor is its most central member: the one whose buckets are largest, typically the original among
   its copies. Each node is compared with up to two of its anchors. This alone connects a group of close duplicates.
2. A bucket is resolved once all its members are in one connected component. In an unresolved bucket, the *outsiders*
   are the members outside the largest component. Shared passages or loosely similar copies create hot buckets with
   many outsiders. Their members are rebucketed by their rarest shingles (prefix filtering), which guarantees that
   every matching pair still shares a bucket.
3. The remaining outsiders are compared by sketch with the other components in their buckets, using a tiled join.

No step caps the number of candidates, and no edge is accepted on a sketch estimate alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from airlattice.llm.components import components, aggregate_by_skewed_key
from airlattice.llm.minhash import MinHasher
from airlattice.llm.texts import ids_and_texts, sanitize_text
from airlattice.session import SMALL_BUFFER_SETTINGS, SKEW_JOIN_SETTINGS, unless_set
from airlattice.workspace import broadcast_if_small, checkpoint_as_table, pin_for_join

PREFIX_FILTER_THRESHOLD = 8
TILE_SIZE = 1024

# Composite key that distinguishes documents even when ids are duplicated.
_DOCUMENT_KEY = ("doc_id", "text_hash")


def near_duplicate_groups(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    few_outsiders: int = PREFIX_FILTER_THRESHOLD,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the minimum id in the row's connected component, and `kept` is true if it equals `doc_id`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle;
    a null or blank text has no shingles and matches nothing. Rows that share an id are each matched on their own
    text, so duplicate rows get the same result. A row with a null id has a null component and is kept. Texts are
    never truncated, and the similarity threshold is inclusive. Extra columns are ignored, and empty input returns
    no rows. `few_outsiders` and `tile` only affect how the work is partitioned.
    """
    rows = _with_representatives(docs, hasher, few_outsiders, tile)
    component = coalesce("leader.doc_id", "doc_id")
    is_kept = component.eqNullSafe(col("doc_id"))
    return rows.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Keep one unmodified row per group from `near_duplicate_groups`, plus all rows with no words or a null id.

    The row with the group's minimum id is kept. Ties, such as duplicate rows, are broken by a content hash.
    """
    duplicates = (
        _with_representatives(docs, hasher, PREFIX_FILTER_THRESHOLD, TILE_SIZE)
        .where(isnotnull("leader"))
        .groupBy(
            *_DOCUMENT_KEY, (struct(*_DOCUMENT_KEY) == col("leader")).alias("leads")
        )
        .count()
        .where("count > 1 OR NOT leads")
    )
    materialized, duplicates = pin_for_join(duplicates.drop("count"))
    join_condition = [
        docs["doc_id"] == duplicates["doc_id"],
        xxhash64(sanitize_text(docs["text"])) == duplicates["text_hash"],
    ]
    unique_docs = docs.join(duplicates, join_condition, "left_anti")
    if materialized.where("leads").isEmpty():
        return unique_docs
    tied_docs = docs.join(duplicates.where("leads"), join_condition, "left_semi")
    row = struct("*")
    deduped = tied_docs.groupBy("doc_id", sanitize_text()).agg(
        min_by(row, xxhash64(to_json(row))).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def _with_representatives(
    docs: DataFrame, hasher: MinHasher, few_outsiders: int, tile: int
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `n_shingles` and `leader` (its group's minimum document key, if any).

    Each distinct shingle set is one `node`, identified by a checkpointed row id of its document with the minimum key.
    """
    texts = ids_and_texts(docs).withColumn("text_hash", xxhash64("text"))
    with unless_set(docs.sparkSession, SKEW_JOIN_SETTINGS | SMALL_BUFFER_SETTINGS):
        signatures = texts.withColumn(
            "signature", hasher.signature(col("text"))
        ).select(*_DOCUMENT_KEY, "signature.*")
        signatures = checkpoint_as_table(
            signatures.withColumn("node", monotonically_increasing_id())
        )
        is_valid = isnotnull("doc_id") & (col("n_shingles") > 0)
        sets = (
            signatures.where(is_valid)
            .groupBy("set_digest")
            .agg(F.min(struct(*_DOCUMENT_KEY, "node")).alias("least"))
        )
        sets = checkpoint_as_table(sets.select("set_digest", "least.*"))
        nodes = checkpoint_as_table(
            signatures.drop("set_digest").join(sets, "node", "left_semi")
        )

        labels = _label_nodes(nodes, texts, hasher, few_outsiders, tile)
        sets = sets.join(labels, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        representatives = sets.join(
            aggregate_by_skewed_key(
                sets, "component", F.min(struct(*_DOCUMENT_KEY)).alias("leader")
            ),
            "component",
        )
        rows = signatures.join(
            representatives.select("set_digest", "leader"), "set_digest", "left"
        )
        return checkpoint_as_table(
            rows.select(
                *_DOCUMENT_KEY,
                "n_shingles",
                when(is_valid, col("leader")).alias("leader"),
            )
        )


def _label_nodes(
    nodes: DataFrame, texts: DataFrame, hasher: MinHasher, few_outsiders: int, tile: int
) -> DataFrame:
    """Return the `component` of every connected `node`, omitting the minimum node of each component.

    Each bucket member carries its `n_shingles` and a `limit`, the maximum set size it can match in that bucket.
    """
    banded = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    shared_buckets = aggregate_by_skewed_key(
        banded, "bucket", count("*").alias("members")
    ).where("members > 1")
    centrality = F.sum("members").over(Window.partitionBy("node"))
    members = checkpoint_as_table(
        banded.join(shared_buckets, "bucket").select(
            *banded.columns, centrality.alias("centrality")
        )
    )
    members = members.withColumn(
        "limit", hasher.largest_partner(col("n_shingles"), col("n_shingles"))
    )
    candidates = _CandidateStore(
        nodes.join(members, "node", "left_semi"), texts, hasher
    )

    labels = components(candidates.confirmed(_anchor_pairs(members, candidates)))
    labelled = members.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members = _unresolved_bucket_members(labelled.drop("centrality"))
    is_hot_bucket = col("outsiders") > few_outsiders
    hot_members = members.where(is_hot_bucket)
    members = members.withColumn(
        "redealt", F.max(is_hot_bucket).over(Window.partitionBy("node"))
    ).where(~is_hot_bucket)
    if not hot_members.isEmpty():
        rebucketed = _unresolved_bucket_members(
            checkpoint_as_table(_rebucket_by_prefix(hot_members, candidates))
        )
        members = members.unionByName(rebucketed.withColumn("redealt", lit(False)))
    edges = candidates.confirmed(_cross_component_pairs(members, candidates, tile))
    return labels if edges.isEmpty() else components(edges.union(labels))


class _CandidateStore:
    """Checkpointed odd sketches and texts of the nodes that share a bucket, used to verify candidate pairs."""

    def __init__(self, nodes: DataFrame, texts: DataFrame, hasher: MinHasher):
        nodes = checkpoint_as_table(nodes.select("node", *_DOCUMENT_KEY, "sketch"))
        node_texts = texts.join(
            broadcast_if_small(nodes.drop("sketch")), list(_DOCUMENT_KEY)
        ).select("node", "text")
        self.hasher = hasher
        self.sketches = nodes.drop(*_DOCUMENT_KEY)
        self.texts = checkpoint_as_table(node_texts.distinct())
        self.distance = hasher.distance(col("sketch"), col("other_sketch"))
        self.are_near = self.distance <= hasher.greatest_distance

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        with_texts = pairs.join(_as_other(self.texts), "other").join(self.texts, "node")
        return checkpoint_as_table(self.hasher.confirmed(with_texts))


def _as_other(df: DataFrame, *join_keys: str) -> DataFrame:
    """Rename all columns except `join_keys` for a self-join: `node` becomes `other`, the rest `other_<name>`."""
    names = (
        name if name in join_keys else "other" if name == "node" else f"other_{name}"
        for name in df.columns
    )
    return df.toDF(*names)


def _passes_size_filter() -> Column:
    return (col("n_shingles") <= col("other_limit")) & (
        col("other_n_shingles") <= col("limit")
    )


def _anchor_pairs(members: DataFrame, candidates: _CandidateStore) -> DataFrame:
    """Pair each node with its most central anchor and its nearest anchor, among those within the sketch cutoff."""
    most_central = F.max(struct("centrality", "node", "n_shingles", "limit")).alias(
        "anchor"
    )
    anchors = aggregate_by_skewed_key(members, "bucket", most_central).select(
        "bucket", "anchor.*"
    )
    best_anchors = F.max(struct("other_centrality", "other")), F.min(
        struct(candidates.distance, "other")
    )
    return (
        members.join(_as_other(anchors, "bucket"), "bucket")
        .where((col("node") != col("other")) & _passes_size_filter())
        .select("node", "other", "other_centrality")
        .distinct()
        .join(_as_other(candidates.sketches), "other")
        .join(candidates.sketches, "node")
        .where(candidates.are_near)
        .groupBy("node")
        .agg(
            array_distinct(array(*(anchor["other"] for anchor in best_anchors))).alias(
                "others"
            )
        )
        .select("node", explode("others").alias("other"))
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, joined with per-bucket statistics."""
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"), F.min("n_shingles").alias("least")
    )
    bucket_stats = aggregate_by_skewed_key(
        component_stats,
        "bucket",
        F.sum("size").alias("members"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.max(struct("size", "component"))["component"].alias("largest"),
        F.min("least").alias("smallest_set"),
    )
    return checkpoint_as_table(
        members.join(bucket_stats.where("outsiders > 0"), "bucket")
    )


def _rebucket_by_prefix(
    hot_members: DataFrame, candidates: _CandidateStore
) -> DataFrame:
    """Rebucket the members of hot buckets using prefix and positional filtering (Xiao et al., 2008).

    Only shingles that occur in multiple components can connect them, and these are ordered rarest first. The overlap
    of two sets is bounded by the length of either suffix starting at their first common shingle, so a set needs no
    bucket for a shingle whose suffix is too short to reach the threshold.
    """
    texts = (
        hot_members.select("node", "component", "n_shingles")
        .distinct()
        .join(candidates.texts, "node")
    )
    shingles = texts.withColumn(
        "bucket", explode(candidates.hasher.shingles(col("text")))
    ).drop("text")
    spans_components = (F.min("component") != F.max("component")).alias("crosses")
    shared_shingles = aggregate_by_skewed_key(
        shingles, "bucket", count("*").alias("frequency"), spans_components
    ).where("crosses")
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("frequency"), "bucket"))
        .cast("long")
    )
    return (
        shingles.join(shared_shingles, "bucket")
        .withColumn("left", suffix_length)
        .withColumn(
            "limit", candidates.hasher.largest_partner(col("n_shingles"), col("left"))
        )
        .where(col("limit") >= col("left"))
        .select(*shingles.columns, "limit")
    )


def _cross_component_pairs(
    members: DataFrame, candidates: _CandidateStore, tile: int
) -> DataFrame:
    """Pair outsiders with bucket members of other components, keeping pairs that pass the size and sketch filters."""
    join_keys = ["bucket", "outsiders_block", "members_block"]
    in_largest = col("component") == col("largest")
    is_probe = ~in_largest & (col("limit") >= col("smallest_set"))
    is_target = col("n_shingles") <= col("widest")
    max_limits = aggregate_by_skewed_key(
        members.where(is_probe), "bucket", F.max("limit").alias("widest")
    )
    eligible = checkpoint_as_table(
        members.join(max_limits, "bucket")
        .where(is_probe | is_target)
        .join(candidates.sketches, "node")
    )

    def replicate_to_tiles(
        condition: Column, own_side: str, other_side: str
    ) -> DataFrame:
        own_blocks, other_blocks = (
            ceil(col(name) / tile) for name in (own_side, other_side)
        )
        return eligible.where(condition).select(
            *(
                "bucket",
                "node",
                "component",
                "n_shingles",
                "limit",
                "sketch",
                "redealt",
            ),
            in_largest.alias("inside"),
            pmod(xxhash64("node"), own_blocks).alias(f"{own_side}_block"),
            explode(sequence(lit(0), other_blocks - 1)).alias(f"{other_side}_block"),
        )

    is_canonical_order = col("other_inside") | (
        col("component") < col("other_component")
    )
    both_rebucketed = col("redealt") & col("other_redealt")
    return (
        replicate_to_tiles(is_probe, "outsiders", "members")
        .join(
            _as_other(
                replicate_to_tiles(is_target, "members", "outsiders"), *join_keys
            ),
            join_keys,
        )
        .where(
            is_canonical_order
            & ~both_rebucketed
            & _passes_size_filter()
            & candidates.are_near
        )
        .select("node", "other")
        .distinct()
    )
