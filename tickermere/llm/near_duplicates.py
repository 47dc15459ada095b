"""Near-duplicate detection using an exact Jaccard self-join on word shingles and connected components.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
2. Prune sets that have too many unshared shingles to match any other set.
3. Group the remaining sets by PartEnum signature and compare each group's members with a single pivot. This connects
   n near-duplicates in about n comparisons instead of n^2.
4. Where a group still spans several components, run an exact comparison among its members.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.llm.arrays import to_list_array, sizes_to_offsets
from tickermere.llm.partenum import PartEnum
from tickermere.llm.shingles import (
    SLICE_BYTES,
    count_unshared,
    set_hashes,
    shingle_sets,
)
from tickermere.llm.spans import nest_other_columns, unnest_other_columns
from tickermere.llm.tasks import (
    join_document_attributes,
    text_bytes,
    with_arrow_columns,
)
from tickermere.operators.components import connected_components
from tickermere.operators.joins import null_safe_join
from tickermere.session import materialize, stored

MEMBERS_PER_SLICE = 1000
PIVOT_GROWTH = 32
_ROW_KEY_COLUMNS = ["doc_id", "version"]


def near_duplicate_components(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents match if their sets of ``width``-word
    shingles have a Jaccard similarity of at least ``percent``; ``component_id`` is the minimum id in the connected
    component. Null texts and texts without words match nothing. Rows with duplicate ids are each evaluated on their own
    text. A row with a null id is matched as usual but never supplies the component id.
    """
    scheme = PartEnum(percent)
    texts = documents.select(
        "doc_id", F.xxhash64(text_bytes()).alias("version"), text_bytes().alias("text")
    )
    fingerprints = materialize(_fingerprint_texts(texts, width))
    by_fingerprint = fingerprints.where("n_shingles > 0").groupBy(
        "high", "low", "n_shingles"
    )
    nodes = by_fingerprint.agg(
        F.min("doc_id").alias("least_id"),
        F.min(F.struct(*_ROW_KEY_COLUMNS)).alias("row"),
    )
    nodes = materialize(
        nodes.select("*", "row.*", F.monotonically_increasing_id().alias("node")).drop(
            "row"
        )
    )

    sets = materialize(
        _candidate_shingle_sets(texts, fingerprints, nodes, width, percent)
    )
    star_edges = materialize(_signature_star_edges(sets, scheme))
    roots = connected_components(_verify(star_edges, sets, percent))
    roots = _merge_similar_components(
        _find_unresolved_nodes(star_edges, roots), roots, sets, percent
    )

    nodes_with_roots = materialize(_with_roots(nodes, roots))
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = null_safe_join(nodes_with_roots, component_ids, ["root"]).select(
        "high", "low", "component_id"
    )
    components = null_safe_join(fingerprints, component_lookup, ["high", "low"], "left")
    return components.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one unmodified row for the minimum ``doc_id`` in each component. Rows with a null id are dropped."""
    components = near_duplicate_components(documents, width, percent).groupBy("doc_id")
    flags = components.agg(
        F.expr("count_if(doc_id = component_id) = 0 AS goes"),
        F.expr("count(*) > 1 AS repeats"),
    )
    flagged = join_document_attributes(
        nest_other_columns(documents),
        flags.where("goes OR repeats"),
        ["doc_id"],
        "left",
    )
    duplicates_by_id = flagged.where("repeats AND NOT goes").groupBy("doc_id")
    deduplicated = duplicates_by_id.agg(
        F.min_by(F.struct("text", "others"), text_bytes()).alias("row")
    ).select("doc_id", "row.*")
    return unnest_other_columns(
        flagged.where("goes IS NULL").drop("goes", "repeats").unionByName(deduplicated),
        documents.columns,
    )


def _fingerprint_texts(texts: DataFrame, width: int) -> DataFrame:
    """Replace each text with the size and 128-bit hash of its shingle set, split into ``high`` and ``low`` halves."""

    def fingerprint_batch(batch: pa.Array) -> tuple:
        sets = shingle_sets(batch, width)
        return *set_hashes(sets), list(map(len, sets))

    schema = "high long, low long, n_shingles long"
    return with_arrow_columns(
        texts, [F.col("text")], fingerprint_batch, schema, SLICE_BYTES
    ).drop("text")


def _to_hash_list_arrays(rows: list[np.ndarray]) -> list[pa.Array]:
    return [
        to_list_array(
            np.concatenate(rows).view(np.int64), sizes_to_offsets(list(map(len, rows)))
        )
    ]


def _candidate_shingle_sets(
    texts: DataFrame,
    fingerprints: DataFrame,
    nodes: DataFrame,
    width: int,
    percent: int,
) -> DataFrame:
    """Return the ``shingles`` of each ``node`` that has enough shared shingles to possibly match another node."""

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        return _to_hash_list_arrays(shingle_sets(batch, width))

    duplicate_keys = null_safe_join(
        fingerprints.select(*_ROW_KEY_COLUMNS).distinct(),
        nodes.select(*_ROW_KEY_COLUMNS),
        _ROW_KEY_COLUMNS,
        "left_anti",
    )
    representative_texts = join_document_attributes(
        texts, duplicate_keys, _ROW_KEY_COLUMNS, "left_anti"
    ).select("text")
    unshared_counts = count_unshared(
        representative_texts, width, nodes.agg(F.sum("n_shingles")).first()[0]
    )
    cannot_match = F.expr(
        f"high = set_hash AND unshared * 100 > n_shingles * {100 - percent}"
    )
    candidates = join_document_attributes(
        texts,
        nodes.join(unshared_counts, cannot_match, "left_anti").select(
            *_ROW_KEY_COLUMNS, "node"
        ),
        _ROW_KEY_COLUMNS,
        "inner",
    )
    sets = with_arrow_columns(
        candidates.select("node", "text"),
        [F.col("text")],
        shingle_batch,
        "shingles array<long>",
    )
    return sets.drop("text").dropDuplicates(["node"])


def _signature_star_edges(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` (minimum node) of each of its signatures.

    ``crowded`` marks pairs that come from a signature shared by more than two nodes.
    """

    def compute_signatures(rows: pa.ListArray) -> list[pa.Array]:
        return _to_hash_list_arrays(
            [scheme.signatures(row.values.to_numpy().view(np.uint64)) for row in rows]
        )

    node_signatures = with_arrow_columns(
        sets, [F.col("shingles")], compute_signatures, "signatures array<long>"
    )
    postings = node_signatures.select(
        "node", F.explode("signatures").alias("signature")
    )
    signature_stats = postings.groupBy("signature").agg(
        F.min("node").alias("pivot"), F.count("*").alias("holders")
    )
    pairs = null_safe_join(
        postings, signature_stats.where("holders > 1"), ["signature"]
    ).where("node != pivot")
    return pairs.groupBy("node", "pivot").agg(F.expr("max(holders) > 2 AS crowded"))


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the (``node``, ``pivot``) pairs whose Jaccard similarity is at least ``percent``."""
    joined = pairs.join(sets.toDF("node", "own"), "node").join(
        sets.toDF("pivot", "other"), "pivot"
    )
    meets_threshold = f"size(array_intersect(own, other)) * {100 + percent}L >= (size(own) + size(other)) * {percent}L"
    return joined.where(meets_threshold).select("node", "pivot")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return null_safe_join(rows.drop("root"), roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_unresolved_nodes(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes that share a pivot with a node in another component. Any missing edge joins two such nodes."""
    members = _with_roots(star_edges.where("crowded"), roots)
    unresolved_pivots = (
        members.groupBy("pivot")
        .agg(F.expr("min(root) < max(root) AS divided"))
        .where("divided")
    )
    return (
        null_safe_join(members, unresolved_pivots, ["pivot"], "left_semi")
        .select("node")
        .distinct()
    )


def _merge_similar_components(
    nodes: DataFrame, roots: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Merge the components in ``roots`` that are connected by a match among ``nodes``.

    Each iteration compares a few pivots per bucket with the members in other components, then removes those pivots. A
    bucket is resolved once its members are connected. The pivot count grows until every bucket is resolved.
    """
    sets = join_document_attributes(sets, nodes, ["node"], "left_semi")
    members = _prefix_filter_buckets(sets, percent)
    n_pivots = 0
    while not (
        members := stored(_select_bucket_pivots(_with_roots(members, roots), n_pivots))
    ).isEmpty():
        roots = connected_components(
            roots.union(_verify(_candidate_pairs(members), sets, percent))
        )
        members = members.where("NOT leads")
        n_pivots = max(n_pivots, 1) * PIVOT_GROWTH
    return roots


def _prefix_filter_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket each set by every shingle that could be the rarest one it shares with a match (Xiao et al., 2008).

    Such a match lacks all the rarer shingles, which bounds its size by ``reach``. This separates sets that share only
    boilerplate or are distant variants of one text. Shingles that occur in exactly the same sets share a bucket.
    """
    postings = sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("count(*) AS holders"), F.expr("bit_xor(xxhash64(node)) AS bucket")
    )
    shared_shingles = null_safe_join(
        postings, shingle_stats.where("holders > 1"), ["shingle"]
    ).groupBy("node", "size", "holders", "bucket")
    max_overlap_expr = (
        "sum(count) OVER (PARTITION BY node ORDER BY holders DESC, bucket DESC)"
    )
    max_match_size_expr = (
        f"{max_overlap_expr} * {100 + percent} div {percent} - size AS reach"
    )
    members = shared_shingles.count().selectExpr(
        "bucket", "node", "size", max_match_size_expr
    )
    return stored(members.where(f"reach * 100 >= size * {percent}L"))


def _select_bucket_pivots(members: DataFrame, n_pivots: int) -> DataFrame:
    """Keep the buckets that span multiple components and flag their pivots in ``leads``.

    The pivots are the member with the most slack (``reach - size``) and about ``n_pivots`` members sampled from outside
    the bucket's largest component.
    """
    component_stats = members.groupBy("bucket", "root").agg(
        F.expr("count(*) AS members"),
        F.expr("min(size) AS smallest"),
        F.expr("max(struct(reach - size AS slack, node)) AS typical"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.expr("sum(members) AS members"),
        F.expr("min(smallest) AS smallest"),
        F.expr("max(typical).node AS typical"),
        F.expr("max(struct(members, root)) AS main"),
    )
    is_sampled = f"root != main.root AND pmod(xxhash64(node, {n_pivots}), members - main.members) < {n_pivots}"
    pivot_exprs = (
        f"node = typical OR {is_sampled} AS leads",
        f"ceil(members / {MEMBERS_PER_SLICE}) AS slices",
    )
    unresolved = null_safe_join(
        members, bucket_stats.where("members > main.members"), ["bucket"]
    ).where("reach >= smallest")
    return unresolved.selectExpr(
        "bucket", "node", "size", "reach", "root", *pivot_exprs
    )


def _candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each pivot with its bucket's members in other components. Large buckets are salted to limit join skew."""
    node_struct = "struct(node, size, reach, root)"
    pivots = members.where("leads").selectExpr(
        "bucket", "explode(sequence(0L, slices - 1)) AS slice", f"{node_struct} AS a"
    )
    salted_members = members.selectExpr(
        "bucket", "pmod(xxhash64(node), slices) AS slice", f"{node_struct} AS b"
    )
    is_candidate = "a.root != b.root AND a.size <= b.reach AND b.size <= a.reach"
    pairs = pivots.join(salted_members, ["bucket", "slice"]).where(is_candidate)
    return pairs.selectExpr(
        "greatest(a.node, b.node) AS node", "least(a.node, b.node) AS pivot"
    ).distinct()
