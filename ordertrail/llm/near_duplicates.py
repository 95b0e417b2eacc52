"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

Identical texts are deduplicated into one node, and nodes with a matching MinHash signature band
share an LSH bucket. Each candidate pair is prefiltered with a sequential Bayesian test and then
verified against its full shingle sets. To avoid generating all pairs in a bucket:

1. Compare each member with the bucket leader, the member that shares the most bands with other
   nodes. This links most of a duplicate group with about one comparison per member.
2. In buckets that still contain multiple groups, compare members of different groups in
   bounded-size tiles (see `tiles`), which emit only the links that connect groups.
3. Merge the linked groups using connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    monotonically_increasing_id,
    posexplode_outer,
    sha2,
    struct,
    unhex,
    when,
)

from ordertrail.llm.minhash import MinHash
from ordertrail.llm.tiles import find_cross_group_links
from ordertrail.llm.workers import (
    Columns,
    materialize_with_cleanup,
    temp_column_name,
    encode_utf8,
    with_arrow_columns,
)
from ordertrail.operators.components import connected_components
from ordertrail.operators.joins import null_safe_join


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    block_size: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, adding `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the document's connected component, including its own, and
    `kept` marks that document as the representative. Texts that are null or have no words are never
    linked. A null id is chosen only if the group has no other id. If different texts share the
    smallest id, the one with the smallest digest is kept. Duplicate rows get identical results.

    Each task compares about `block_size` by `block_size` signatures at a time.
    """
    clusters = _cluster_distinct_texts(documents, minhash, block_size, doc_id, text)
    digest_col = temp_column_name("digest")
    cluster_col = temp_column_name("outcome")
    cluster_lookup = clusters.select(
        col("digest").alias(digest_col), struct("*").alias(cluster_col)
    )
    joined = documents.withColumn(digest_col, _digest(text)).join(
        cluster_lookup, digest_col, "left"
    )
    document_id = col(doc_id)
    cluster = col(cluster_col)
    has_no_shingles = cluster["n_shingles"] == 0
    output_columns = {
        "n_shingles": cluster["n_shingles"],
        "component_id": when(has_no_shingles, document_id).otherwise(
            cluster["component_id"]
        ),
        "kept": has_no_shingles
        | (cluster["chosen"] & document_id.eqNullSafe(cluster["component_id"])),
    }
    return joined.withColumns(output_columns).drop(digest_col, cluster_col)


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    block_size: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the original rows that `find_near_duplicates` keeps, deduplicated by id and text."""
    clusters = _cluster_distinct_texts(documents, minhash, block_size, doc_id, text)
    key_col = temp_column_name("key")
    chosen_col = temp_column_name("chosen")
    representatives = clusters.filter("chosen").select(
        _row_key(col("digest"), "component_id").alias(key_col),
        col("chosen").alias(chosen_col),
    )
    deduplicated = documents.withColumn(
        key_col, _row_key(_digest(text), doc_id)
    ).dropDuplicates([key_col])
    is_blank = ~encode_utf8(text).cast("string").rlike(r"[^\x20\x09-\x0D]")
    return (
        deduplicated.join(representatives, key_col, "left")
        .filter(col(chosen_col) | is_blank)
        .drop(key_col, chosen_col)
    )


def _digest(text: str) -> Column:
    return unhex(sha2(encode_utf8(text), 256))


def _row_key(digest: Column, doc_id: str) -> Column:
    return struct(col(doc_id).alias("doc"), digest.alias("digest"))


def _cluster_distinct_texts(
    documents: DataFrame, minhash: MinHash, block_size: int, doc_id: str, text: str
) -> DataFrame:
    """Return `digest`, `n_shingles`, `component_id` and a `chosen` flag for each distinct text."""
    rows = documents.select(
        col(doc_id).alias("doc"),
        _digest(text).alias("digest"),
        encode_utf8(text).alias("text"),
    )
    with_signatures = with_arrow_columns(
        rows, minhash.sign, ["text"], "n_shingles long, signature binary"
    )
    distinct_texts = with_signatures.groupBy("digest").agg(
        F.min("doc").alias("doc"),
        *(first(name).alias(name) for name in ("n_shingles", "signature")),
    )
    nodes = materialize_with_cleanup(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )
    signatures = nodes.filter(col("n_shingles") > 0).select("node", "signature")
    members = _assign_lsh_buckets(signatures, minhash)

    join_key = _row_key(col("digest"), "doc").alias("key")
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    texts = rows.select(join_key, "text").dropDuplicates(["key"])
    candidates = materialize_with_cleanup(
        texts.join(
            candidate_nodes.select(join_key, "node", "n_shingles", "signature"), "key"
        )
    )
    groups = _group_candidates(members, candidates, minhash, block_size)

    grouped = nodes.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
    representative = F.min(struct(col("doc").isNull(), "doc", "digest")).alias("first")
    return materialize_with_cleanup(
        null_safe_join(
            grouped, grouped.groupBy("group").agg(representative), ["group"]
        ).select(
            "digest",
            "n_shingles",
            col("first.doc").alias("component_id"),
            (col("first.digest") == col("digest")).alias("chosen"),
        )
    )


def _assign_lsh_buckets(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `bucket`, `band`, `node` and a `leader` (weight, node) struct for shared buckets."""
    banded = signatures.select(
        "node", posexplode_outer(minhash.buckets("signature")).alias("band", "bucket")
    )
    shared_buckets = banded.groupBy("bucket").count().filter(col("count") > 1)
    weight = F.sum("count").over(Window.partitionBy("node"))
    members = materialize_with_cleanup(
        null_safe_join(banded, shared_buckets, ["bucket"], "inner").withColumn(
            "weight", weight
        )
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("weight", "node")).alias("leader")
    )
    return materialize_with_cleanup(
        null_safe_join(members.select("bucket", "band", "node"), leaders, ["bucket"])
    )


def _group_candidates(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Assign each candidate `node` a `group`, identified by a node in its connected component."""
    non_leaders = members.filter(col("node") != col("leader.node"))
    leader_pairs = non_leaders.select(
        "node", col("leader.node").alias("other"), "leader.weight"
    )
    # Materialize between prefiltering and verification so no task needs two Python workers.
    prefiltered = materialize_with_cleanup(
        _prefilter_pairs(leader_pairs.distinct(), candidates, minhash)
    )
    links = materialize_with_cleanup(_verify_pairs(prefiltered, candidates, minhash))
    max_weight_links = links.groupBy("node").agg(
        F.max(struct("weight", "other")).alias("heaviest")
    )
    groups = materialize_with_cleanup(
        candidates.join(max_weight_links, "node", "left").select(
            "node", "n_shingles", coalesce("heaviest.other", "node").alias("group")
        )
    )
    cross_group_links = find_cross_group_links(
        non_leaders.join(groups, "node"), candidates, minhash, block_size
    )
    return _merged(
        groups,
        links.drop("weight").unionByName(materialize_with_cleanup(cross_group_links)),
    )


def _join_pair_values(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Join the value of `column` for both nodes of each pair, as `of_node` and `of_other`."""
    for side in ("node", "other"):
        values = candidates.select(
            col("node").alias(side), col(column).alias(f"of_{side}")
        )
        pairs = pairs.join(values, side)
    return pairs


def _prefilter_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    def compare_signatures(left: pa.Array, right: pa.Array) -> Columns:
        signatures = minhash.matrix(pa.concat_arrays([left, right]))
        pair_indices = np.arange(len(left))
        return [
            np.isin(
                pair_indices,
                minhash.survivors(signatures, pair_indices, pair_indices + len(left))[
                    0
                ],
            )
        ]

    signature_pairs = _join_pair_values(pairs, candidates, "signature")
    tested = with_arrow_columns(
        signature_pairs, compare_signatures, ["of_node", "of_other"], "passes boolean"
    )
    return tested.filter("passes").select(*pairs.columns)


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    def verify(left: pa.Array, right: pa.Array) -> Columns:
        return [list(map(minhash.linked, left.to_pylist(), right.to_pylist()))]

    text_pairs = _join_pair_values(pairs, candidates, "text")
    verified = with_arrow_columns(
        text_pairs, verify, ["of_node", "of_other"], "linked boolean"
    )
    return verified.filter("linked").select(*pairs.columns)


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge groups connected by `links` and return each node's updated group."""
    edges = _join_pair_values(links, groups, "group").selectExpr(
        "of_node AS source", "of_other AS target"
    )
    components = connected_components(edges).withColumnRenamed("node", "group")
    merged_group = coalesce("component", "group").alias("group")
    return materialize_with_cleanup(
        groups.join(components, "group", "left").select("node", merged_group)
    )
