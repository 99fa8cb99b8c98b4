"""Near-duplicate document clustering using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets are collapsed into one node. Each bucket's center is compared
with its other members, which is linear in the bucket size and resolves most buckets.

Star edges miss similar pairs where neither member is similar to the center, so buckets that still
contain multiple groups go through an exact similarity join. Prefix filtering pairs only nodes from
different groups that share one of their rarest shingles, which prunes the large buckets caused by
boilerplate (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.documents import document_key, pack_documents
from playmart.llm.minhash import MinHashConfig, hash_shingles, compute_signature
from playmart.llm.task_memory import limit_arrow_batch_size
from playmart.operators.graph import connected_components
from playmart.operators.joins import skew_join
from playmart.operators.keyed import first_per_key
from playmart.storage.scratch import Store, materialize, work_tables


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text).

    Two documents are connected if the Jaccard similarity of their full-text shingle sets is at
    least `settings.min_percent` percent. `component_id` is the lowest id in the connected
    component, and that document is marked `kept`. Null texts and texts without words match nothing.
    Null ids sort last. If several texts in a group share its lowest id, only one is kept. Duplicate
    rows get the same result. Other columns are ignored. Empty input returns no rows.
    """
    return _find_canonical_documents(docs, settings).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows marked `kept` by `find_near_duplicate_groups`, with all input columns.

    Rows with the same id and text are deduplicated, keeping the first when ordered by their other
    columns cast to a string.
    """
    canonical_keys = (
        _find_canonical_documents(docs, settings)
        .filter("key = leader")
        .select("key")
        .hint("shuffle_hash")
    )
    canonical_docs = pack_documents(docs, key=document_key()).join(
        canonical_keys, "key", "left_semi"
    )
    tiebreaker = F.col("doc").dropFields("text").cast("string")
    return first_per_key(canonical_docs, ["key"], [tiebreaker]).select("doc.*")


def _find_canonical_documents(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return (key, size, leader) per document, where `leader` is the lowest key in its group."""
    texts = limit_arrow_batch_size(docs).select(document_key().alias("key"), "text")
    with work_tables(docs.sparkSession) as store:
        signatures = texts.select(
            "key", compute_signature(F.col("text"), settings).alias("signature")
        )
        signatures = store(signatures.select("key", "signature.*"))
        nodes = first_per_key(signatures.filter("size > 0"), ["digest"], ["key"])
        nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()))
        members = store(_find_collision_buckets(nodes))
        shingle_sets = store(_with_shingle_sets(texts, nodes, members, settings))
        groups = _groups(members, shingle_sets, settings.min_percent, store)

        group_min_keys = groups.groupBy("group").agg(F.min("key").alias("leader"))
        assignments = skew_join(groups, group_min_keys, ["group"]).select(
            "digest", "leader"
        )
        canonical_keys = first_per_key(
            assignments.union(nodes.select("digest", "key")), ["digest"], ["leader"]
        )
        labeled_docs = skew_join(
            signatures.drop("buckets"), canonical_keys, ["digest"], "left"
        )
        canonical_key = F.coalesce("leader", "key").alias("leader")
        return materialize(labeled_docs.select("key", "size", canonical_key), "leaders")


def _find_collision_buckets(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, size, company) for buckets containing more than one node.

    `company` is the total size of a node's collision buckets. An original document scores higher
    than its variants.
    """
    members = nodes.select(F.explode("buckets").alias("bucket"), "node", "size")
    collision_buckets = (
        members.groupBy("bucket").count().filter("count > 1").hint("shuffle_hash")
    )
    collision_count = F.sum("count").over(Window.partitionBy("node")).alias("company")
    return skew_join(members, collision_buckets, ["bucket"]).select(
        *members.columns, collision_count
    )


def _with_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Compute `shingles` only for nodes in `members`, since the sets are larger than the texts."""
    candidate_nodes = nodes.drop("buckets").join(
        members.select("node").distinct(), "node"
    )
    candidate_texts = first_per_key(
        texts.join(candidate_nodes.hint("shuffle_hash"), "key"), ["key"], ["node"]
    )
    return candidate_texts.withColumn(
        "shingles", hash_shingles(F.col("text"), settings)
    ).drop("text")


def _groups(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, store: Store
) -> DataFrame:
    """Label each node of `shingle_sets` with `group`, its connected component of verified edges."""

    def merge_groups(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        group_mapping = connected_components(
            _verify_candidate_pairs(pairs, shingle_sets, min_percent)
        ).toDF("group", "merged")
        joined = skew_join(groups, group_mapping, ["group"], "left")
        return store(
            joined.withColumn("group", F.coalesce("merged", "group")).drop("merged")
        )

    star_groups = merge_groups(
        shingle_sets.drop("shingles").withColumn("group", F.col("node")),
        _build_star_pairs(members),
    )
    unresolved_sets = shingle_sets.join(
        store(_find_unresolved_members(members, star_groups)), "node"
    )
    prefix_candidates = store(
        _filter_prefix_candidates(
            store(_build_prefix_index(unresolved_sets, min_percent))
        )
    )
    return (
        star_groups
        if prefix_candidates.isEmpty()
        else merge_groups(star_groups, _build_prefix_pairs(prefix_candidates))
    )


def _build_star_pairs(members: DataFrame) -> DataFrame:
    """Pair each bucket member `a` with the bucket center `b`, the node with the most collisions."""
    centers = first_per_key(members, ["bucket"], [F.desc("company"), "node"])
    endpoint = F.struct("node", F.col("node").alias("group"), "size")
    pairs = skew_join(
        members.select("bucket", endpoint.alias("a")),
        centers.select("bucket", endpoint.alias("b")),
        ["bucket"],
    )
    return pairs.filter("a != b").select("a", "b")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return group ids (a, b) for node pairs whose exact Jaccard similarity meets the threshold."""
    sizes = F.col("a.size"), F.col("b.size")
    pairs = pairs.filter(
        100 * F.least(*sizes) >= min_percent * F.greatest(*sizes)
    ).distinct()
    for side in "ab":
        side_sets = shingle_sets.select("node", "shingles").toDF(
            f"node_{side}", f"shingles_{side}"
        )
        pairs = pairs.join(
            side_sets.hint("shuffle_merge"), F.expr(f"{side}.node = node_{side}")
        )
    intersection_size = F.size(F.array_intersect("shingles_a", "shingles_b")).cast(
        "long"
    )
    verified_pairs = pairs.filter(
        (100 + min_percent) * intersection_size >= min_percent * sum(sizes)
    )
    return verified_pairs.selectExpr("a.group AS a", "b.group AS b")


def _find_unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return (node, group) for members of buckets that contain multiple groups."""
    labeled_members = members.join(groups.select("node", "group"), "node")
    is_mixed = (F.min("group") < F.max("group")).alias("is_mixed")
    mixed_buckets = labeled_members.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    unresolved_members = skew_join(
        labeled_members, mixed_buckets, ["bucket"], "left_semi"
    )
    return unresolved_members.select("node", "group").distinct()


def _build_prefix_index(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Build the prefix filtering index (passage, node, group, size, reach).

    A `passage` identifies all shingles that occur in the same set of nodes, spanning multiple
    groups. Only passages that could be the rarest one shared by a matching pair are indexed.
    `reach` is the largest set size a node can match if the pair shares no rarer passage.
    """
    node_cols = ["node", "group", "size"]
    postings = shingle_sets.select(*node_cols, F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.bit_xor(F.xxhash64("node")).alias("passage"),
        F.count("*").alias("holders"),
        (F.min("group") < F.max("group")).alias("is_shared"),
    )
    shared_postings = skew_join(
        postings, shingle_stats.filter("is_shared").hint("shuffle_hash"), ["shingle"]
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "passage")
    return (
        shared_postings.groupBy(*node_cols, "passage", "holders")
        .count()
        .withColumn("most", F.sum("count").over(frequency_window))
        .selectExpr(
            "passage",
            *node_cols,
            f"{100 + min_percent} * most div {min_percent} - size AS reach",
        )
        .filter(f"100 * reach >= {min_percent} * size")
    )


def _filter_prefix_candidates(prefix_index: DataFrame) -> DataFrame:
    """Keep entries that may match in their passage; `minor` flags all but its largest group."""
    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    group_stats = prefix_index.groupBy("passage", "group").agg(
        F.count("*").alias("nodes"), *size_bounds
    )
    passage_stats = group_stats.groupBy("passage").agg(
        F.count("*").alias("groups"),
        F.max(F.struct("nodes", "group")).alias("largest"),
        F.struct(*size_bounds).alias("best"),
    )
    return (
        skew_join(prefix_index, passage_stats.filter("groups > 1"), ["passage"])
        .filter("best.size <= reach AND size <= best.reach")
        .select(*prefix_index.columns, F.expr("group != largest.group AS minor"))
    )


def _build_prefix_pairs(candidates: DataFrame) -> DataFrame:
    """Return cross-group pairs (a, b) that satisfy both `reach` bounds, where `a` is `minor`."""
    endpoint = F.struct("node", "group", "size")
    pairs = skew_join(
        candidates.select("passage", endpoint.alias("b"), "reach", "minor"),
        candidates.filter("minor").select(
            "passage", endpoint.alias("a"), F.col("reach").alias("reach_a")
        ),
        ["passage"],
    )
    dedup_condition = "NOT minor OR a.group < b.group"
    return (
        pairs.filter(dedup_condition)
        .filter("a.size <= reach AND b.size <= reach_a")
        .select("a", "b")
    )
