"""Jaccard similarity joins over sets represented as distinct (owner, element) rows.

In this module, a *member* is a (size, owner) struct that identifies a set and sorts smallest first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.keyed import top_n_per_key, union_all
from playmart.operators.partitions import get_shuffle_partitions
from playmart.operators.sequences import with_position
from playmart.storage.scratch import materialize

_TILE_SIZE = 1024
_GIANTS = 10
_ELEMENTS_PER_TASK = 50_000
_BANDS_PER_GROUP = 8
_PAIR_COLUMNS = ["size", "owner", "partner_size", "partner"]


def find_similar_pairs(
    sets_df: DataFrame,
    threshold: float,
    min_size: int = 1,
    bands: int = 96,
    rows_per_band: int = 4,
    crowd_size: int = 64,
) -> DataFrame:
    """Return (owner, partner, similarity) for pairs at or above `threshold`, with owner < partner.

    MinHash LSH generates candidate pairs, which are verified against the full sets. Similarities
    are therefore exact, but a pair with similarity s is missed with probability
    (1 - s ** rows_per_band) ** bands, or 0.2% for s = 0.5 with the defaults.

    One very frequent element can put many otherwise dissimilar sets in the same bucket. Buckets
    larger than `crowd_size` are therefore split by prefix filtering, which loses no matching pairs.
    """
    members = materialize(_get_set_members(sets_df, min_size), "sets")
    buckets_df = _band_signatures(members, bands, rows_per_band)
    buckets_df = materialize(_drop_singleton_groups(buckets_df, "bucket"), "buckets")
    pairs_df = _generate_pairs_in_groups(
        buckets_df.filter(F.col("owners") <= crowd_size), "bucket"
    )
    hot_buckets_df = buckets_df.filter(F.col("owners") > crowd_size)
    if not hot_buckets_df.isEmpty():
        split_df = skew_join(
            _select_prefix_elements(members, threshold), hot_buckets_df, ["member"]
        )
        split_df = split_df.select(
            F.xxhash64("bucket", "element").alias("bucket"), "member"
        )
        pairs_df = pairs_df.union(
            _bucket_mates(split_df, min_members=2).filter("left < right")
        )

    candidates_df = (
        pairs_df.filter(F.col("left.size") >= threshold * F.col("right.size"))
        .select("left.*", "right.*")
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )
    elements_df = members.select("member.owner", "element")
    return (
        skew_join(candidates_df, elements_df, ["owner"])
        .join(
            elements_df.toDF("partner", "element"), ["partner", "element"], "left_semi"
        )
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
        .select(
            F.least("owner", "partner").alias("owner"),
            F.greatest("owner", "partner").alias("partner"),
            _jaccard().alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def find_nearest_neighbors(
    sets_df: DataFrame, count: int, min_overlap: int = 1, crowd_size: int = 256
) -> DataFrame:
    """Return each owner's `count` most similar partners sharing at least `min_overlap` elements.

    The result (owner, position, partner, shared, similarity) is exact, with ties broken by lowest
    partner. Pairs are generated directly only for elements with at most `crowd_size` owners, which
    keeps that work linear in the input. More frequent (hot) elements are handled by
    `_add_hot_element_overlaps`, which avoids enumerating all owner pairs.
    """
    members = materialize(
        _drop_singleton_groups(_get_set_members(sets_df, min_overlap), "element"),
        "members",
    )
    pair_counts_df = (
        _generate_pairs_in_groups(
            members.filter(F.col("owners") <= crowd_size), "element"
        )
        .select("left.*", "right.*")
        .toDF(*_PAIR_COLUMNS)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )
    symmetric_pairs = F.stack(
        F.lit(2), *_PAIR_COLUMNS, *_PAIR_COLUMNS[2:], *_PAIR_COLUMNS[:2]
    ).alias(*_PAIR_COLUMNS)
    overlaps_df = pair_counts_df.select(symmetric_pairs, "shared")
    hot_df = members.filter(F.col("owners") > crowd_size)
    if not hot_df.isEmpty():
        overlaps_df = _add_hot_element_overlaps(overlaps_df, hot_df, count)

    scored_df = overlaps_df.filter(F.col("shared") >= min_overlap).withColumn(
        "similarity", _jaccard()
    )
    ranked_df = top_n_per_key(
        scored_df, ["owner"], [F.desc("similarity"), "partner"], count
    )
    return ranked_df.select("owner", "position", "partner", "shared", "similarity")


def _add_hot_element_overlaps(
    overlaps_df: DataFrame, hot_df: DataFrame, count: int
) -> DataFrame:
    """Add shared hot elements to `overlaps_df`, plus candidate pairs that share only hot elements.

    Owners with identical hot elements form a group (the `circle` column), and overlaps are counted
    between groups: one element with a million owners yields a single group. Many less frequent hot
    elements would fragment that group into single owners again. The few hottest elements are
    therefore encoded in a bitmask and generate pairs of masks rather than pairs of groups. The
    number of masks doesn't grow with the data.
    """
    hottest_df, other_hot_df, groups_df = _group_by_hot_elements(hot_df)
    masks_df = groups_df.select("member", F.col("circle.mask").alias("circle"))
    group_overlaps_df = _count_group_overlaps(other_hot_df, groups_df)
    mask_overlap = F.bit_count(
        F.col("circle.mask").bitwiseAND(F.col("partner_circle.mask"))
    )
    hot_overlap = F.zeroifnull("crowds") + F.zeroifnull(mask_overlap)

    owners_df, partners_df = _alias_pair_sides(groups_df)
    direct_pairs_df = skew_join(overlaps_df, owners_df, ["size", "owner"], "left")
    direct_pairs_df = skew_join(
        direct_pairs_df, partners_df, ["partner_size", "partner"], "left"
    )
    # Most owners may fall in one group, so joins on the group key need skew handling.
    direct_pairs_df = lookup_join(
        direct_pairs_df, group_overlaps_df, ["circle", "partner_circle"]
    )

    candidate_dfs = [
        direct_pairs_df.select(
            *_PAIR_COLUMNS, (F.col("shared") + hot_overlap).alias("shared")
        ),
        _top_hot_element_pairs(
            groups_df, group_overlaps_df.withColumn("crowds", hot_overlap), count
        ),
        _top_hot_element_pairs(
            masks_df, _count_group_overlaps(hottest_df, masks_df), count
        ),
    ]
    return (
        union_all(candidate_dfs)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
    )


def _group_by_hot_elements(hot_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the hottest elements' rows, the remaining rows, and each member's group (`circle`)."""
    frequencies_df = hot_df.select("owners", "element").distinct()
    hottest_df = frequencies_df.orderBy(F.desc("owners"), "element").limit(_GIANTS)
    hottest_array_df = hottest_df.agg(F.collect_list("element").alias("giants"))
    bits_df = materialize(
        hottest_array_df.select(F.posexplode("giants").alias("bit", "element")),
        "giants",
    )
    indexed_df = hot_df.join(F.broadcast(bits_df), "element", "left")

    mask = F.zeroifnull(F.expr("bit_or(shiftleft(1, bit))")).alias("mask")
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), "element")).alias(seed) for seed in "ab"
    ]
    groups_df = indexed_df.groupBy("member").agg(
        F.struct(mask, *fingerprint).alias("circle")
    )
    is_hottest = F.isnotnull("bit")
    return (
        indexed_df.filter(is_hottest),
        indexed_df.filter(~is_hottest),
        materialize(groups_df, "circles"),
    )


def _count_group_overlaps(hot_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Count the hot elements shared by overlapping groups, as (circle, partner_circle, crowds)."""
    group_elements_df = (
        skew_join(hot_df, groups_df, ["member"]).select("element", "circle").distinct()
    )
    return materialize(
        _bucket_mates(group_elements_df.toDF("bucket", "member"))
        .groupBy(F.col("left").alias("circle"), F.col("right").alias("partner_circle"))
        .agg(F.count("*").alias("crowds")),
        "circle-overlaps",
    )


def _top_hot_element_pairs(
    groups_df: DataFrame, group_overlaps_df: DataFrame, count: int
) -> DataFrame:
    """Return pairs that could rank in the top `count` on group overlap alone, reported as `shared`.

    Among partners with the same overlap, those with the smallest sets are the most similar, so it
    is enough to keep the smallest `count` + 1 (one of them may be the owner itself).
    """
    owners_df, partners_df = _alias_pair_sides(groups_df)
    size_order = ["partner_size", "partner"]
    top_partners_df = top_n_per_key(
        partners_df, ["partner_circle"], size_order, count + 1
    )
    top_partners_df = skew_join(group_overlaps_df, top_partners_df, ["partner_circle"])
    top_partners_df = top_n_per_key(
        top_partners_df, ["circle", "crowds"], size_order, count + 1
    )
    pairs_df = lookup_join(
        owners_df, materialize(top_partners_df, "best-in-crowds"), ["circle"], "inner"
    )
    return pairs_df.filter("owner != partner").select(
        *_PAIR_COLUMNS, F.col("crowds").alias("shared")
    )


def _alias_pair_sides(groups_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return members and their groups twice: with owner column names and with partner ones."""
    owners_df = groups_df.select("member.*", "circle")
    return owners_df, owners_df.toDF("partner_size", "partner", "partner_circle")


def _get_set_members(sets_df: DataFrame, min_size: int) -> DataFrame:
    """Return (element, member) for sets with at least `min_size` elements."""
    sizes_df = sets_df.groupBy("owner").agg(F.count("*").alias("size"))
    with_size_df = skew_join(
        sets_df, sizes_df.filter(F.col("size") >= min_size), ["owner"]
    )
    return with_size_df.select("element", F.struct("size", "owner").alias("member"))


def _drop_singleton_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Drop single-row groups and add the group size as `owners`."""
    group_sizes_df = (
        members.groupBy(group_col)
        .agg(F.count("*").alias("owners"))
        .filter("owners > 1")
    )
    return skew_join(members, group_sizes_df, [group_col])


def _jaccard() -> Column:
    return F.col("shared") / (F.col("size") + F.col("partner_size") - F.col("shared"))


def _select_prefix_elements(members: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each set's rarest elements that any two similar sets must share one.

    This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).
    """
    with_frequency_df = skew_join(
        members, members.groupBy("element").count(), ["element"]
    )
    ranked_df = with_position(
        with_frequency_df, ["member"], ["count", "element"], "rarity"
    )
    size = F.col("member.size")
    return ranked_df.filter(F.col("rarity") <= size - F.ceil(threshold * size) + 1)


def _band_signatures(members: DataFrame, bands: int, rows_per_band: int) -> DataFrame:
    """Return (bucket, member) per set and band, hashing the band's MinHash values into a bucket.

    Rows are first repartitioned by set, with very large sets salted, so that minimums are aggregated
    before the next shuffle. Using only a few bands per row keeps the aggregate within codegen limits.
    """
    salt = F.pmod(F.hash("element"), F.ceil(F.col("size") / _ELEMENTS_PER_TASK))
    band_offsets = F.sequence(F.lit(0), F.lit(bands - 1), F.lit(_BANDS_PER_GROUP))

    def hash_band(band: int) -> Column:
        seeds = range(band * rows_per_band, (band + 1) * rows_per_band)
        return F.xxhash64(*(F.expr(f"min(xxhash64(code, {seed}))") for seed in seeds))

    return (
        members.select("member.*", "element")
        .repartition(get_shuffle_partitions(members), "owner", salt)
        .withColumn("first_band", F.explode(band_offsets))
        .withColumn("code", F.xxhash64("element", "first_band"))
        .groupBy("owner", "size", "first_band")
        .agg(F.array(*map(hash_band, range(_BANDS_PER_GROUP))).alias("buckets"))
        .select(
            F.explode(F.slice("buckets", 1, bands - F.col("first_band"))).alias(
                "bucket"
            ),
            F.struct("size", "owner").alias("member"),
        )
    )


def _generate_pairs_in_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Return member pairs (left, right) per group, with left < right. Groups must be small."""
    return (
        members.repartition(get_shuffle_partitions(members), group_col)
        .groupBy(group_col)
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .selectExpr("members", "posexplode(members) AS (place, left)")
        .selectExpr(
            "left", "explode(slice(members, place + 2, size(members))) AS right"
        )
    )


def _bucket_mates(members: DataFrame, min_members: int = 1) -> DataFrame:
    """Self-join members by bucket to get (left, right) pairs, for buckets of any size.

    Large buckets are split into tiles so that no task compares more than about 1,000 x 1,000
    members.
    """
    sizes_df = members.groupBy("bucket").count().filter(F.col("count") >= min_members)
    num_tiles = F.ceil(F.col("count") / _TILE_SIZE)
    tiled_df = skew_join(members, sizes_df, ["bucket"]).select(
        "bucket",
        F.pmod(F.xxhash64("member"), num_tiles),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)),
        "member",
    )
    left_df = tiled_df.toDF("bucket", "row", "column", "left")
    right_df = tiled_df.toDF("bucket", "column", "row", "right").hint("shuffle_hash")
    return left_df.join(right_df, ["bucket", "row", "column"]).select("left", "right")
