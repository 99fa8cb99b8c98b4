"""Exact and near-duplicate line removal across a corpus, keeping the first occurrence.

Two lines within k edits become equal once at most k characters are deleted from each. Candidate
pairs are therefore generated by joining on the hashes of these deletion variants, then verified by
edit distance (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007).

A line has one single-deletion variant per character, and almost none of them match another line.
Two lossless filters prune them. First, lines within k edits share one of k + 1 segments, so lines
without a segment match are skipped. Second, lines one edit apart are equal outside a short span,
so variants are only generated for deletions inside that span.

Lines one word edit apart are found the same way, using word-level segments and deletion variants.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.documents import document_key, pack_documents
from playmart.llm.line_hashes import DIGEST_COLUMNS, hash_lines
from playmart.operators.joins import skew_join
from playmart.operators.keyed import first_per_key, union_all
from playmart.storage.scratch import Store, materialize, work_tables

_ADDED_COLUMNS = ["n_exact_lines", "n_near_lines"]
_NO_GAP, _ANY_GAP = -1, -2


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, shared_words: int | None = None
) -> DataFrame:
    """Remove duplicate lines from `docs` (doc_id, text), preserving all rows and columns.

    A line is removed if any earlier line, retained or not, is within `max_edits` code point
    insertions, deletions or substitutions. Lines are split on line feeds, compared in full, and
    ordered by `doc_id`, then position. `n_exact_lines` and `n_near_lines` count the lines removed
    from each document and overwrite existing columns with those names. Use `max_edits` > 1 only for
    short lines, since the number of variants grows as line length to the power of `max_edits`.

    If `shared_words` is set, a line is also removed if it is within one word insertion, deletion or
    substitution of an earlier line and at least that many words match. The minimum prevents "Yes"
    from being treated as a duplicate of "No". Words are split on whitespace.

    Blank lines and null or empty texts are preserved. A text with all lines removed becomes empty.
    Null ids sort last, and texts with the same id are ordered deterministically. Duplicate rows are
    treated as one document and get the same result. Empty input returns no rows.
    """
    texts = docs.select(document_key().alias("key"), "text")
    with work_tables(docs.sparkSession) as store:
        lines = store(hash_lines(texts, max_edits, shared_words))
        segment_cols = (
            ["segments"] if shared_words is None else ["segments", "word_segments"]
        )
        lines = store(_find_duplicate_candidates(lines, segment_cols, store))
        first_occurrences = first_per_key(
            lines.filter(" OR ".join(segment_cols)), DIGEST_COLUMNS, ["place"]
        )
        candidates = store(
            _with_line_text(first_occurrences.select("place", *segment_cols), texts)
        )
        near_duplicates = store(
            _find_char_edit_duplicates(
                candidates.filter("segments").drop(*segment_cols), max_edits, store
            )
        )
        if shared_words is not None:
            near_duplicates = near_duplicates.union(
                store(
                    _find_word_edit_duplicates(
                        candidates.filter("word_segments"), shared_words, store
                    )
                )
            )
        duplicates = _find_exact_duplicates(lines).selectExpr(
            "place.*", "true AS is_exact"
        )
        duplicates = duplicates.union(near_duplicates.selectExpr("place.*", "false"))
        removals = duplicates.groupBy("key").agg(
            F.collect_set("number").alias("lost"),
            F.size(F.collect_set(F.when(F.col("is_exact"), F.col("number")))).alias(
                "exact"
            ),
        )
        removals = materialize(removals, "lost-lines").hint("shuffle_hash")

    joined = pack_documents(docs.drop(*_ADDED_COLUMNS), key=document_key()).join(
        removals, "key", "left"
    )
    joined = joined.withColumn(
        "lines", F.when(F.isnotnull("lost"), F.split("doc.text", "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "lost"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return joined.select(
        F.col("doc")
        .withField("text", F.coalesce(deduped_text, "doc.text"))
        .alias("doc"),
        F.zeroifnull("exact").alias("n_exact_lines"),
        F.zeroifnull(F.array_size("lost") - F.col("exact")).alias("n_near_lines"),
    ).select("doc.*", *_ADDED_COLUMNS)


def _split_words(line_col: str) -> Column:
    return F.array_remove(F.split(line_col, r"\s"), "")


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the `place` of each line identical to an earlier one (the zero-deletion variant)."""
    digest_stats = lines.groupBy(DIGEST_COLUMNS).agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    duplicate_digests = digest_stats.filter("count > 1").hint("shuffle_hash")
    return (
        skew_join(lines, duplicate_digests, DIGEST_COLUMNS)
        .filter("first < place")
        .select("place")
    )


def _find_duplicate_candidates(
    lines: DataFrame, segment_cols: list[str], store: Store
) -> DataFrame:
    """Return the `place` and digest of lines that may have an exact or near duplicate.

    Each of `segment_cols` is replaced by a flag for whether a different line shares a segment.
    Matching shuffles only hashes, so `place` is shuffled just once, in the final join.
    """
    duplicate_hashes = (
        lines.groupBy("hash_a").count().filter("count > 1").select("hash_a")
    )
    segment_matches = [
        store(_find_segment_matches(lines, col)).withColumn(col, F.lit(True))
        for col in segment_cols
    ]
    matches_by_hash = union_all([duplicate_hashes, *segment_matches]).groupBy("hash_a")
    flags = matches_by_hash.agg(
        *((F.count(col) > 0).alias(col) for col in segment_cols)
    )
    return skew_join(lines.drop(*segment_cols), flags.hint("shuffle_hash"), ["hash_a"])


def _find_segment_matches(lines: DataFrame, segment_col: str) -> DataFrame:
    """Return `hash_a` for lines that share a segment with a different line, not deduplicated."""
    segments = lines.select("hash_a", F.explode(segment_col).alias("segment"))
    is_shared = (F.min("hash_a") < F.max("hash_a")).alias("is_shared")
    shared_segments = (
        segments.groupBy("segment")
        .agg(is_shared)
        .filter("is_shared")
        .hint("shuffle_hash")
    )
    return skew_join(segments, shared_segments, ["segment"], "left_semi").select(
        "hash_a"
    )


def _with_line_text(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a `line` column containing the text at each row's `place`."""
    locations_by_doc = locations.groupBy("place.key").agg(
        F.collect_list(F.struct(*locations.columns)).alias("own")
    )
    matched_texts = first_per_key(
        texts.join(locations_by_doc.hint("shuffle_hash"), "key"), ["key"], ["key"]
    )
    lines = matched_texts.select(F.split("text", "\n").alias("lines"), "own")
    exploded = lines.select("lines", F.inline("own"))
    return exploded.selectExpr(*locations.columns, "lines[place.number] AS line")


def _find_char_edit_duplicates(
    lines: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Return the `place` of each of the distinct `lines` within `max_edits` of an earlier one.

    Lines that produce a variant through deletions at the same positions are equidistant from any
    other line with that variant, so only the earliest is joined, regardless of group size.
    """
    if max_edits == 1:
        spans = _find_differing_spans(lines, store)
    else:
        spans = lines.selectExpr("*", "0 AS start", "length(line) AS stop")
    variants = store(_generate_char_deletion_variants(spans, max_edits))
    first_occurrences = variants.groupBy(
        "variant", F.col("gaps").alias("other_gaps")
    ).agg(F.min("place").alias("other_place"))
    edit_positions = F.array_union("gaps", "other_gaps")
    pairs = (
        skew_join(variants, first_occurrences, ["variant"])
        .filter(
            (F.col("other_place") < F.col("place"))
            & (F.size(edit_positions) <= max_edits)
        )
        .select(
            "place",
            "other_place",
            F.array_min(edit_positions),
            F.col("size") - F.array_max(edit_positions),
        )
        .toDF("place", "other_place", "head", "tail")
        .distinct()
    )
    pairs_with_text = pairs.join(
        lines.toDF("other_place", "other"), "other_place"
    ).join(lines, "place")
    return (
        pairs_with_text.filter(_is_within_edit_distance(max_edits))
        .select("place")
        .distinct()
    )


def _find_differing_spans(lines: DataFrame, store: Store) -> DataFrame:
    """Return (place, line, start, stop) for spans outside which a line matches another line.

    Spans are defined on the shorter line of a pair: for length n, about sqrt(n) spans of about
    sqrt(n) characters each.
    """
    line_spans = (
        lines.selectExpr(
            "*", "explode(array(length(line), length(line) - 1)) AS shorter"
        )
        .selectExpr("*", "int(sqrt(shorter)) + 1 AS width")
        .selectExpr("*", "explode(sequence(0, shorter, width)) AS start")
        .selectExpr("*", "start + width AS stop")
    )
    context_hash_expr = "xxhash64(shorter, start, left(line, start), right(line, shorter - stop)) AS rest"
    hashed_spans = store(
        line_spans.selectExpr("place", "start", "stop", context_hash_expr)
    )
    shared_contexts = (
        hashed_spans.groupBy("rest").count().filter("count > 1").hint("shuffle_hash")
    )
    return skew_join(hashed_spans, shared_contexts, ["rest"], "left_semi").join(
        lines, "place"
    )


def _generate_char_deletion_variants(spans: DataFrame, max_edits: int) -> DataFrame:
    """Return (place, variant, size, gaps) for each deletion of up to `max_edits` span characters.

    `variant` is the hash of the remaining text, and `gaps` lists the deletion positions in that
    text in ascending order.
    """
    variants = spans.withColumn("gaps", F.array().cast("array<int>"))
    for _ in range(max_edits):
        last_index = F.least("stop", F.length("line")) - 1
        # Position start - 1 is a sentinel for no further deletions.
        deletion_pos = F.explode(
            F.sequence(F.col("start") - 1, F.greatest(last_index, F.col("start") - 1))
        )
        variants = variants.select("*", deletion_pos.alias("gap")).selectExpr(
            "place",
            "if(gap < start, line, overlay(line, '', gap + 1, 1)) AS line",
            "if(gap < start, gaps, array_append(gaps, gap)) AS gaps",
            "if(gap < start, stop, gap) AS start",
            "stop",
        )
    return variants.selectExpr(
        "place", "xxhash64(line) AS variant", "length(line) AS size", "gaps"
    )


def _is_within_edit_distance(max_edits: int) -> Column:
    """Check that `line` and `other` share a prefix and suffix, with the rest within `max_edits`."""
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    affixes, middles = [], []
    for line in (F.col("line"), F.col("other")):
        affixes.append(F.array(F.left(line, prefix_len), F.right(line, suffix_len)))
        middles.append(
            F.substring(line, prefix_len + 1, F.length(line) - prefix_len - suffix_len)
        )
    return (affixes[0] == affixes[1]) & (F.levenshtein(*middles, max_edits) >= 0)


def _find_word_edit_duplicates(
    lines: DataFrame, shared_words: int, store: Store
) -> DataFrame:
    """Return the `place` of each of the distinct `lines` within one word edit of an earlier one.

    Two such lines share a variant: either both delete a word at the same position, or one has no
    deletion. Only the earliest line per join key is joined, regardless of group size.
    """
    tokenized = lines.select("place", _split_words("line").alias("words"))
    variants = store(
        _generate_word_deletion_variants(tokenized).filter(
            F.col("size") >= shared_words
        )
    )
    shared_variants = store(variants.groupBy("variant").count().filter("count > 1"))
    variants = store(skew_join(variants, shared_variants, ["variant"], "left_semi"))
    deletion_pos = F.col("gap")
    join_keys = ["variant", "size", "kind"]
    index_kinds = F.array(deletion_pos, F.lit(_ANY_GAP))
    probe_kinds = F.when(deletion_pos == _NO_GAP, F.lit([_ANY_GAP])).otherwise(
        F.array(deletion_pos, F.lit(_NO_GAP))
    )
    first_occurrences = variants.withColumn("kind", F.explode(index_kinds)).groupBy(
        join_keys
    )
    first_occurrences = first_occurrences.agg(
        F.min(F.struct("place", "gap")).alias("first")
    )
    pairs = (
        skew_join(
            variants.withColumn("kind", F.explode(probe_kinds)),
            first_occurrences,
            join_keys,
        )
        .filter("first.place < place")
        .select(
            "place",
            "first.place",
            F.greatest(deletion_pos, "first.gap", F.lit(0)),
            "size",
        )
        .toDF("place", "other_place", "head", "size")
    )
    pairs = first_per_key(pairs, ["place", "other_place"], ["head", "size"])
    pairs_with_words = skew_join(
        pairs, tokenized.toDF("other_place", "other"), ["other_place"]
    )
    prefix_len = F.col("head")
    suffix_len = F.col("size") - F.col("head")
    affixes = [
        F.concat(
            F.slice(words_col, 1, prefix_len),
            F.slice(words_col, F.size(words_col) - suffix_len + 1, suffix_len),
        )
        for words_col in ("words", "other")
    ]
    return (
        pairs_with_words.join(tokenized, "place")
        .filter(affixes[0] == affixes[1])
        .select("place")
        .distinct()
    )


def _generate_word_deletion_variants(tokenized: DataFrame) -> DataFrame:
    """Return (place, variant, size, gap) for each original line and each single-word deletion.

    `variant` is the XOR of the (position, word) hashes of the `size` remaining words. A running
    XOR computes all variants of a line in one pass, regardless of line length.
    """
    # The trailing null is a sentinel for no deletion.
    padded_words = F.array_append("words", F.lit(None).cast("string"))
    word_rows = tokenized.repartition("place").select(
        "place", F.size("words").alias("count"), padded_words.alias("words")
    )
    word_rows = word_rows.select(
        "place", "count", F.posexplode_outer("words").alias("number", "word")
    )
    position = F.col("number")
    is_deletion = F.isnotnull("word")
    word_hash, shifted_hash = (
        F.when(is_deletion, F.xxhash64(position - shift, "word")).otherwise(0)
        for shift in (0, 1)
    )
    line_window = Window.partitionBy("place").orderBy("number")
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_xor = F.bit_xor(word_hash).over(running_window).bitwiseXOR(word_hash)
    suffix_xor = (
        F.bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window))
    )
    return word_rows.select(
        "place",
        prefix_xor.bitwiseXOR(suffix_xor).alias("variant"),
        (F.col("count") - is_deletion.cast("int")).alias("size"),
        F.when(is_deletion, position).otherwise(_NO_GAP).alias("gap"),
    )
