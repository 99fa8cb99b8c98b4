"""Reconstruct conversation threads from messages that quote their parent, such as emails and posts.

A quoted line starts with one `>` per level. Each quote level is split into passages, which are
normalised and hashed. A quoted passage is matched to the latest earlier message that contains it
unquoted, and a message's parent is the one that matches most of its quoted text. A quoted paragraph
with no exact match is treated as an excerpt and found by a substring search using word shingles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.expressions import let
from playmart.llm.ordering import with_exclusive_running_max, with_exclusive_running_sum
from playmart.operators.joins import skew_join
from playmart.operators.keyed import first_per_key, union_all
from playmart.storage.scratch import Store, materialize, work_tables

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
_ATTRIBUTION_PATTERN = r"\b(wrote|writes):\s*$"
_IRREGULAR_WHITESPACE_PATTERN = r"\s{2,}|[\t-\r]"
_SENTENCE_END_PATTERN = r"(?<=[.!?]) |(?<=[。！？]) ?"
_WORDS_PER_SHINGLE = 3


def link_replies(messages: DataFrame) -> DataFrame:
    """Thread `messages` (message_id, sent, role, text) into conversations and strip their quotes.

    Returns (message_id, parent_id, conversation_id, turn, role, text). `parent_id` is the message
    being replied to; if that message is missing, a deeper quote level links to its ancestor. A
    message with no parent starts a conversation at turn 0 and supplies the conversation id. Each
    reply is one `turn` after its parent in the same conversation, so siblings share a turn. Quoted
    lines and attribution lines such as "Ada wrote:" are removed from `text`.

    Matching ignores case, whitespace and line wrapping. A quote can be a full text, paragraph, line
    or sentence of any length, or any other span of at least three words. `sent` can be any sortable
    type; nulls sort first and ties are broken by id. Rows are deduplicated on `sent` and id,
    including nulls, keeping the text that sorts last. A null text is treated as empty and a null
    role is preserved. Other columns are ignored, and empty input returns no rows.
    """
    keyed = messages.select(
        F.struct("sent", "message_id").alias("message"), "role", "text"
    )
    keyed = first_per_key(keyed, ["message"], [F.desc("text"), F.desc("role")])
    with work_tables(messages.sparkSession) as store:
        parsed = store(_parse_lines(keyed))
        parents = store(_find_parents(parsed, store))
        turns = _compute_turns(parents, store)
        unquoted_lines = F.filter("lines", lambda line: line["depth"] == 0)["content"]
        linked = parsed.join(parents, "message", "left").join(turns, "message", "left")
        linked = linked.select(
            "message.message_id",
            F.col("parent.message_id").alias("parent_id"),
            F.coalesce("ancestor", "message")["message_id"].alias("conversation_id"),
            F.zeroifnull("turn").alias("turn"),
            "role",
            F.btrim(F.array_join(unquoted_lines, "\n"), F.lit("\n")).alias("text"),
        )
        return materialize(linked, "replies")


def format_conversations(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Format the output of `link_replies` as (conversation_id, part, message_ids, parent_ids, text).

    Each turn is rendered as `<|role|>`, a newline and its text; a null role becomes `unknown`.
    Messages are ordered by turn, then id. Conversations can branch, so `parent_ids` holds the parent
    of each entry in `message_ids`. Conversations are split into parts of at most `turns_per_part`
    messages, which bounds row size regardless of thread depth or fan-out.
    """
    formatted = F.format_string(
        "<|%s|>\n%s", F.coalesce("role", F.lit("unknown")), "text"
    )
    sort_keys = ["turn", "message_id"]
    tiebreakers = ["parent_id", "text"]
    messages = turns.select(
        "conversation_id", *sort_keys, "parent_id", formatted.alias("text")
    )
    ranked = with_exclusive_running_sum(
        messages, "position", F.lit(1), sort_keys, ["conversation_id"], tiebreakers
    )
    part = F.floor(F.col("position") / turns_per_part).alias("part")
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_keys, *tiebreakers)))
    parts = ranked.groupBy("conversation_id", part).agg(sorted_turns.alias("turns"))
    return parts.select(
        "conversation_id",
        "part",
        F.col("turns.message_id").alias("message_ids"),
        F.col("turns.parent_id").alias("parent_ids"),
        F.array_join("turns.text", "\n").alias("text"),
    )


def _parse_lines(messages: DataFrame) -> DataFrame:
    """Replace `text` with `lines` of quote `depth` and `content`, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        depth = F.length(
            F.translate(F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), " \t", "")
        )
        content = F.when(
            depth > 0, F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")
        ).otherwise(line)
        content = F.when(content.rlike(r"\S"), content).otherwise("")
        return F.struct(depth.alias("depth"), content.alias("content"))

    def is_body_line(line: Column, i: Column) -> Column:
        next_line = F.get("lines", i + 1)
        line_after_next = F.get("lines", i + 2)
        candidate_quote = F.when(next_line["content"] == "", line_after_next).otherwise(
            next_line
        )
        is_attribution = (candidate_quote["depth"] > line["depth"]) & line[
            "content"
        ].rlike(_ATTRIBUTION_PATTERN)
        return ~is_attribution.eqNullSafe(True)

    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n"), parse_line)
    parsed = messages.select("message", "role", lines.alias("lines"))
    return parsed.withColumn("lines", F.filter("lines", is_body_line))


def _extract_quote_levels(parsed: DataFrame) -> DataFrame:
    """Return normalised text per quote level as (message, depth, whole, nested, paragraphs, lines).

    `nested` combines a level with the next deeper one. It disambiguates messages with identical
    text, such as "Yes.", by what they quote.
    """

    def join_levels(num_levels: int) -> Column:
        def mask_other_levels(line: Column) -> Column:
            is_in_range = (line["depth"] - F.col("depth")).between(0, num_levels - 1)
            return F.when(is_in_range, line["content"]).otherwise("")

        return F.array_join(F.transform("lines", mask_other_levels), "\n")

    def normalise_line(line: Column) -> Column:
        collapsed = F.regexp_replace(
            line["content"], _IRREGULAR_WHITESPACE_PATTERN, " "
        )
        return line.withField("content", F.lower(F.trim(collapsed)))

    def unwrap_lines(passage: Column) -> Column:
        return F.array_join(F.array_remove(F.split(passage, "\n"), ""), " ")

    normalised = parsed.select(
        "message", F.transform("lines", normalise_line).alias("lines")
    )
    depths = F.array_distinct(
        F.filter("lines", lambda line: line["content"] != "")["depth"]
    )
    levels = normalised.select("message", "lines", F.explode(depths).alias("depth"))
    levels = levels.select(
        "message", "depth", join_levels(1).alias("own"), join_levels(2).alias("nested")
    )
    paragraphs = F.array_remove(F.transform(F.split("own", "\n\n"), unwrap_lines), "")
    return levels.select(
        "message",
        "depth",
        unwrap_lines(F.col("own")).alias("whole"),
        unwrap_lines(F.col("nested")).alias("nested"),
        F.array_distinct(paragraphs).alias("paragraphs"),
        F.split("own", "\n").alias("lines"),
    )


def _hash_passages(levels: DataFrame) -> DataFrame:
    """Hash each level's passages, returning (message, depth, passage, size, is_paragraph).

    Only unquoted text is split into sentences. Otherwise a "Thanks." quoted from a missing message
    would match an unrelated one.
    """
    blocks = F.array_union("paragraphs", "lines")
    sentences = F.flatten(
        F.transform(blocks, lambda block: F.split(block, _SENTENCE_END_PATTERN))
    )
    sentences = F.when(F.col("depth") == 0, sentences).otherwise(F.array())
    texts = F.array_union(
        "paragraphs", F.concat(F.array("whole", "nested"), "lines", sentences)
    )
    level_texts = levels.select(
        "message",
        "depth",
        F.size("paragraphs").alias("paragraphs"),
        texts.alias("texts"),
    )
    passages = level_texts.select(
        "*", F.posexplode(F.array_remove("texts", "")).alias("number", "text")
    )
    return passages.select(
        "message",
        "depth",
        _digest("text").alias("passage"),
        F.length("text").alias("size"),
        (F.col("number") < F.col("paragraphs")).alias("is_paragraph"),
    )


def _digest(text_col: str) -> Column:
    return F.unhex(F.md5(text_col))


def _match_quotes_to_sources(hashed: DataFrame, key: str) -> DataFrame:
    """Return quoted rows with `parent`, the latest earlier message that has their `key` unquoted."""
    source_message = F.when(F.col("depth") == 0, F.col("message"))
    # A message's quotes sort before its unquoted text, so it never matches itself.
    flagged = hashed.withColumn("is_own", F.col("depth") == 0)
    linked = with_exclusive_running_max(
        flagged, "parent", source_message, ["message", "is_own"], within=[key]
    )
    return linked.filter("NOT is_own").drop("is_own")


def _explode_shingles(text_col: str) -> Column:
    """Explode normalised text into one row per distinct word shingle hash."""

    def hash_shingles(words: Column) -> Column:
        num_shingles = F.size(words) - _WORDS_PER_SHINGLE + 1
        starts = F.when(num_shingles > 0, F.sequence(F.lit(1), num_shingles))
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, _WORDS_PER_SHINGLE))
        )

    return F.explode(
        F.array_distinct(let(hash_shingles, words=F.split(text_col, " ")))
    ).alias("run")


def _match_excerpts_to_sources(
    parsed: DataFrame, unmatched: DataFrame, store: Store
) -> DataFrame:
    """Return (message, depth, parent, size) for `unmatched` paragraphs found in an earlier message.

    Each distinct excerpt uses its rarest shingle as a blocking key to select candidate texts. It is
    then treated as a passage of every candidate that contains it.
    """
    join_keys = ["message", "depth", "passage"]
    quoted_levels = _extract_quote_levels(
        parsed.join(unmatched, "message", "left_semi")
    ).filter("depth > 0")
    excerpts = quoted_levels.select(
        "message", "depth", F.explode_outer("paragraphs").alias("text")
    )
    excerpts = excerpts.withColumn("passage", _digest("text"))
    excerpts = store(excerpts.join(unmatched.select(*join_keys, "size"), join_keys))
    sources = _extract_quote_levels(parsed).filter("depth = 0")

    distinct_excerpts = first_per_key(
        excerpts.select("passage", "text"), ["passage"], ["text"]
    )
    excerpt_shingles = store(
        distinct_excerpts.select("passage", _explode_shingles("text"))
    )
    source_shingles = sources.select("message", _explode_shingles("whole"))
    source_shingles = store(
        skew_join(
            source_shingles,
            excerpt_shingles.select("run").distinct(),
            ["run"],
            "left_semi",
        )
    )
    shingle_counts = skew_join(
        excerpt_shingles, source_shingles.groupBy("run").count(), ["run"]
    )
    rarest_shingles = first_per_key(shingle_counts, ["passage"], ["count", "run"]).join(
        distinct_excerpts, "passage"
    )
    candidates = skew_join(source_shingles, rarest_shingles, ["run"])
    candidate_pairs = skew_join(
        candidates, sources.select("message", "depth", "whole"), ["message"]
    )
    matches = candidate_pairs.filter(F.contains("whole", "text")).select(join_keys)
    linked = _match_quotes_to_sources(
        store(union_all([excerpts.drop("text"), matches])), "passage"
    )
    return linked.filter("parent IS NOT NULL").select(
        "message", "depth", "parent", "size"
    )


def _find_parents(parsed: DataFrame, store: Store) -> DataFrame:
    """Return (message, parent), using the best match at the shallowest quote level that has one."""
    quotes = store(
        _match_quotes_to_sources(
            store(_hash_passages(_extract_quote_levels(parsed))), "passage"
        )
    )
    unmatched = quotes.filter("is_paragraph AND parent IS NULL")
    matched = quotes.filter("parent IS NOT NULL")
    if not unmatched.isEmpty():
        matched = union_all(
            [matched, _match_excerpts_to_sources(parsed, unmatched, store)]
        )
    scores = matched.groupBy("message", "depth", "parent").agg(
        F.sum("size").alias("size")
    )
    best_matches = first_per_key(
        scores, ["message"], ["depth", F.desc("size"), F.desc("parent")]
    )
    return best_matches.select("message", "parent")


def _compute_turns(parents: DataFrame, store: Store) -> DataFrame:
    """Return (message, ancestor, turn): each reply's conversation root and its distance from it.

    Uses pointer jumping: each iteration follows the ancestor's pointer, doubling the distance covered.
    """
    active = store(parents.selectExpr("message", "parent AS ancestor", "1L AS turn"))
    resolved = [active.limit(0)]
    while not active.isEmpty():
        pointers = union_all([active, *resolved]).toDF("ancestor", "further", "steps")
        updated = skew_join(active, pointers, ["ancestor"], "left").select(
            "message",
            F.coalesce("further", "ancestor").alias("ancestor"),
            (F.col("turn") + F.zeroifnull("steps")).alias("turn"),
            # A jump shorter than the current distance has reached a root.
            F.col("steps").eqNullSafe(F.col("turn")).alias("is_moving"),
        )
        updated = store(updated)
        resolved.append(updated.filter("NOT is_moving").drop("is_moving"))
        active = updated.filter("is_moving").drop("is_moving")
    return union_all(resolved)
