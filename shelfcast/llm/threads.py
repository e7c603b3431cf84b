"""Reconstruct conversation threads from quoted email-style messages, using only built-in Spark functions.

A line's quote level is the number of leading `>` characters. A passage is a paragraph at one level or,
since replies often trim their quotes, one of its longer sentences or lines. Passages are lowercased and
stripped of whitespace before hashing, so re-wrapping does not affect the hash. To find a reply's parent,
its quotes are joined to their source messages on 64-bit hash and length: first as a full quote, including
nested quotes, and then passage by passage. Source messages are aggregated to one row per join key before
each join, so common text never causes a many-to-many join between its sources and the replies quoting it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_union,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.components import find_roots
from shelfcast.llm.corpus import bind_once, text_or_empty
from shelfcast.operators.ordering import with_row_number
from shelfcast.session import MaterializeFn, checkpoint, scratch_tables

QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
# Matches the end of an email attribution line ("... wrote:") in English, French, German and Spanish.
ATTRIBUTION_PATTERN = (
    r"(?iu)\b(wrote|writes|a écrit|schrieb[^:]{0,200}|escribió)\s?:\s*$"
)
SENTENCE_PATTERN = r"[^.!?。]+[.!?。]*"
# Shorter excerpts, such as "See you soon.", are too common to identify their source message.
MIN_EXCERPT_CHARACTERS = 30
PASSAGE_KEY = ["digest", "size"]


def link_replies(messages: DataFrame) -> DataFrame:
    """Group `messages` (`message_id`, `sent_at`, `role`, `text`) into threads by matching quoted text.

    Returns one row per message with `conversation_id` (the root message's id), its zero-based `position`
    in the conversation, reply `depth`, `message_id`, `parent_id`, the `quote_level` of the parent's text,
    `role`, and `content` (the text with quotes and attribution lines removed). Positions are ordered by
    depth and then time, so every reply comes after its parent.

    The parent is the earlier message quoted at the shallowest level, so a reply to a missing message
    attaches to the previous one in the thread. Ties are broken by most quoted text, then by recency.
    Text with several source messages is attributed to the one that matches the full quote, including
    nested quotes. If none matches, the quoted passage found in the fewest candidates disambiguates them.
    If several candidates remain, the text is attributed to the earliest, weighted by 1 / candidate count.

    Messages are ordered by `sent_at` and then id, nulls first; both may be of any sortable type. A message
    with no matching quote starts a conversation. Null text is treated as empty, and rows are deduplicated.
    """
    rows = messages.select(
        "sent_at", "message_id", "role", text_or_empty().alias("text")
    )
    node = struct(
        "sent_at", "message_id", xxhash64("role", "text").alias("variant")
    ).alias("node")
    parsed = rows.select(
        node,
        "role",
        bind_once(_parse_lines(col("text")), _extract_message_features).alias("parsed"),
    )
    with scratch_tables(messages.sparkSession) as materialize:
        deduplicated = materialize(
            parsed.dropDuplicates(["node"]).select("node", "role", "parsed.*")
        )
        parents = _find_parents(
            deduplicated.select("node", "layers", "passages"), materialize
        )
        node_roots = (
            deduplicated.select("node")
            .join(find_roots(parents, materialize), "node", "left")
            .select(
                "node",
                coalesce("root", "node").alias("root"),
                coalesce("depth", lit(0)).alias("depth"),
            )
        )
        turns = (
            with_row_number(materialize(node_roots), ["root"], ["depth", "node"])
            .join(deduplicated, "node")
            .join(parents, "node", "left")
        )
        return checkpoint(
            turns.select(
                col("root.message_id").alias("conversation_id"),
                (col("place") - 1).cast("long").alias("position"),
                "depth",
                "node.message_id",
                col("parent.message_id").alias("parent_id"),
                col("level").alias("quote_level"),
                "role",
                "content",
            )
        )


def build_chat_records(turns: DataFrame, turns_per_record: int = 256) -> DataFrame:
    """Convert `link_replies` output to chat records: `conversation_id`, `part` and `messages` in reply order.

    Conversations with more than `turns_per_record` messages are split into parts, numbered from 0.
    """
    message = struct("position", "message_id", "parent_id", "role", "content")
    parts = turns.groupBy(
        "conversation_id", floor(col("position") / turns_per_record).alias("part")
    )
    return parts.agg(sort_array(collect_list(message)).alias("messages"))


def _parse_lines(text: Column) -> Column:
    """Split a message into lines with their quote `level` and normalized text (`letters`), dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        quote_prefix = regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
        normalized_text = lower(
            regexp_replace(line, rf"(?U){QUOTE_PREFIX_PATTERN}\s*|\s+", "")
        )
        return struct(
            line.alias("text"),
            regexp_count(quote_prefix, lit(">")).alias("level"),
            normalized_text.alias("letters"),
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            quoted_line = when(
                next_line["letters"] == "", get(lines, index + 2)
            ).otherwise(next_line)
            return coalesce(quoted_line["level"] > line["level"], lit(False)) & line[
                "text"
            ].rlike(ATTRIBUTION_PATTERN)

        return F.filter(lines, lambda line, index: ~is_attribution(line, index))

    return bind_once(transform(split(text, r"\r?\n"), parse_line), drop_attributions)


def _extract_message_features(lines: Column) -> Column:
    """Extract a message's unquoted `content` and the `level`, `digest` and `size` of its `layers` and distinct `passages`.

    A layer is all the text at one quote level. Layers are sorted by level, ascending.
    """

    def build_layer(level: Column) -> Column:
        def hash_layer(normalized_text: Column) -> Column:
            return struct(
                level.alias("level"),
                xxhash64(normalized_text).alias("digest"),
                length(normalized_text).alias("size"),
            )

        return bind_once(
            array_join(
                F.filter(lines, lambda line: line["level"] == level)["letters"], ""
            ),
            hash_layer,
        )

    def encode_line(line: Column, index: Column) -> Column:
        previous_line = get(lines, index - 1)
        is_continuation = (previous_line["level"] == line["level"]) & (
            previous_line["letters"] != ""
        )
        prefix = when(is_continuation, "").otherwise(
            concat(lit("\n"), line["level"], lit(" "))
        )
        return concat(prefix, line["letters"])

    def split_sentences(encoded: Column) -> Column:
        level, normalized_text = _parse_passage(encoded)
        return transform(
            regexp_extract_all(normalized_text, lit(SENTENCE_PATTERN), 0),
            lambda sentence: concat_ws(" ", level, sentence),
        )

    def hash_passage(encoded: Column) -> Column:
        level, normalized_text = _parse_passage(encoded)
        return struct(
            level.cast("int").alias("level"),
            xxhash64(normalized_text).alias("digest"),
            length(normalized_text).alias("size"),
        )

    def add_excerpts(paragraphs: Column) -> Column:
        single_lines = transform(
            lines, lambda line: concat_ws(" ", line["level"], line["letters"])
        )
        excerpts = concat(flatten(transform(paragraphs, split_sentences)), single_lines)
        long_excerpts = F.filter(
            excerpts,
            lambda encoded: length(_parse_passage(encoded)[1])
            >= MIN_EXCERPT_CHARACTERS,
        )
        return array_union(paragraphs, long_excerpts)

    encoded_paragraphs = regexp_extract_all(
        array_join(transform(lines, encode_line), ""), lit(r"\n(\d+ [^\n]+)"), 1
    )
    unquoted_text = array_join(
        F.filter(lines, lambda line: line["level"] == 0)["text"], "\n"
    )
    passages = transform(bind_once(encoded_paragraphs, add_excerpts), hash_passage)
    levels = array_distinct(
        F.filter(lines, lambda line: line["letters"] != "")["level"]
    )
    layers = transform(sort_array(levels), build_layer)
    return struct(
        btrim(unquoted_text, lit(" \t\n")).alias("content"),
        layers.alias("layers"),
        passages.alias("passages"),
    )


def _parse_passage(encoded: Column) -> tuple[Column, Column]:
    """Split a passage encoded as "<level> <text>" into its quote level and normalized text."""
    return substring_index(encoded, " ", 1), substring_index(encoded, " ", -1)


def _find_parents(messages: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Return the `parent` of each reply `node` and the `level` at which that parent is quoted.

    Passage matching is a fallback for replies with no full-quote match. Every reply in a long thread
    may repeat the entire history, so most passages are deeply nested quotes. These are only needed
    when the shallowest quotes match several source messages or none.
    """
    level = col("level")
    min_quote_level = col("nearest")
    messages = messages.withColumn(
        "nearest", array_min(array_remove("layers.level", 0))
    )
    replies = messages.filter(min_quote_level.isNotNull())
    full_matches = materialize(_match_full_quotes(replies, messages))
    unmatched = materialize(
        replies.select("node").join(full_matches, "node", "left_anti")
    )
    if unmatched.isEmpty():
        return full_matches

    # `circle` is a hash of a passage's set of source messages, so passages with identical sources share it.
    first_source = F.min("node")
    source_count = count("*")
    source_set_hash = xxhash64(
        first_source, source_count, bit_xor(xxhash64("node"))
    ).alias("circle")
    passage_groups = _explode_passages(messages, level == 0).groupBy(*PASSAGE_KEY)
    sources = materialize(
        passage_groups.agg(
            first_source.alias("parent"), source_count.alias("writers"), source_set_hash
        )
    )
    replies = replies.join(unmatched, "node", "left_semi")
    direct_matches = materialize(
        _select_most_quoted_parent(
            _explode_passages(replies, level == min_quote_level),
            sources,
            messages,
            materialize,
        )
    )
    nested_replies = replies.filter(array_max("layers.level") > min_quote_level)
    orphans = materialize(
        nested_replies.select("node").join(direct_matches, "node", "left_anti")
    )
    if orphans.isEmpty():
        return full_matches.union(direct_matches)
    nested_quotes = _explode_passages(
        messages.join(orphans, "node", "left_semi"), level > min_quote_level
    )
    return full_matches.union(direct_matches).union(
        materialize(
            _select_most_quoted_parent(nested_quotes, sources, messages, materialize)
        )
    )


def _explode_passages(messages: DataFrame, condition: Column) -> DataFrame:
    return messages.select("node", "nearest", inline("passages")).filter(condition)


def _match_full_quotes(replies: DataFrame, messages: DataFrame) -> DataFrame:
    """Match each reply to a parent whose text and quotes equal the reply's quote, down to the reply's deepest level.

    A message that is quoted in full takes precedence over one with additional, deeper quotes.
    """
    layers = col("layers")
    min_quote_level = col("nearest")
    node = col("node")

    def build_join_key(layer_array: Column) -> list[Column]:
        return [
            xxhash64(layer_array).alias("digest"),
            aggregate(layer_array["size"], lit(0), lambda acc, x: acc + x).alias(
                "size"
            ),
        ]

    prefixes = messages.select(
        "node", "layers", posexplode("layers.level").alias("last", "level")
    )
    is_complete = (col("last") + 1 == size(layers)).alias("is_complete")
    prefix_groups = prefixes.select(
        "node", is_complete, *build_join_key(F.slice(layers, 1, col("last") + 1))
    ).groupBy(*PASSAGE_KEY)
    sources = prefix_groups.agg(
        F.min(node).alias("first"),
        F.min(when(col("is_complete"), node)).alias("complete"),
    )

    quoted_layers = F.filter(layers, lambda layer: layer["level"] > 0)
    rebased_layers = transform(
        quoted_layers,
        lambda layer: layer.withField("level", layer["level"] - min_quote_level),
    )
    matched = (
        replies.select("node", "nearest", *build_join_key(rebased_layers))
        .join(sources, PASSAGE_KEY)
        .filter(col("first") < node)
    )
    parent = when(col("complete") < node, col("complete")).otherwise(col("first"))
    return matched.select(
        "node", parent.alias("parent"), min_quote_level.alias("level")
    )


def _select_most_quoted_parent(
    quotes: DataFrame,
    sources: DataFrame,
    messages: DataFrame,
    materialize: MaterializeFn,
) -> DataFrame:
    matched = quotes.join(sources, PASSAGE_KEY).filter(col("parent") < col("node"))
    candidates = materialize(
        matched.groupBy("node", "level", "circle", "parent", "writers").agg(
            F.sum("size").alias("amount")
        )
    )
    ambiguous_quotes = candidates.filter(col("writers") > 1)
    if not ambiguous_quotes.isEmpty():
        candidates = candidates.filter(col("writers") == 1).unionByName(
            _disambiguate_parents(ambiguous_quotes, sources, messages)
        )
    weight = F.sum((col("amount") / col("writers")).cast("decimal(28, 12)")).alias(
        "weight"
    )
    scores = candidates.groupBy("node", "parent", "level").agg(weight)
    best = F.max(
        struct((-col("level")).alias("nearness"), "weight", "parent", "level")
    ).alias("best")
    return scores.groupBy("node").agg(best).select("node", "best.parent", "best.level")


def _disambiguate_parents(
    ambiguous_quotes: DataFrame, sources: DataFrame, messages: DataFrame
) -> DataFrame:
    """Refine the `parent` and source count (`writers`) of `ambiguous_quotes` using passages at the same or deeper levels.

    A passage at level n in a source message appears n levels deeper than the ambiguous text in a reply.
    The ambiguous text is itself part of this context, so an unresolved quote keeps its earliest source.
    """
    context_key = ["circle", "level", *PASSAGE_KEY]
    ambiguous_passages = sources.filter(col("writers") > 1).join(
        ambiguous_quotes.select("circle").distinct(), "circle", "left_semi"
    )
    candidates = (
        _explode_passages(messages, col("level") == 0)
        .join(ambiguous_passages, PASSAGE_KEY)
        .select("node", "circle")
        .distinct()
    )
    candidate_passages = candidates.join(messages, "node").select(
        "node", "circle", inline("passages")
    )
    context_sources = candidate_passages.groupBy(*context_key).agg(
        F.min("node").alias("parent"), count("*").alias("writers")
    )

    quote_key = ["node", "circle", "top", "amount"]
    reply_passages = (
        ambiguous_quotes.withColumnRenamed("level", "top")
        .join(messages, "node")
        .select(*quote_key, inline("passages"))
    )
    context_passages = reply_passages.withColumn(
        "level", col("level") - col("top")
    ).filter(col("level") >= 0)
    matched = context_passages.join(context_sources, context_key).filter(
        col("parent") < col("node")
    )
    rarest = F.min(struct("writers", (-col("size")).alias("brevity"), "parent")).alias(
        "rarest"
    )
    refined = (
        matched.groupBy(*quote_key)
        .agg(rarest)
        .select(*quote_key, "rarest.parent", "rarest.writers")
    )
    return refined.withColumnRenamed("top", "level")
