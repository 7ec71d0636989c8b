"""Reconstruct reply threads from quoted text and format them as chats, using only built-in DataFrame functions.

Email and forum replies quote their parent message, with one `>` prefix per nesting level. Hashing the quoted passages
and joining them to their source messages recovers the reply tree. Each conversation is then sorted in reply order
and formatted without the redundant quotes. No step loads an entire long conversation into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.llm.documents import materialize_lookup
from quadrel.operators.ranking import rank
from quadrel.scaling import stage

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_QUOTE_MARKER = r"(?md)(?:^|\G)[ \t]*+>"
_ATTRIBUTION = r"(?md)^(>*+).*\b(?:wrote|writes|schrieb|écrit|escribió) ?:[ \t]*+\n(?:\1[ \t]*+\n)*+(?=\1>)"
_SAME_LEVEL_BLOCK = r"(?md)^(>*+).*+(?:\n\1(?!>).*+)*+"
_SENTENCE_END = r"(?<=[.!?])\s|(?<=[。！？])|\n\s*\n"
_LAYOUT_ROW_BYTES = 160


def build_threads(messages: DataFrame, max_messages: int = 64) -> DataFrame:
    """Sort messages (`conv_id`, `turn`, `role`, `text`) in reply order and strip quoted text.

    A passage is a line or a sentence, compared ignoring case, punctuation and line breaks. Its source is the earliest
    message in the conversation that contains it unquoted. A message's parent is the earlier source that it quotes at
    the lowest nesting level, with ties broken by longest quoted length, then by latest turn. If it quotes none, its
    parent is the previous message. Reply order is a pre-order traversal of this tree, with siblings in turn order.

    Returns `conv_id`, `part` and `messages`, with conversations split into parts of at most `max_messages`. Each
    message has `position` and `depth` (both zero-based), `quoted_turn` (the parent's turn, if linked by a quote),
    `role` and `text`. Quotes and their attribution lines, such as "Ann wrote:", are removed even if no source is found.

    Duplicate rows are dropped. Null `conv_id`s form one conversation. Null turns sort last, and ties on turn are
    broken by a hash. A null role becomes "unknown"; a null text is kept as an empty string. Long texts are not
    truncated, other columns are ignored, and empty input gives an empty result.
    """
    keyed_df = _identify(messages)
    links = stage(_quote_links(keyed_df), "quote-links")
    # Only oversized or quote-linked conversations need a layout. The rest fit one part and stay in turn order.
    oversized = (
        keyed_df.groupBy(_conversation_key())
        .count()
        .filter(F.col("count") > max_messages)
        .drop("count")
    )
    layout_convs = materialize_lookup(
        links.select(_conversation_key()).union(oversized).distinct(),
        "tangled-conversations",
    )
    keys = (
        keyed_df.select("message", _conversation_key())
        .join(layout_convs, "conversation", "left_semi")
        .select("message")
    )
    layout = materialize_lookup(
        _thread_layout(keys.distinct(), links), "layout", _LAYOUT_ROW_BYTES
    )

    unquoted_text = F.btrim(
        F.regexp_replace(_normalize_quotes("text"), r"(?md)^>.*+\n?", ""),
        F.lit(" \t\n"),
    )
    cleaned_df = keyed_df.withColumn(
        "text", F.when(_has_quote("text"), unquoted_text).otherwise(F.col("text"))
    )
    sorted_messages = "sort_array(collect_set(struct(position, message, depth, quoted_turn, role, text)))"
    fields = "nvl(m.position, i) AS position, nvl(m.depth, i) AS depth, m.message.turn, m.quoted_turn, m.role, m.text"
    return (
        cleaned_df.join(layout, "message", "left")
        .groupBy(
            "message.conv_id", F.expr(f"nvl(position, 0) div {max_messages:d} AS part")
        )
        .agg(
            F.expr(
                f"transform({sorted_messages}, (m, i) -> struct({fields})) AS messages"
            )
        )
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Run `build_threads` and explode the result to one row per message."""
    return build_threads(messages).select("conv_id", F.inline("messages"))


def format_chats(threads: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Apply a chat template to the output of `build_threads`. The template takes a role and a text.

    Returns `conv_id`, `part`, `n_messages`, `n_linked` (messages linked by a quote), `turns` in reply order and `chat`.
    """
    formatted = F.transform(
        "messages",
        lambda message: F.format_string(template, message["role"], message["text"]),
    )
    return threads.select(
        "conv_id",
        "part",
        F.size("messages").alias("n_messages"),
        F.size(F.array_compact("messages.quoted_turn")).alias("n_linked"),
        F.col("messages.turn").alias("turns"),
        F.array_join(formatted, "").alias("chat"),
    )


def _identify(messages: DataFrame) -> DataFrame:
    """Assign each row a `message` key that sorts in turn order. The key is a struct so that joins are null-safe."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    message_key = F.struct(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("digest"),
    )
    return messages.select(
        message_key.alias("message"), role.alias("role"), text.alias("text")
    )


def _conversation_key() -> Column:
    return F.struct("message.conv_id").alias("conversation")


def _has_quote(text_col: str) -> Column:
    return F.col(text_col).contains(">") & F.col(text_col).rlike(_QUOTE_MARKER)


def _normalize_quotes(text_col: str) -> Column:
    """Normalize each line's quote prefix to exactly one `>` per nesting level and remove attribution lines."""
    text = F.regexp_replace(text_col, r"\r\n?", "\n")
    return F.regexp_replace(
        F.regexp_replace(text, _QUOTE_MARKER, ">"), _ATTRIBUTION, ""
    )


def _hash_passages(messages: DataFrame) -> DataFrame:
    """Return the hash, length and quote `level` (0 if unquoted) of each normalized passage in each message."""
    block = F.explode(
        F.regexp_extract_all(_normalize_quotes("text"), F.lit(_SAME_LEVEL_BLOCK), 0)
    )
    blocks = messages.select("message", block.alias("block"))
    body = F.regexp_replace("block", r"(?md)^>++", "")
    raw_passages = F.concat(F.split(body, "\n"), F.split(body, _SENTENCE_END))
    normalized = F.transform(
        raw_passages,
        lambda passage: F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", ""),
    )
    level = F.length(F.regexp_extract("block", "^>*+", 0)).alias("level")
    passages = blocks.select("message", level, "block").withColumn(
        "words", F.explode(F.array_distinct(normalized))
    )
    return passages.filter("words != ''").select(
        _conversation_key(),
        "message",
        "level",
        F.xxhash64("words").alias("passage"),
        F.length("words").alias("length"),
    )


def _quote_links(messages: DataFrame) -> DataFrame:
    """Link each `message` that quotes an earlier message to its parent, returned as `original`."""
    quotes = stage(
        _hash_passages(messages.filter(_has_quote("text"))).filter("level > 0"),
        "quotes",
    )
    convs_with_quotes = materialize_lookup(
        quotes.select("conversation").distinct(), "quoting-conversations"
    )
    candidates = messages.select("*", _conversation_key()).join(
        convs_with_quotes, "conversation", "left_semi"
    )
    unquoted = _hash_passages(candidates).filter("level = 0")
    sources = stage(
        unquoted.groupBy("conversation", "passage").agg(
            F.min("message").alias("original")
        ),
        "originals",
    )
    matches = quotes.join(sources, ["conversation", "passage"]).filter(
        "original < message"
    )
    match_lengths = matches.groupBy("message", "original", "level").agg(
        F.sum("length").alias("length")
    )
    return match_lengths.groupBy("message").agg(
        F.expr("max_by(original, (-level, length, original)) AS original")
    )


def _thread_layout(message_keys: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each message's `position`, `depth` and `quoted_turn`. `place` is its global rank in turn order."""
    ranked = rank(message_keys, ["message"]).rows.select("*", _conversation_key())
    first_ranks = stage(
        ranked.groupBy("conversation").agg(F.min("place").alias("first")),
        "first-places",
    )
    ranked_links = links.join(
        ranked.selectExpr("message AS original", "place AS quoted"), "original"
    )
    replies = ranked_links.selectExpr(
        "message", "quoted", "original.turn AS quoted_turn"
    )
    linked = ranked.join(first_ranks, "conversation").join(replies, "message", "left")
    tree = stage(
        linked.withColumn(
            "parent", F.expr("nvl(quoted, if(place > first, place - 1, NULL))")
        ),
        "reply-tree",
    )
    # Skip the traversal for conversations without branches, where reply order equals turn order.
    branching = materialize_lookup(
        tree.filter("parent < place - 1").select("conversation").distinct(), "branching"
    )
    preorder = _traverse_preorder(
        tree.join(branching, "conversation", "left_semi").select("place", "parent")
    )
    return tree.join(preorder, "place", "left").selectExpr(
        "message",
        "quoted_turn",
        "nvl(position, place - first) AS position",
        "nvl(depth, place - first) AS depth",
    )


def _traverse_preorder(nodes: DataFrame) -> DataFrame:
    """Compute each node's pre-order `position` and `depth` using an Euler tour (Tarjan and Vishkin, 1985).

    The tour enters the node with `place` p at step 2p and exits it at step 2p + 1. Each step points to its predecessor,
    and pointer doubling computes prefix sums in O(log n) iterations, where n is the size of the largest conversation.
    """
    children = rank(
        nodes.selectExpr("place AS node", "parent"), ["parent", "node"]
    ).rows
    prev_siblings = children.selectExpr("place + 1 AS place", "parent", "node AS elder")
    last_children = children.groupBy(F.col("parent").alias("node")).agg(
        F.max("node").alias("youngest")
    )
    tree = children.join(prev_siblings, ["place", "parent"], "left").join(
        last_children, "node", "left"
    )
    entry_sql = "(2 * node, nvl(2 * elder + 1, 2 * parent), 1L, 1L)"
    exit_sql = "(2 * node + 1, nvl(2 * youngest + 1, 2 * node), 0L, -1L)"
    steps = stage(
        tree.selectExpr(
            f"inline(array({entry_sql}, {exit_sql})) AS (step, before, entered, depth)"
        ),
        "tour",
    )
    while not (pending := steps.filter("before IS NOT NULL")).isEmpty():
        predecessors = steps.select(
            F.col("step").alias("before"),
            F.struct("before", "entered", "depth").alias("earlier"),
        )
        updated_steps = pending.join(predecessors, "before").selectExpr(
            "step",
            "earlier.before",
            "entered + earlier.entered",
            "depth + earlier.depth",
        )
        steps = stage(steps.filter("before IS NULL").union(updated_steps), "tour")
    entry_steps = steps.filter("step % 2 = 0")
    return entry_steps.selectExpr(
        "step div 2 AS place", "entered - 1 AS position", "depth - 1 AS depth"
    )
