"""Format conversations for training and parse them back, using Spark expressions.

Consecutive turns with the same role are merged into one message of the form::

    <|im_start|>role
    first turn<|im_sep|>second turn<|im_end|>

followed by a newline. Inside a role or text, ``<|`` is escaped as ``<\\|``, and a sequence that
already has backslashes gets one more. This prevents marker injection and is reversible.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from hexdemand.llm.columns import text_or_empty
from hexdemand.llm.groups import skew_join_groups, anti_join_groups, with_offsets
from hexdemand.sources.scratch import stage

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
LOSS_ROLES = ("assistant",)
_ROLE_NEWLINE_TOKEN = "<|newline|>"

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
# Spark samples keys to choose range partition bounds, so keys include only a prefix of the text.
_RANGE_KEY_CHARS = 64
_DIGEST_COLUMNS = {"transcript": "turns_sha256", "loss": "loss_sha256"}


def format_chats(
    turns: DataFrame,
    *,
    loss_roles: Sequence[str] = LOSS_ROLES,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    The result has ``conv_id``, ``part``, ``n_messages``, ``formatted`` and ``loss_spans``: the
    zero-based offset and length, in code points, of each turn's text whose role is in `loss_roles`.

    To bound task size, conversations are split every `turns_per_part` turns, with one row per
    zero-based ``part``. Concatenating the parts in order gives the full conversation. A message is
    counted in the part where it starts. A part that continues a message has that message's role as
    ``continued_role``, which is otherwise null.

    Turn numbers are used only for ordering and may have gaps or repeat. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept as repeated turns. Null
    roles and texts are treated as empty, rows with a null ``conv_id`` form one conversation, and
    other columns are ignored.
    """
    short_chats, parts = _collect_turns(turns, turns_per_part)
    return _format_parts(short_chats.unionByName(parts), loss_roles)


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text into an array of the original turns, each with ``role`` and ``text``.

    Turns that continue a message from an earlier part are assigned `continued_role`.
    """

    def parse_message(message: Column) -> Column:
        role, is_continuation = substring_index(message, "\n", 1), message.startswith(
            SEPARATOR
        )
        header_length = when(is_continuation, len(SEPARATOR)).otherwise(
            length(role) + 1
        )
        texts = split(substr(message, header_length + 1), _quote_regex(SEPARATOR))
        role = unescape(replace(role, lit(_ROLE_NEWLINE_TOKEN), lit("\n")))
        role = when(is_continuation, continued_role).otherwise(role).alias("role")
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    pattern = rf"(?s)(?:{_quote_regex(START)}|\A(?={_quote_regex(SEPARATOR)}))(.*?){_quote_regex(END)}"
    terminated = concat(formatted, lit(END))
    return flatten(
        transform(regexp_extract_all(terminated, lit(pattern)), parse_message)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def audit_chats(
    turns: DataFrame, *, turns_per_part: int = 1024, max_gathered_bytes: int = 1 << 23
) -> DataFrame:
    """Format and re-parse each conversation, and report counts and digests for the round trip.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` hashes all text in the loss mask. Spark cannot hash incrementally, so the parts
    of a transcript of up to `max_gathered_bytes` are concatenated first. Larger transcripts are
    streamed through Python in order, so they are never fully held in memory.
    """
    formatted = col("formatted")
    parsed_turns = col("read_back")
    lines = transform(
        parsed_turns, lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    count_columns = ("n_turns", "loss_chars", "formatted_chars", "n_messages")

    def format_and_parse(grouped_df: DataFrame) -> DataFrame:
        chats = _format_parts(grouped_df, LOSS_ROLES)
        texts = chats.withColumn(
            "read_back", parse_turns(formatted, chats.continued_role)
        ).select(
            "conv_id",
            "part",
            size(parsed_turns).cast("long").alias("n_turns"),
            length(formatted).cast("long").alias("formatted_chars"),
            col("n_messages").cast("long"),
            array_join(lines, "").alias("transcript"),
            array_join(extract_loss_texts(formatted, col("loss_spans")), "").alias(
                "loss"
            ),
        )
        return texts.withColumn("loss_chars", length("loss").cast("long"))

    short_chats, parts = map(format_and_parse, _collect_turns(turns, turns_per_part))
    short_chats = short_chats.withColumns(
        {digest: sha2(text, 256) for text, digest in _DIGEST_COLUMNS.items()}
    )
    long_chats = _aggregate_parts(parts, count_columns, max_gathered_bytes)
    return long_chats.union(short_chats.select(long_chats.columns)).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_messages",
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _aggregate_parts(
    parts: DataFrame, count_columns: Sequence[str], max_gathered_bytes: int
) -> DataFrame:
    """For each conversation, sum `count_columns` and hash the texts of its parts in order."""

    def hash_parts(text: str) -> Column:
        sorted_parts = sort_array(collect_list(struct("part", text)))
        return sha2(array_join(sorted_parts[text], ""), 256).alias(
            _DIGEST_COLUMNS[text]
        )

    # Not staged: Parquet is read in batches of thousands of rows, too many for texts this long.
    parts = parts.withColumn("chat", struct("conv_id"))
    totals = parts.groupBy("chat").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.sum(octet_length("transcript")).alias("n_bytes"),
        F.max("part").alias("last_part"),
    )
    totals = stage(totals, "chat-totals")
    large_chats = totals.filter(col("n_bytes") > max_gathered_bytes)
    large_chats = broadcast(large_chats.select("chat", "last_part"))
    small_chat_parts = parts.join(large_chats, "chat", "left_anti")
    digests = small_chat_parts.groupBy("chat").agg(*map(hash_parts, _DIGEST_COLUMNS))
    if not large_chats.isEmpty():
        digests = digests.union(
            parts.join(large_chats, "chat")
            .repartition("chat")
            .sortWithinPartitions("chat", "part")
            .selectExpr("chat", "part = last_part AS is_last", *_DIGEST_COLUMNS)
            .mapInArrow(_stream_digests, digests.schema)
        )
    return totals.join(digests, "chat").select(
        "chat.conv_id", *count_columns, *_DIGEST_COLUMNS.values()
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash sorted parts incrementally, keeping only the hash state between batches."""
    hashers = [hashlib.sha256() for _ in _DIGEST_COLUMNS]
    for batch in batches:
        for row, is_last in enumerate(batch["is_last"].to_pylist()):
            for hasher, text in zip(hashers, _DIGEST_COLUMNS):
                hasher.update(batch[text][row].as_buffer())
            if is_last:
                values = [
                    batch["chat"].take([row]),
                    *([h.hexdigest()] for h in hashers),
                ]
                yield pa.record_batch(values, ["chat", *_DIGEST_COLUMNS.values()])
                hashers = [hashlib.sha256() for _ in _DIGEST_COLUMNS]


def _collect_turns(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Collect sorted ``turns`` per ``conv_id`` and ``part``.

    Returns the single-part conversations and the parts of longer ones as separate DataFrames.
    ``role_before`` and ``role_after`` are the roles of the turns adjacent to a part, if any.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    # Wrap the id in a struct to get a null-safe join key.
    keyed_df = turns.select(
        struct("conv_id").alias("chat"),
        isnull("turn").alias("unnumbered"),
        "turn",
        *[text_or_empty(name).alias(name) for name in ("role", "text")],
    )
    turn_counts = keyed_df.groupBy("chat").count()
    long_chats = stage(
        turn_counts.filter(col("count") > turns_per_part), "long-conversations"
    )
    turn = struct(*_TURN_ORDER)
    index_in_part = col("position") - col("part") * turns_per_part
    neighbours = {"role_before": -1, "role_after": turns_per_part}

    def collect_sorted(turn: Column) -> Column:
        return sort_array(collect_list(turn)).alias("turns")

    short_chats = (
        anti_join_groups(keyed_df, long_chats, ["chat"], "count")
        .groupBy("chat")
        .agg(collect_sorted(turn))
    )
    short_chats = short_chats.withColumns(
        dict.fromkeys(neighbours, lit(None).cast("string"))
    )
    assigned_df = _assign_parts(
        skew_join_groups(keyed_df, long_chats, ["chat"], "count"), turns_per_part
    )
    parts = assigned_df.groupBy("chat", "part").agg(
        collect_sorted(when(index_in_part.between(0, turns_per_part - 1), turn)),
        *[
            F.max(when(index_in_part == index, col("role"))).alias(name)
            for name, index in neighbours.items()
        ],
    )
    return (
        short_chats.select(
            "chat.conv_id", lit(0).cast("long").alias("part"), "turns", *neighbours
        ),
        parts.filter(size("turns") > 0).select(
            "chat.conv_id", "part", "turns", *neighbours
        ),
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Number the turns of each ``chat`` and assign each to its ``part`` and any part it borders.

    Duplicate rows are collapsed to a count and expanded at the end, so they also span parts.
    """
    distinct_df = df.groupBy("chat", *_TURN_ORDER).agg(count("*").alias("copies"))
    range_key = [*_TURN_ORDER[:-1], left("text", lit(_RANGE_KEY_CHARS))]
    parts_sql = f"""sequence(
        greatest(offset - 1, 0) div {turns_per_part}, (offset + copies) div {turns_per_part})"""
    part_start = col("part") * turns_per_part
    first_position = greatest("offset", part_start - 1)
    last_position = least(
        col("offset") + col("copies") - 1, part_start + turns_per_part
    )
    return (
        with_offsets(distinct_df, "chat", range_key, ["text"], "copies")
        .withColumn("part", explode(expr(parts_sql)))
        .repartition("chat", "part")
        .withColumn("position", explode(sequence(first_position, last_position)))
    )


def _format_parts(grouped_df: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    turns = col("turns")
    messages = col("messages")
    is_continuation = col("role_before").eqNullSafe(
        try_element_at(turns, lit(1))["role"]
    )
    has_continuation = col("role_after").eqNullSafe(
        try_element_at(turns, lit(-1))["role"]
    )

    def render(message: Column, index: Column) -> Column:
        return _render_message(
            message,
            (index == 0) & is_continuation,
            (index == size(messages) - 1) & has_continuation,
        )

    return grouped_df.withColumn("messages", _merge_turns(turns)).select(
        "conv_id",
        "part",
        (size(messages) - is_continuation.cast("int")).alias("n_messages"),
        array_join(transform(messages, render), "").alias("formatted"),
        _compute_loss_spans(messages, loss_roles, is_continuation).alias("loss_spans"),
        when(is_continuation, col("role_before")).alias("continued_role"),
    )


def _merge_turns(turns: Column) -> Column:
    """Escape sorted turns and merge consecutive turns with the same role into messages."""

    def escape_turn(turn: Column) -> Column:
        role = replace(escape(turn["role"]), lit("\n"), lit(_ROLE_NEWLINE_TOKEN))
        return struct(role.alias("role"), array(escape(turn["text"])).alias("texts"))

    def merge_or_append(messages: Column, current: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        extended = current.withField("texts", concat(last["texts"], current["texts"]))
        merged = array_append(F.slice(messages, 1, size(messages) - 1), extended)
        return when(last["role"] == current["role"], merged).otherwise(
            array_append(messages, current)
        )

    return aggregate(
        transform(turns, escape_turn), array().cast(_MESSAGES_TYPE), merge_or_append
    )


def _render_message(
    message: Column, is_continuation: Column, has_continuation: Column
) -> Column:
    header = concat(lit(START), message["role"], lit("\n"))
    return concat(
        when(is_continuation, SEPARATOR).otherwise(header),
        array_join(message["texts"], SEPARATOR),
        when(has_continuation, "").otherwise(END),
    )


def _compute_loss_spans(
    messages: Column, loss_roles: Sequence[str], is_continuation: Column
) -> Column:
    """Compute the offset and length of each `loss_roles` text in the `_render_message` output."""

    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def scan_message(state: Column, message: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            span = struct(acc["position"].alias("start"), length(text).alias("length"))
            spans = when(
                message["role"].isin(*loss_roles), array_append(acc["spans"], span)
            )
            position = acc["position"] + length(text) + len(SEPARATOR)
            return make_state(position, spans.otherwise(acc["spans"]))

        body_start = state["position"] + len(START) + length(message["role"]) + 1
        return aggregate(
            message["texts"],
            make_state(body_start, state["spans"]),
            scan_text,
            lambda acc: make_state(
                acc["position"] - len(SEPARATOR) + len(END), acc["spans"]
            ),
        )

    # A continued message starts with a separator instead of a header.
    header_length = len(START) + length(get(messages, 0)["role"]) + 1
    start = when(is_continuation, len(SEPARATOR) - header_length).otherwise(0)
    return aggregate(
        messages, make_state(start, array().cast(_SPANS_TYPE)), scan_message
    )["spans"]


def _quote_regex(marker: str) -> str:
    return rf"\Q{marker}\E"
