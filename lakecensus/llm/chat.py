"""Build chat examples from multi-party dialogues, using each participant as the assistant."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    get,
    last,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from lakecensus.llm.frames import column
from lakecensus.operators.partitioning import join_lookup, add_row_numbers
from lakecensus.sources.workspace import materialize

UNKNOWN_SPEAKER = "unknown"
_TURN_ORDER = ("unnumbered", "turn", "speaker", "text_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to render a message. Defaults to ChatML."""

    start: str = "<|im_start|>"
    name_prefix: str = " name="
    header_end: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"

    def header(self, message: Column) -> Column:
        """Render the header that precedes a message's content."""
        name = concat(lit(self.name_prefix), message["name"])
        return concat_ws(
            "", lit(self.start), message["role"], name, lit(self.header_end)
        )

    def defuse(self, text: Column) -> Column:
        """Escape start and end markers by inserting a space, to prevent message injection."""
        for marker in filter(None, (self.start, self.end)):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


CHATML = ChatTemplate()


def rotate_perspectives(
    turns_df: DataFrame,
    *,
    conversation_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = CHATML,
    turns_per_part: int = 512,
) -> DataFrame:
    """Build one training example per conversation and participant.

    The ``perspective`` participant takes the assistant role, and the others become named users.
    ``system_speakers`` keep the system role and get no example. Each example has ``messages``
    (role, name, content), the rendered ``text``, and ``loss_spans`` within that text: half-open
    code point ranges that cover only the assistant's content and end markers.

    Conversations longer than ``turns_per_part`` turns are split into rows indexed by ``part``, so
    that no task holds the whole conversation. Every participant gets every part, with no loss spans
    if they have no turns in it. Later parts repeat the conversation's leading system turns and, if
    they start with the assistant, the last preceding user turn. Repeated turns are loss-masked.

    Turns with a null order value sort last; ties are broken by speaker, then by a hash of the text.
    Duplicate rows are removed, and null text is treated as empty. A null speaker becomes the user
    ``unknown`` and gets no example, so a conversation with only null and system speakers produces
    none. Rows with a null conversation ID form one conversation. Extra columns are ignored, and
    empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    text = coalesce(column(text_column), lit(""))
    normalized_df = turns_df.select(
        struct(column(conversation_column).alias("id")).alias("conversation"),
        column(order_column).isNull().alias("unnumbered"),
        column(order_column).alias("turn"),
        column(speaker_column).cast("string").alias("speaker"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    perspectives_df = _build_perspectives(
        normalized_df, system_speakers, turns_per_part
    )
    messages = transform(
        "turns", lambda turn: _build_message(turn, system_speakers, template)
    )
    return perspectives_df.withColumn("messages", messages).select(
        col("conversation.id").alias(conversation_column),
        "part",
        "perspective",
        "messages",
        _render_messages(template).alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )


def _build_perspectives(
    df: DataFrame, system_speakers: Sequence[str], turns_per_part: int
) -> DataFrame:
    """Collect ``turns`` per ``part`` and ``perspective``, numbering only long conversations."""

    def group_turns(turns_df: DataFrame, part: Column) -> DataFrame:
        participant = when(~col("speaker").isin(*system_speakers), col("speaker"))
        return turns_df.groupBy("conversation", part.cast("bigint").alias("part")).agg(
            sort_array(collect_set(struct(*_TURN_ORDER, "text"))).alias("turns"),
            collect_set(participant).alias("participants"),
        )

    def build_single_part(turns_df: DataFrame) -> DataFrame:
        perspectives_df = group_turns(turns_df, lit(0)).withColumn(
            "perspective", explode("participants")
        )
        return perspectives_df.drop("participants")

    counts_df = df.groupBy("conversation").count()
    long_ids_df = materialize(
        counts_df.filter(col("count") > turns_per_part).drop("count"), "long-chats"
    )
    if long_ids_df.isEmpty():
        return build_single_part(df)
    single_part_df = build_single_part(
        join_lookup(df, long_ids_df, ["conversation"], "left_anti")
    )
    multipart_df = join_lookup(
        df, long_ids_df, ["conversation"], "left_semi"
    ).distinct()
    multipart_df = add_row_numbers(
        multipart_df, ["conversation"], _TURN_ORDER, "number"
    )
    parts_df = group_turns(multipart_df, expr(f"(number - 1) DIV {turns_per_part}"))
    return single_part_df.unionByName(
        _with_context(materialize(parts_df, "chat-parts"), system_speakers)
    )


def _with_context(parts_df: DataFrame, system_speakers: Sequence[str]) -> DataFrame:
    """Expand each part to one row per participant and prepend earlier turns needed as context."""

    def is_non_system(turn: Column) -> Column:
        return turn["speaker"].isNull() | ~turn["speaker"].isin(*system_speakers)

    def is_assistant(turn: Column) -> Column:
        return turn["speaker"].eqNullSafe(col("perspective"))

    participants_df = parts_df.select(
        "conversation", explode("participants").alias("perspective")
    ).distinct()
    non_system_turns = F.filter("turns", is_non_system)
    first_non_system = array_position(transform("turns", is_non_system), True).cast(
        "int"
    )
    system_prefix_len = when(first_non_system > 0, first_non_system - 1).otherwise(
        size("turns")
    )
    boundaries_df = join_lookup(parts_df, participants_df, ["conversation"]).select(
        "conversation",
        "part",
        "perspective",
        (first_non_system > 0).alias("begun"),
        F.slice("turns", 1, system_prefix_len).alias("leading"),
        is_assistant(get(non_system_turns, 0)).alias("answers"),
        try_element_at(
            F.filter(non_system_turns, lambda turn: ~is_assistant(turn)), lit(-1)
        ).alias("heard"),
    )
    window = Window.partitionBy("conversation", "perspective").orderBy("part")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    boundaries_df = boundaries_df.withColumn(
        "opening", count_if("begun").over(window) == 0
    )
    system_turns = collect_list(when(col("opening"), col("leading"))).over(window)
    prompt = when(col("answers"), last("heard", ignorenulls=True).over(window))
    context = concat(flatten(system_turns), array_compact(array(prompt))).alias(
        "context"
    )
    context_df = boundaries_df.select("conversation", "part", "perspective", context)
    return parts_df.join(context_df, ["conversation", "part"]).select(
        "conversation", "part", "perspective", concat("context", "turns").alias("turns")
    )


def _build_message(
    turn: Column, system_speakers: Sequence[str], template: ChatTemplate
) -> Column:
    speaker = turn["speaker"]
    role = (
        when(speaker.isin(*system_speakers), "system")
        .when(speaker == col("perspective"), "assistant")
        .otherwise("user")
    )
    name = template.defuse(coalesce(speaker, lit(UNKNOWN_SPEAKER)))
    return struct(
        role.alias("role"),
        when(role == "user", regexp_replace(name, r"\s", "_")).alias("name"),
        template.defuse(turn["text"]).alias("content"),
    )


def _render_messages(template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        suffix = lit(template.end + template.separator)
        return concat(template.header(message), message["content"], suffix)

    return array_join(transform("messages", render_message), "")


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + length(template.header(message))
        end = start + length(message["content"]) + len(template.end)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", extended_spans).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.separator)).alias("offset"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_value = struct(lit(0).alias("offset"), empty_spans.alias("spans"))
    return aggregate(
        "messages", initial_value, accumulate_spans, lambda acc: acc["spans"]
    )
