"""Convert a chat service's event log to training text with a loss mask, using only built-in Spark functions.

Each event has the message key columns `conv_id`, `turn` and `message_id`, plus `seq`, `kind`, `role` and `text`.
Conversations are split into parts with a fixed number of turns, so a very long one is spread across many tasks and
rows. A part can still be oversized when turn numbers are duplicated or missing, e.g. under a null or default
`conv_id`, so each part is rendered in sections with a fixed number of messages. Event folding and rendering share a
single shuffle, except for oversized parts, whose messages are numbered across multiple tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    first,
    floor,
    instr,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from termwatch.functions.columns import alias_columns
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.operators.ranking import with_exclusive_prefix_sum
from termwatch.sources.scratch import materialize

# A delta appends its text to the message. Every other kind either overwrites the message text or deletes the message.
MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

TURNS_PER_PART, MESSAGES_PER_SECTION = 256, 1024
MAX_PART_EVENTS = 65_536
_MAX_PART_NUMBER = 2**63 - 1
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")
_MESSAGE_ORDER = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, the URL-encoded role, a newline, the escaped text and `turn_end`.

    Turn markers and `reserved` strings in a text are escaped by inserting a backslash after their first character,
    even if backslashes are already there. This prevents turn injection, and removing one backslash restores the text.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        opening_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if not re.fullmatch(
                r"[^\w\s\\%+*.-][^\\]+", control
            ) or opening_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} must open with a sign such as < or [ that no control string holds later"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    def header(self, role: Column) -> Column:
        return concat(lit(self.turn_start), url_encode(role), lit("\n"))

    def escape(self, text: Column) -> Column:
        # Most texts contain no opening character, and a substring check rules them out much faster than the regex.
        has_opening_char = reduce(
            or_, map(text.contains, sorted({control[0] for control in self.controls}))
        )
        return when(
            has_opening_char, regexp_replace(text, self._opener_pattern(), r"$1\\")
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        unescaped = regexp_replace(text, self._opener_pattern() + r"\\", "$1")
        return when(text.contains("\\"), unescaped).otherwise(text)

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text back into the original `role` and `text` of each turn."""

        def parse_turn(raw_turn: Column) -> Column:
            header_length = instr(raw_turn, "\n")
            body = raw_turn.substr(
                header_length + 1, length(raw_turn) - header_length - len(self.turn_end)
            )
            return struct(
                *alias_columns(
                    role=url_decode(substring_index(raw_turn, "\n", 1)), text=body
                )
            )

        turns = transform(
            array_remove(split(rendered, re.escape(self.turn_start)), ""), parse_turn
        )
        return transform(
            turns, lambda turn: turn.withField("text", self.unescape(turn.text))
        )

    def _opener_pattern(self) -> str:
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(patterns)})"


CHAT_ML = ChatTemplate()


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_PART,
    messages_per_section: int = MESSAGES_PER_SECTION,
    max_part_events: int = MAX_PART_EVENTS,
) -> DataFrame:
    """Fold events into messages and render one `text` with its `loss_spans` per `conv_id`, `part` and `section`.

    Each span holds the `start` and exclusive `end`, in code points, of a text from one of the template's trained roles.
    Messages are ordered by turn (nulls last), with ties broken by role and text. See `fold_events` for edge cases.

    Sections are numbered from 0 within each part. Concatenating the texts by part and section gives the full
    conversation. `max_part_events` only affects the execution plan, not the result.
    """
    regular_df, oversized_df = _split_oversized_parts(
        _filter_known_events(events_df, turns_per_part), max_part_events
    )
    part_window = Window.partitionBy(*_PART_KEY).orderBy(*_MESSAGE_ORDER)
    numbered_dfs = [
        _fold_event_log(regular_df.repartition(*_PART_KEY)).withColumn(
            "_ahead", row_number().over(part_window) - 1
        )
    ]
    if oversized_df is not None:
        numbered_dfs.append(
            _with_message_offsets(materialize(_fold_event_log(oversized_df)))
        )
    section = floor(col("_ahead") / messages_per_section)
    return union_by_name(
        _render_messages(
            df.withColumn("section", section), template, *_PART_KEY, "section"
        )
        for df in numbered_dfs
    )


def fold_events(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final `role` and `text` of each non-deleted message, along with its key and `part`.

    A message's events are applied in `seq` order (nulls first); ties put deltas last and are then broken by text.
    Replayed events are deduplicated, and events with a null or unknown kind are dropped. The role is the last non-null
    role of any event. Null roles and texts become empty strings, and nulls in a key are grouped like any other value.
    Extra columns are ignored, and an empty log returns no rows.
    """
    return _fold_event_log(_filter_known_events(events_df, turns_per_part))


def part_number(turn: Column, turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the part number for a turn. Null turns go to a dedicated final part."""
    return coalesce(floor(turn / turns_per_part), lit(_MAX_PART_NUMBER))


def extract_loss_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = CHAT_ML
) -> Column:
    """Return the unescaped substring of a rendered text for each loss span."""
    span_texts = transform(
        loss_spans, lambda span: text.substr(span.start + 1, span.end - span.start)
    )
    return transform(span_texts, template.unescape)


def _filter_known_events(events_df: DataFrame, turns_per_part: int) -> DataFrame:
    return events_df.filter(col("kind").isin(*KINDS)).select(
        *("conv_id", "turn", "message_id", "seq", "kind", "role"),
        *alias_columns(
            part=part_number(col("turn"), turns_per_part),
            appends=col("kind") == DELTA,
            text=coalesce("text", lit("")),
        ),
    )


def _split_oversized_parts(
    events_df: DataFrame, max_events: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split events into those from parts with at most `max_events` events and the rest (None if there are none)."""
    key = struct(*_PART_KEY).alias("key")
    hot_keys_df = materialize(
        events_df.groupBy(*_PART_KEY)
        .count()
        .filter(col("count") > max_events)
        .select(key)
    )
    if hot_keys_df.isEmpty():
        return events_df, None
    keyed_df = events_df.select("*", key)
    return lookup_join(keyed_df, hot_keys_df, "key", "left_anti"), lookup_join(
        keyed_df, hot_keys_df, "key", "left_semi"
    )


def _with_message_offsets(messages_df: DataFrame) -> DataFrame:
    """Add `_ahead`, each message's offset in its part. Range bounds are sampled, so materialize to keep them stable."""
    helper_cols = {
        "key": struct(*_PART_KEY),
        "task": spark_partition_id(),
        "one": lit(1),
    }
    partitioned_df = materialize(
        messages_df.repartitionByRange(
            *_PART_KEY, *_MESSAGE_ORDER, "message_id"
        ).withColumns(helper_cols)
    )
    return with_exclusive_prefix_sum(
        partitioned_df, "one", ["key"], col("task"), struct(*_MESSAGE_ORDER)
    )


def _fold_event_log(events_df: DataFrame) -> DataFrame:
    newest_first = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        *map(desc, ("seq", "appends", "text", "kind", "role"))
    )
    later_events = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_events = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = events_df.withColumns(
        {
            "superseded": count_if(~col("appends")).over(later_events) > 0,
            "final_role": first("role", ignorenulls=True).over(all_events),
        }
    )
    current_by_message = flagged_df.filter(~col("superseded")).groupBy(*_MESSAGE_KEY)
    messages_df = current_by_message.agg(
        coalesce(F.max("final_role"), lit("")).alias("role"),
        array_join(
            sort_array(collect_set(struct("seq", "appends", "text")))["text"], ""
        ).alias("text"),
        bool_or(col("kind") == DELETE).alias("deleted"),
    )
    return messages_df.filter(~col("deleted")).drop("deleted")


def _render_messages(
    messages_df: DataFrame, template: ChatTemplate, *key_cols: str
) -> DataFrame:
    """Render the messages for each key into a single `text` with its `loss_spans`."""
    escaped_df = messages_df.withColumns(
        {"header": template.header(col("role")), "body": template.escape(col("text"))}
    )
    key_window = Window.partitionBy(*key_cols).orderBy(*_MESSAGE_ORDER)
    turn_length = length("header") + length("body") + len(template.turn_end)
    body_end = F.sum(turn_length).over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(template.turn_end)
    rendered_turn = struct(
        "end", concat("header", "body", lit(template.turn_end)).alias("text")
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    by_key = escaped_df.withColumn("end", body_end).groupBy(*key_cols)
    return by_key.agg(
        array_join(sort_array(collect_list(rendered_turn))["text"], "").alias("text"),
        sort_array(
            collect_list(when(col("role").isin(*template.trained_roles), span))
        ).alias("loss_spans"),
    )
