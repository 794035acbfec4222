"""Convert conversations into training examples, one per assistant reply.

A turn is rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Within the text, a ``<``
and a ``|`` separated by zero or more backslashes are escaped with one more backslash. This prevents marker injection
and is fully reversible. Roles are percent-encoded, which leaves the standard roles unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lead,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from barloom.llm.sharding import assign_shards
from barloom.llm.shuffles import staged
from barloom.llm.texts import sanitize_text
from barloom.operators.partitioning import join_per_series

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_RANGE_KEY = ("conversation", "stretch")


def escape(text: Column) -> Column:
    """Escape text so that it contains no special-token markers."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def build_prefix_examples(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    train_end_marker: bool = False,
    part_turns: int = 64,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into an example for each turn of ``trained_role``.

    An example includes all earlier turns as context, and only its last turn is trainable. So that no row or task has to
    hold a very long conversation, each example is split into rows of at most ``part_turns`` turns, regardless of turn
    numbering. Concatenating those rows in ``part`` order gives the full text. The output columns are:

    - ``conv_id``, and ``example``, the zero-based index of the example's last turn in the conversation;
    - ``part`` and ``text``;
    - ``loss_start`` and ``loss_end``, the trainable code point range in this row's text, or null for context-only rows;
    - ``complete``, whether the example contains the whole conversation.

    A conversation that does not end with a reply also gets a complete example with nothing trainable, so no turn is
    lost. Null texts and roles become empty strings, and texts are never truncated. Null turn numbers sort last. Turns
    with the same number, including duplicate rows, are all kept, ordered by role and text. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    parts_df = staged(_render_parts(turns_df, trained_role, part_turns), "chat-parts")
    is_last_turn = "last_part AND place = size(trained) - 1"
    targets_df = parts_df.selectExpr(
        "*", "posexplode(trained) AS (place, reply_length)"
    )
    targets_df = targets_df.filter(f"reply_length IS NOT NULL OR {is_last_turn}")
    targets_df = targets_df.selectExpr(
        "*", "turns_before + place AS example", f"{is_last_turn} AS complete"
    )

    reply_end = f"length(text) - {len(TURN_END) + 1}"
    final_parts_df = targets_df.withColumn(
        "text", expr("array_join(slice(rendered, 1, place + 1), '')")
    ).selectExpr(
        "conversation.conv_id",
        "example",
        "part",
        "text",
        f"{reply_end} - reply_length AS loss_start",
        f"if(reply_length IS NULL, NULL, {reply_end} + {len(TURN_END) * train_end_marker}) AS loss_end",
        "complete",
    )
    multipart_df = targets_df.filter("part > 0").selectExpr(
        "conversation", "example", "complete", "part AS own_part"
    )
    part_texts_df = parts_df.filter("NOT last_part").selectExpr(
        "conversation", "part", "array_join(rendered, '') AS text"
    )
    context_keys_df = multipart_df.selectExpr(
        "*", "explode(sequence(0, own_part - 1)) AS part"
    )
    context_df = join_per_series(
        context_keys_df, part_texts_df, keys=("conversation", "part"), spread="example"
    )
    return final_parts_df.unionByName(
        context_df.select(
            "conversation.conv_id", "example", "part", "text", "complete"
        ),
        True,
    )


def parse_turns() -> Column:
    """Parse an example row's ``text`` into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substr(
            turn, length(role) + 2, length(turn) - length(role) - len(TURN_END) - 2
        )
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return transform(
        F.filter(split("text", re.escape(TURN_START)), lambda _, i: i > 0), parse_turn
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example row's loss mask, or null for context-only rows."""
    return unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def _render_parts(turns_df: DataFrame, trained_role: str, part_turns: int) -> DataFrame:
    """Return one row per part with its ``rendered`` turns, ``trained`` text lengths and position in the conversation."""
    is_unnumbered = col("turn").isNull()
    role = coalesce("role", lit("")).alias("role")
    keyed_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        struct(
            is_unnumbered.alias("unnumbered"), expr(f"turn div {part_turns} AS number")
        ).alias("stretch"),
        struct("turn", role, sanitize_text().alias("text")).alias("said"),
    )
    keyed_df = _split_skewed_ranges(keyed_df, part_turns)
    part_keys = [*_TURN_RANGE_KEY, "piece"]
    window = Window.partitionBy("conversation").orderBy("stretch", "piece")
    positions_df = keyed_df.groupBy(part_keys).count()
    positions_df = positions_df.select(
        *part_keys,
        (row_number().over(window) - 1).alias("part"),
        (F.sum("count").over(window) - col("count")).alias("turns_before"),
        lead("count").over(window).isNull().alias("last_part"),
    )

    def render_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn.role), lit("\n"))
        return concat(header, escape(turn.text), lit(f"{TURN_END}\n"))

    def get_trainable_length(turn: Column) -> Column:
        return when(turn.role == trained_role, length(escape(turn.text)))

    grouped_df = keyed_df.groupBy(part_keys).agg(
        sort_array(collect_list("said")).alias("said")
    )
    rendered_df = grouped_df.select(
        *part_keys,
        transform("said", render_turn).alias("rendered"),
        transform("said", get_trainable_length).alias("trained"),
    )
    return rendered_df.join(positions_df, part_keys).drop("stretch", "piece")


def _split_skewed_ranges(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Add a ``piece`` column that splits turn ranges skewed by duplicate or null turn numbers."""
    skewed_keys_df = (
        turns_df.groupBy(*_TURN_RANGE_KEY).count().filter(col("count") > part_turns)
    )
    skewed_keys_df = staged(
        skewed_keys_df.select(*_TURN_RANGE_KEY), "crowded-stretches"
    )
    if skewed_keys_df.isEmpty():
        return turns_df.withColumn("piece", lit(0))
    skewed_df, unskewed_df = (
        join_per_series(
            turns_df, skewed_keys_df, how, _TURN_RANGE_KEY, "spark_partition_id()"
        )
        for how in ("semi", "anti")
    )
    # The slots of a single shard give ordered row numbers without moving all rows to one partition.
    numbered_df = assign_shards(skewed_df, 1, lit(1), order=(*_TURN_RANGE_KEY, "said"))
    split_df = numbered_df.selectExpr(
        *turns_df.columns, f"slot div {part_turns} AS piece"
    )
    return unskewed_df.withColumn("piece", lit(0)).unionByName(split_df)
