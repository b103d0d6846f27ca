"""Format preference pairs as training rows with a shared prompt, two completions and their loss masks."""

import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from rosterlens.llm.columns import prefix_scan
from rosterlens.operators.joins import lookup_join
from rosterlens.workspace import materialize

TURNS_PER_CHUNK = 1024
_SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """Delimiters around a turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Split each conversation pair into a prompt (the longest common prefix of turns) and two completions.

    Both inputs have one row per turn, with the join key ``conv_id``, the turn number ``turn``, ``role`` and ``text``.
    The output has ``conv_id``, ``part``, ``n_prompt_turns``, the shared turns rendered once as ``prompt``, and each
    side's completion (``chosen``, ``rejected``) and loss mask (``chosen_mask``, ``rejected_mask``). A mask lists the
    completion spans that contribute to the loss, as end-exclusive code point offsets covering the text and end
    delimiter of the trained role's turns. Offsets are computed from lengths, so delimiters embedded in the text do not
    affect them. ``usable`` is true if the pair has a prompt and both completions contain a turn by the trained role.

    Each pair produces one row with ``part`` 0, unless its turn numbers reach ``turns_per_part``. Longer pairs are
    split into chunks whose strings concatenate in ``part`` order, so row size does not grow with the number of turns.

    Rows are deduplicated. Ties in turn number are broken by role and text. A null turn number defaults to 0, a null
    role to "unknown" and null text to an empty string. Rows with a null ``conv_id`` are dropped. A side that is
    missing, or has no turns after the prompt, gets an empty completion. Extra columns are ignored, and empty input
    yields empty output.
    """
    turns = _select_turns(chosen, "chosen").unionByName(
        _select_turns(rejected, "rejected")
    )
    turns = turns.withColumn("part", expr(f"turn.number div {turns_per_part}"))
    chunks = lookup_join(
        _build_chunks(turns, template),
        _multi_chunk_boundaries(turns, template),
        "conv_id",
        "left",
    )
    chunks = chunks.withColumn("marks", coalesce("pair_marks", "marks")).select(
        "*", "marks.*"
    )
    n_prompt_turns = (
        when(col("part") > col("fork.part"), 0)
        .when(col("part") == col("fork.part"), col("fork.at") - 1)
        .otherwise(size("chosen"))
    )
    usable = expr(
        "coalesce(fork > opening AND last_chosen >= fork AND last_rejected >= fork, false)"
    )
    completions = {
        side: F.slice(side, n_prompt_turns + 1, size(side)) for side in _SIDES
    }
    return chunks.select(
        "conv_id",
        "part",
        n_prompt_turns.alias("n_prompt_turns"),
        _render_turns(F.slice("chosen", 1, n_prompt_turns), template).alias("prompt"),
        *(_render_turns(completions[side], template).alias(side) for side in _SIDES),
        *(_mask(completions[side], template).alias(f"{side}_mask") for side in _SIDES),
        usable.alias("usable"),
    )


def _build_chunks(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Group turns by chunk, with ``marks`` for its start, first divergence and each side's last trained turn."""
    boundaries = {
        "opening": lit(1),
        "fork": _first_difference(col("chosen"), col("rejected")),
        **{f"last_{side}": _last_trained_position(side, template) for side in _SIDES},
    }
    boundary_cols = (
        when(pos > 0, struct("part", pos.alias("at"))).alias(name)
        for name, pos in boundaries.items()
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(*map(_collect_side_turns, _SIDES))
        .withColumn("marks", struct(*boundary_cols))
    )


def _multi_chunk_boundaries(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Aggregate boundaries across chunks into ``pair_marks`` for pairs with any non-zero ``part``."""
    multi_chunk_ids = materialize(
        turns.filter("part != 0").select("conv_id").distinct()
    )
    pair_boundaries = struct(
        *(F.min(f"marks.{name}").alias(name) for name in ("opening", "fork")),
        *(F.max(f"marks.last_{side}").alias(f"last_{side}") for side in _SIDES),
    )
    chunks = _build_chunks(
        lookup_join(turns, multi_chunk_ids, "conv_id", "semi"), template
    )
    return materialize(
        chunks.groupBy("conv_id").agg(pair_boundaries.alias("pair_marks"))
    )


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    turn = struct(
        coalesce(col("turn").cast("long"), lit(0)).alias("number"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return conversations.filter(isnotnull("conv_id")).select(
        "conv_id", lit(side).alias("side"), turn.alias("turn")
    )


def _collect_side_turns(side: str) -> Column:
    return sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)


def _first_difference(left: Column, right: Column) -> Column:
    """Return the one-based position of the first turn that differs or is missing on one side, or 0 if all match."""
    matches = zip_with(
        left,
        right,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    return array_position(matches, False).cast("int")


def _last_trained_position(side: str, template: ChatTemplate) -> Column:
    return array_max(
        transform(
            side, lambda turn, idx: when(turn["role"] == template.trained_role, idx + 1)
        )
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return concat(
        lit(template.before_role),
        turn["role"],
        lit(template.after_role),
        turn["text"],
        lit(template.after_text),
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return array_join(transform(turns, lambda turn: _render_turn(turn, template)), "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def build_span(turn: Column, end: Column) -> Column:
        start = end - length(turn["text"]) - len(template.after_text)
        return when(
            turn["role"] == template.trained_role,
            struct(start.alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(
        transform(turns, lambda turn: length(_render_turn(turn, template))),
        operator.add,
    )
    return array_compact(zip_with(turns, end_offsets, build_span))
