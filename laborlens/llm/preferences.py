"""Preference pairs as one prompt and two completions with loss masks.

A pair is a chosen and a rejected conversation.  The turns that both start with
are rendered once as the prompt; what follows is rendered once for each side.
Only assistant turns of a completion are trained on: each side carries its
segments in order, with the character span of each and whether it counts.

Every turn reads ``<|role|>\\ntext<|end|>\\n``; a null role is ``unknown`` and null
text is empty.  The turns of a side are its distinct messages in the order of ``turn``
(null first), role and text; messages that share a turn number all count, and the sides
are compared place by place.  Equal conversations give a full prompt
and empty completions, and so does a conversation that continues the other for the
shorter side.  Rows without a ``pair_id`` belong to no pair and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _render(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def _segments(turns: Column, trained_role: str) -> Column:
    """Start, end and mask of each rendered turn in the joined completion."""
    empty = F.array().cast("array<struct<start:int,end:int,trained:boolean>>")

    def add(done: Column, turn: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0))
        return F.concat(done, F.array(F.struct(
            start.alias("start"), (start + F.char_length(_render(turn))).alias("end"),
            (turn["role"] == trained_role).alias("trained"))))

    return F.when(F.size(turns) > 0, F.aggregate(turns, empty, add)).otherwise(empty)


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per pair from rows of ``pair_id``, ``is_chosen``, ``turn``, ``role`` and
    ``text``: ``pair_id``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_segments`` and ``rejected_segments``."""
    message = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    sorted_sides = turns.filter(F.col("pair_id").isNotNull()).groupBy("pair_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("is_chosen"), message))).alias("chosen"),
        F.sort_array(F.collect_set(F.when(~F.col("is_chosen"), message))).alias("rejected"))

    def said(turn: Column) -> Column:
        return F.when(turn.isNotNull(), F.struct(turn["role"].alias("role"), turn["text"].alias("text")))

    paired = sorted_sides.select("pair_id", F.zip_with("chosen", "rejected", lambda c, r: F.struct(
        said(c).alias("chosen"), said(r).alias("rejected"))).alias("turns"))
    differs = F.transform("turns", lambda t: ~t["chosen"].eqNullSafe(t["rejected"]))
    first = F.array_position(differs, True).cast("int")
    shared = F.when(first > 0, first - 1).otherwise(F.size("turns"))
    rest = F.slice("turns", F.col("prompt_turns") + 1, F.size("turns"))
    sides = {"chosen": F.filter(F.transform(rest, lambda t: t["chosen"]), F.isnotnull),
             "rejected": F.filter(F.transform(rest, lambda t: t["rejected"]), F.isnotnull)}
    split = paired.withColumn("prompt_turns", shared).select(
        "pair_id", "prompt_turns",
        F.transform(F.slice("turns", 1, F.col("prompt_turns")), lambda t: _render(t["chosen"])).alias("prompt"),
        *(turns_left.alias(side) for side, turns_left in sides.items()))
    return split.select(
        "pair_id", "prompt_turns", F.array_join("prompt", "").alias("prompt"),
        *(F.array_join(F.transform(side, _render), "").alias(side) for side in sides),
        *(_segments(F.col(side), trained_role).alias(f"{side}_segments") for side in sides))
