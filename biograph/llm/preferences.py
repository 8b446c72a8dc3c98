"""Formatting pairs of conversations for learning from preferences.

The turns that the chosen and the rejected conversation start with in common
are the prompt and are rendered once.  What follows in each is its completion,
in segments that say whether a model should learn them: only what the assistant
says counts, not the headers or the other speakers' turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _said(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations have in common from their start."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def _completion(turns: Column, start: Column) -> Column:
    rest = F.slice(turns, start + 1, F.size(turns))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("learned")),
        F.struct(_said(t).alias("text"),
                 F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learned")))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen",
                       rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt`` and, in place of the two conversations (arrays
    of turns with ``role`` and ``text``), their completions as arrays of
    segments (text, learned).

    A null conversation counts as one without turns, a null role or text as ''.
    Two equal conversations are all prompt and have empty completions; if one
    continues the other, the shorter's completion is empty.  Every row stays; a
    column named ``prompt`` is replaced."""
    turns = "array<struct<role:string,text:string>>"
    both = pairs.withColumns({c: F.coalesce(
        F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
        F.array().cast(turns)) for c in (chosen, rejected)})
    common = common_turns(F.col(chosen), F.col(rejected))
    prompt = F.array_join(F.transform(F.slice(chosen, F.lit(1), common),
                                      lambda t: F.concat(_header(t), _said(t))), "")
    return both.withColumns({
        "prompt": prompt, chosen: _completion(F.col(chosen), common),
        rejected: _completion(F.col(rejected), common)})
