"""Formatting preference pairs: two conversations as one prompt and two completions.

A pair's conversations are equal up to some turn. These turns are rendered
once, as the prompt; the rest of each conversation is its completion. A
completion is a list of segments with a flag, true where a model is trained:
on what the assistant says and the mark that ends it, not on role headers or
on turns of others. A completion's segments joined are its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.frames import fresh_names

END = "<|end|>\n"
TURNS = "array<struct<role:string,text:string>>"


def conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                  role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: ``id_column`` and its ``turns`` in order, as ``(role, text)``; repeated rows count once."""
    turn = F.struct(F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    return turns.groupBy(id_column).agg(F.transform(
        F.sort_array(F.collect_set(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _content(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _after(turns: Column, shared: Column, trained_role: str) -> Column:
    rest = F.slice(turns, shared + 1, F.size(turns))
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(rest, lambda t: F.array(
        segment(_header(t), F.lit(False)), segment(_content(t), F.coalesce(t["role"] == trained_role, F.lit(False))))))


def format_preferences(pairs: DataFrame, chosen_column: str = "chosen", rejected_column: str = "rejected",
                       trained_role: str = "assistant") -> DataFrame:
    """Replace the two conversations of each row by ``prompt``, ``chosen``, ``rejected`` and ``shared_turns``.

    The other columns stay, but for any with these names. Both conversations
    are arrays of ``(role, text)``; null is an empty one. Turns are equal if
    role and text are, null being equal to null. Equal conversations have
    empty completions, and one that the other continues has an empty one.
    """
    a, b = fresh_names(pairs, "chosen_turns", "rejected_turns")
    made = {"prompt", "chosen", "rejected", "shared_turns", chosen_column.lower(), rejected_column.lower()}
    others = [F.col(f"`{c}`") for c in pairs.columns if c.lower() not in made]
    empty = F.expr(f"cast(array() as {TURNS})")
    df = pairs.select(*others, F.coalesce(F.col(chosen_column).cast(TURNS), empty).alias(a), F.coalesce(F.col(rejected_column).cast(TURNS), empty).alias(b))
    differs = F.transform(F.arrays_zip(F.col(a).alias("x"), F.col(b).alias("y")), lambda t: ~t["x"].eqNullSafe(t["y"]))
    first = F.array_position(differs, True)
    df = df.withColumn("shared_turns", F.when(first > 0, first - 1).otherwise(F.size(a)).cast("int"))
    return df.select(
        *others, F.array_join(F.transform(F.slice(a, F.lit(1), F.col("shared_turns")), lambda t: F.concat(_header(t), _content(t))), "").alias("prompt"),
        _after(F.col(a), F.col("shared_turns"), trained_role).alias("chosen"),
        _after(F.col(b), F.col("shared_turns"), trained_role).alias("rejected"), "shared_turns")
