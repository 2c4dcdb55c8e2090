"""Preference formatting: chosen and rejected conversations as one prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.llm.rows import free_name

TURNS = "array<struct<role:string,text:string>>"
LEARNED_ROLE = "assistant"


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Length of the longest common prefix of two lists of turns; role and text must both agree."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    shared = F.least(F.size(chosen), F.size(rejected))
    differs = F.array_position(same, False).cast("int")
    return F.when(differs == 0, shared).otherwise(F.least(differs - 1, shared))


def _segments(turns: Column) -> Column:
    """Rendered pieces of a completion; ``learned`` marks what the loss counts: the text of assistant turns."""
    return F.flatten(
        F.transform(
            turns,
            lambda turn: F.array(
                F.struct(_opening(turn).alias("text"), F.lit(False).alias("learned")),
                F.struct(_body(turn).alias("text"), turn["role"].eqNullSafe(LEARNED_ROLE).alias("learned")),
            ),
        )
    )


def format_preferences(pairs: DataFrame, chosen_column: str = "chosen", rejected_column: str = "rejected") -> DataFrame:
    """``pairs`` with its two lists of turns replaced by ``prompt``, ``chosen`` and ``rejected``.

    The turns that both conversations begin with are rendered once as
    ``prompt``.  What follows is rendered per side as a list of segments whose
    ``learned`` flag is the loss mask.  A NULL list counts as empty, a NULL
    role or text as an empty string that equals only another NULL.  Where one
    conversation is the beginning of the other, or both are equal, the side
    without further turns has an empty completion.  Every row gives one row;
    all other columns stay.  Those named like a column of the result, such as
    ``prompt``, get the prefix ``input_``.
    """
    sides = [F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)) for c in (chosen_column, rejected_column)]
    results = ("prompt_turns", "prompt", "chosen_completion", "rejected_completion")
    others = []
    for name in pairs.columns:
        if name not in (chosen_column, rejected_column):
            renamed = free_name(pairs, f"input_{name}") if name.lower() in results else name
            others.append(F.col(f"`{name}`").alias(renamed))
    shared = common_turns(*sides)
    prompt = F.array_join(F.transform(F.slice(sides[0], F.lit(1), shared), lambda t: F.concat(_opening(t), _body(t))), "")
    rest = [_segments(F.slice(side, shared + 1, F.size(side))) for side in sides]
    return pairs.select(
        *others,
        shared.alias("prompt_turns"),
        prompt.alias("prompt"),
        rest[0].alias("chosen_completion"),
        rest[1].alias("rejected_completion"),
    )


def collect_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, the conversation's turns in order; repeated rows of a turn count once."""
    turn = F.struct("turn", "role", "text")
    return conversations.groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_set(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(
            "turns"
        )
    )
