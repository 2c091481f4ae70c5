"""Conversations brought to a legal order of turns at the least cost, and rendered.

A legal conversation may open with one system turn; then user and assistant take turns, the user
first. Where messages break this order, a message can be merged into the turn before it or given
another role, or an empty turn can be inserted before it. Each has a cost, and dynamic programming
over the states of the order finds the cheapest repair.

The cost of a run of messages is a small matrix from the state before it to the state after it.
Long conversations are cut into chunks whose matrices combine by minimum and sum, so that no task
needs a whole conversation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.inputs import read_table

ROLES = ("system", "user", "assistant")
MERGE, RELABEL, INSERT = 1, 2, 3
# Turn numbers in a chunk.
CHUNK_TURNS = 512
# States: nothing yet, or the role of the last turn. These roles may follow.
_START = 3
_FOLLOWS = {_START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
_NEVER = 1 << 40


def _steps(role: int) -> list[list[tuple]]:
    """For a message of this role, by state before and after: (cost, action, inserted roles).

    Of equally cheap ways, keeping the message's own turn comes before inserting and merging.
    """
    steps = [[(_NEVER, "", ())] * 4 for _ in range(4)]
    for before in range(4):
        for after in range(3):
            change = 0 if after == role else RELABEL
            ways = []
            if after in _FOLLOWS[before]:
                ways.append((change, "relabel" if change else "keep", ()))
            for empty in _FOLLOWS[before]:
                if after in _FOLLOWS[empty]:
                    ways.append((INSERT + change, "insert", (empty,)))
                ways += [(2 * INSERT + change, "insert", (empty, e)) for e in _FOLLOWS[empty] if after in _FOLLOWS[e]]
            if before == after:
                ways.append((MERGE + change, "merge", ()))
            if ways:
                steps[before][after] = min(ways, key=lambda way: way[0])
    return steps


# The last entry is for messages without one of the three roles.
_STEPS = [_steps(role) for role in (*range(3), -1)]
_COSTS = [np.array([[way[0] for way in row] for row in steps]) for steps in _STEPS]


def _codes(roles) -> list[int]:
    return [ROLES.index(role) if role in ROLES else 3 for role in roles]


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.minimum((first[:, :, None] + second[None]).min(axis=1), _NEVER)


def _run_costs(roles: pd.Series) -> pd.Series:
    """The cost matrix of each list of roles, row by row."""

    def costs(codes: list[int]) -> np.ndarray:
        total = _COSTS[codes[0]]
        for code in codes[1:]:
            total = _then(total, _COSTS[code])
        return total.ravel()

    return roles.map(lambda row: costs(_codes(row)))


def _best_path(costs: list[np.ndarray], end: int | None = None, start: int = _START) -> list[int]:
    """The states after each step of the cheapest way from ``start``, to ``end`` if it is given."""
    totals = [np.where(np.arange(4) == start, 0, _NEVER)]
    for cost in costs:
        totals.append((totals[-1][:, None] + cost).min(axis=0))
    state = int(totals[-1].argmin()) if end is None else end
    path = [state]
    for k in range(len(costs) - 1, 0, -1):
        state = int((totals[k] + costs[k][:, state]).argmin())
        path.append(state)
    return path[::-1]


def _boundaries(chunks: pd.Series) -> pd.Series:
    """For the chunks of a conversation, in order: their number, the states around them, and if they are the last."""

    def bounds(rows) -> list[dict]:
        path = _best_path([np.array(row["costs"]).reshape(4, 4) for row in rows])
        return [
            {"chunk": row["chunk"], "before": a, "after": b, "final": k == len(rows) - 1}
            for k, (row, a, b) in enumerate(zip(rows, [_START, *path], path))
        ]

    return chunks.map(bounds)


def _repair(roles: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
    """The new role, action and inserted roles of each message of a chunk."""

    def repaired(codes: list[int], state: int, end: int) -> list[dict]:
        out = []
        for code, new in zip(codes, _best_path([_COSTS[c] for c in codes], end, state)):
            _, action, inserted = _STEPS[code][state][new]
            out.append({"new_role": ROLES[new], "action": action, "inserted": [ROLES[r] for r in inserted]})
            state = new
        return out

    return pd.Series([repaired(_codes(r), a, b) for r, a, b in zip(roles, before, after)])


def repair_chats(messages: DataFrame) -> DataFrame:
    """Every message with its repaired role, what was done, and its part of the rendered conversation.

    ``messages`` has conv_id, turn, role and text. Messages are ordered by turn, null turns first,
    then by role and text; repeated rows are messages like any others. A null or unknown role is
    relabelled, and a null text is empty. Messages of one turn number are handled together.

    Columns: conv_id, turn, role, place (from 0 within the conversation's chunk), chunk, new_role,
    action (keep, relabel, merge or insert), inserted (roles of the empty turns before it) and
    rendered. Put together by chunk and place, the rendered parts are the whole conversation.
    """
    chunk = F.coalesce(F.floor(F.col("turn") / F.lit(CHUNK_TURNS)), F.lit(-(1 << 40))).cast("bigint")
    rows = messages.select(F.col("conv_id"), chunk.alias("chunk"), F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text")).alias("m"))
    chunks = rows.groupBy("conv_id", "chunk").agg(F.sort_array(F.collect_list("m")).alias("ms"))
    roles = rows.groupBy("conv_id", "chunk").agg(F.sort_array(F.collect_list(F.struct("m.turn", "m.role")))["role"].alias("roles"))
    costs = roles.select("conv_id", F.struct("chunk", F.pandas_udf(_run_costs, "array<bigint>")("roles").alias("costs")).alias("c"))
    bounds = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list("c")).alias("cs")).select(
        F.col("conv_id").alias("conv"),
        F.explode(F.pandas_udf(_boundaries, "array<struct<chunk:bigint,before:int,after:int,final:boolean>>")("cs")).alias("b"),
    )
    joined = chunks.join(bounds, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("chunk") == F.col("b.chunk")))
    repair = F.pandas_udf(_repair, "array<struct<new_role:string,action:string,inserted:array<string>>>")
    fixed = joined.select("conv_id", "chunk", "b", "ms", repair(F.col("ms.role"), F.col("b.before"), F.col("b.after")).alias("fixes"))
    each = fixed.select("conv_id", "chunk", "b", F.size("ms").alias("n"), F.posexplode(F.arrays_zip("ms", "fixes")).alias("place", "x"))

    opened = (F.col("place") == 0) & (F.col("b.before") == _START)
    inserted = F.array_join(F.transform("x.fixes.inserted", lambda role: F.concat(F.lit("<|im_start|>"), role, F.lit("\n<|im_end|>\n"))), "")
    turn = F.concat(F.when(opened, "").otherwise("<|im_end|>\n"), inserted, F.lit("<|im_start|>"), F.col("x.fixes.new_role"), F.lit("\n"))
    close = F.when(F.col("b.final") & (F.col("place") == F.col("n") - 1), "<|im_end|>\n").otherwise("")
    return each.select(
        "conv_id", "x.ms.turn", "x.ms.role", "chunk", "place", "x.fixes.new_role", "x.fixes.action", "x.fixes.inserted",
        F.concat(F.when(F.col("x.fixes.action") == "merge", "\n").otherwise(turn), F.col("x.ms.text"), close).alias("rendered"),
    )


def chat_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, repaired and rendered message by message."""
    return repair_chats(read_table(spark, data_dir, "conversations"))
