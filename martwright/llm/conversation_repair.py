"""Repairs the structure of conversations at the least cost.

A conversation should be empty or an optional system turn followed by pairs of a user's and an
assistant's turn. Keeping, reroling, deleting and inserting turns are the steps of a lattice: a node
is the number of rows read and the role last written. The cheapest way through it is searched from
both ends at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.conversations import as_batches, by_conversation, in_order

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 60

SOUND, BLANK, CUT_OFF = 0, 1, 2
WHITE = " \t\n\x0b\f\r"

#: The last written role: none, system, user or assistant. Which may come before a written user or assistant turn.
NONE, SYSTEM, USER, ASSISTANT = range(4)
BEFORE = {USER: (NONE, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
KEPT = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_REPORT = pa.schema([(f.split()[0], pa.int64()) for f in REPORT.split(", ")[:-1]] + [("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _following(role: int) -> int:
    """The role to be written next."""
    return ASSISTANT if role == USER else USER


def _ahead(node: int, rows: list[tuple[str, int, bool]]) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, node) of each step from a node, in the order of the edits' letters."""
    read, role = divmod(node, 4)
    after = node + 4 - role
    if read < len(rows):
        yield "D", DELETE, node + 4
    yield "I", INSERT, node - role + _following(role)
    if read < len(rows):
        initial, late, doomed = rows[read]
        if not doomed:
            kept = KEPT.get(initial)
            if kept is not None and role in BEFORE.get(kept, (NONE,)):
                yield "K", late, after + kept
            yield "R", REROLE + late, after + _following(role)


def _behind(node: int, rows: list[tuple[str, int, bool]]) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, node) of each step that leads to a node."""
    read, role = divmod(node, 4)
    for before in BEFORE.get(role, ()):
        yield "I", INSERT, node - role + before
    if read:
        yield "D", DELETE, node - 4
        initial, late, doomed = rows[read - 1]
        if not doomed:
            if KEPT.get(initial) == role:
                for before in BEFORE.get(role, (NONE,)):
                    yield "K", late, node - 4 - role + before
            for before in BEFORE.get(role, ()):
                yield "R", REROLE + late, node - 4 - role + before


def cheapest_edits(rows: list[tuple[str, int, bool]]) -> tuple[int, str]:
    """The least cost of a repair and its edits' letters; of equally cheap ones the first in ASCII.

    Each row is (role's initial, extra cost if it stays, whether it must go). Both searches go on
    until no unfinished path can be as cheap as the best one, so every equally cheap crossing is known.
    """
    ends = [[0], [4 * len(rows), 4 * len(rows) + ASSISTANT]]
    cost = [[NEVER] * (4 * len(rows) + 4) for _ in ends]
    heaps = [[(0, node) for node in side] for side in ends]
    for side in (0, 1):
        for node in ends[side]:
            cost[side][node] = 0
    best = min(cost[0][node] for node in ends[1])
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        own, other, step = cost[side], cost[1 - side], (_ahead, _behind)[side]
        spent, node = heappop(heaps[side])
        if spent > own[node]:
            continue
        for _, price, target in step(node, rows):
            if spent + price < own[target]:
                own[target] = spent + price
                heappush(heaps[side], (spent + price, target))
                best = min(best, spent + price + other[target])
    # What is left to pay from nodes of the forward search, the last ones first; free steps always read a row.
    spent, left = cost
    for node in sorted((n for n, c in enumerate(spent) if c < NEVER), key=lambda n: (spent[n], n >> 2), reverse=True):
        left[node] = min([left[node], *(price + left[target] for _, price, target in _ahead(node, rows))])
    # No cheapest audit begins another, so the least letter at each node gives the least audit.
    node, audit = 0, []
    while node not in ends[1] or left[node]:
        letter, node = next((e, target) for e, price, target in _ahead(node, rows) if price + left[target] == left[node])
        audit.append(letter)
    return best, "".join(audit)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def judged() -> Iterator[tuple]:
        for conv_id, turns in by_conversation(batches):
            rows, seen, counts, illegal, last = [], set(), [0, 0, 0], 0, None
            numbers, first, latest = 0, None, None
            for _, turn, initial, fault, content in turns:
                if turn is not None and turn != latest:
                    numbers, first, latest = numbers + 1, turn if first is None else first, turn
                repeated = fault != BLANK and content in seen
                seen.add(content)
                counts[0] += fault == BLANK
                counts[1] += repeated
                counts[2] += fault == CUT_OFF and not repeated
                illegal += last is not None and last + initial not in ("su", "ua", "au")
                last = initial
                rows.append((initial, TRUNCATED * (fault == CUT_OFF), fault == BLANK or repeated))
            yield (conv_id, latest - first + 1 - numbers if numbers else 0, *counts, illegal, *cheapest_edits(rows))

    return as_batches(judged(), _REPORT)


def judge_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair its structure.

    ``rows`` has conv_id, turn, role and text; other columns are not read. Rows are taken by turn,
    nulls first, then by role and text. Null roles and texts are empty; null conv_ids are one
    conversation. ``gaps`` counts missing turn numbers. A row is blank (nothing but white space), or
    else duplicate (role and text came before), or else truncated (ends without ``.``, ``!`` or ``?``).
    ``illegal`` counts neighbours whose roles don't follow each other. ``audit`` has one letter per
    edit: K keeps a row, R makes it a user's or assistant's, D deletes it, I inserts an empty turn.
    An empty table gives no rows.

    Only a few bytes of each row reach Python; a conversation's search takes about 200 bytes a row.
    """
    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    end = F.substring(F.rtrim(F.col("text"), F.lit(WHITE)), -1, 1)
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    content = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    return in_order(turns).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"),
                                  content.alias("content")).mapInArrow(_report, REPORT)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repaired() -> Iterator[tuple]:
        for conv_id, rows in by_conversation(batches):
            last, place = "", 0
            for edit in next(rows)[-1]:
                role, text = next(rows)[2:4] if edit != "I" else ("", "")
                if edit != "D":
                    if edit != "K":
                        role = "assistant" if last == "u" else "user"
                    yield conv_id, place, edit, role, text
                    last, place = role[0], place + 1

    return as_batches(repaired(), REPAIRED)


def repair_conversations(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text) of the turns that the edits in ``judged`` leave or insert.

    Each conversation's turns stay together and in order. Its audit is sorted before its rows, so only
    the audit is held in memory.
    """
    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    heads = judged.select("conv_id", *(F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))), "audit")
    both = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(heads).withColumn("is_turn", F.col("audit").isNull())
    return in_order(both, "is_turn").drop("is_turn").mapInArrow(_repair, "conv_id long, place long, edit string, role string, text string")
