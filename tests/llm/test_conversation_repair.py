"""Repairs equal those that trying all edits finds."""

import random
import re

from martwright.llm.conversation_repair import cheapest_edits, judge_conversations, repair_conversations


def cheapest_by_hand(rows):
    """The cheapest and least audit, from all ways to edit row after row, kept per last role."""
    ways = {"": (0, "")}

    def inserted(found):
        for _ in range(3):
            for last, (cost, audit) in list(found.items()):
                role = "a" if last == "u" else "u"
                found[role] = min(found.get(role, (99999, "")), (cost + 5, audit + "I"))
        return found

    for initial, late, doomed in rows:
        found = {}
        for last, (cost, audit) in inserted(ways).items():
            steps = [(2, "D", last)]
            following = "a" if last == "u" else "u"
            if not doomed:
                steps += [(1 + late, "R", following)]
                if initial == following or (initial == "s" and last == ""):
                    steps += [(late, "K", initial)]
            for price, letter, role in steps:
                found[role] = min(found.get(role, (99999, "")), (cost + price, audit + letter))
        ways = found
    return min(w for last, w in inserted(ways).items() if last in ("", "a"))


def test_audits_equal_brute_force():
    draw = random.Random(4)
    for _ in range(3000):
        rows = [(draw.choice("uuaas x"), draw.choice((0, 0, 0, 5)), draw.random() < 0.15) for _ in range(draw.randrange(14))]
        assert cheapest_edits(rows) == cheapest_by_hand(rows), rows


# All conversations below are made up for the test.
ROWS = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Cut off"),
        (2, 0, "system", "Be kind."), (2, None, "user", " \n"), (2, 2, "user", "Why? "), (2, 3, "user", "So."),
        (3, 0, None, None), (None, 0, "user", "Who?"), (None, 1, None, "Me.")]


def test_faults_and_repaired_turns(spark):
    rows = spark.createDataFrame([(*r, "x", 7) for r in ROWS], "conv_id long, turn long, role string, text string, audit string, cost int")
    judged = judge_conversations(rows)
    assert {r[0]: tuple(r)[1:] for r in judged.collect()} == {
        1: (2, 0, 1, 1, 1, 4, "KKDD"), 2: (1, 1, 0, 0, 2, 3, "DKKR"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 1, 1, "KR")}
    turns = {}
    for r in repair_conversations(rows, judged).collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns == {1: [("user", "Hi."), ("assistant", "Hello!")], 2: [("system", "Be kind."), ("user", "Why? "), ("assistant", "So.")],
                     None: [("user", "Who?"), ("assistant", "Me.")]}
    assert judge_conversations(rows.limit(0)).count() == 0


def test_all_conversations_end_well_formed(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = spark.read.parquet(f"{folder}/conversations.parquet")
        judged = judge_conversations(rows)
        initials = {}
        for r in repair_conversations(rows, judged).orderBy("conv_id", "place").collect():
            initials[r.conv_id] = initials.get(r.conv_id, "") + r.role[0]
        assert initials and all(re.fullmatch("s?(ua)+", x) for x in initials.values())
        assert judged.count() == rows.select("conv_id").distinct().count()


def test_a_very_long_conversation(spark):
    rows = spark.range(60000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    judged = judge_conversations(rows.where("turn <> 30000")).first()
    assert (judged.gaps, judged.cost, len(judged.audit)) == (1, 2, 59999)
    assert judged.audit == "D".join(("K" * judged.audit.index("D"), "K" * (59998 - judged.audit.index("D"))))
