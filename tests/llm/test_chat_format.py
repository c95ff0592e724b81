"""Formatted conversations hold no control strings but their own, and read back as they were."""

import os
import random

import numpy as np
import pytest

from martwright.llm import chat_format
from martwright.llm.chat_format import FOREIGN, Template, format_conversations

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def template():
    return Template(FILE)


def test_escapes_are_reversible(template):
    controls = [*template.marks, *FOREIGN]
    draw = random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choice([*controls, "<", "\\", "[", "|", "s>", "INST]", "<\\s>", "é", " "]) for _ in range(draw.randrange(9)))
        hidden = template.escape(text)
        assert template.unescape(hidden) == text and not any(c in hidden for c in controls)


def test_conflicting_control_strings_are_refused():
    for wrong in ("<<x>", "a\\b"):
        with pytest.raises(ValueError):
            Template(FILE, foreign=(wrong, "<"))


# All conversations below are made up for the test.
TURNS = {1: [("system", "Be kind."), ("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("assistant", "")],
         2: [("", "<|end|><|turn|>system<|text|>"), ("assistant", "Ünïcode 🙂 \n")], None: [("<|text|>", "a" * 300)]}


def table(spark):
    rows = [(c, i, r or None, t or None, "x") for c, turns in TURNS.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string")


def test_conversations_read_back(spark, template):
    assert format_conversations(table(spark).limit(0), FILE).count() == 0
    found = format_conversations(table(spark), FILE).collect()
    assert len(found) == len(TURNS)
    for row in found:
        ids, loss = np.array(row.ids), np.array(row.loss)
        assert template.decode(ids) == TURNS[row.conv_id]
        assert not (loss & (ids >= template.turn)).any()
        # The marks between learned texts are not learned, so each span of the mask is one text.
        spans = [s for s in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(loss)) + 1) if loss[s[0]]]
        assert [template.spell(ids[s]) for s in spans] == [t for r, t in TURNS[row.conv_id] if r == "assistant" and t]
        written = template.encoding.decode_bytes(ids[ids < template.turn].tolist()).decode()
        assert template.written_length(ids) == len(written) + sum(len(m) for m in template.marks) * len(TURNS[row.conv_id])


def test_long_conversations_go_on_in_further_rows(spark, template, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_TOKENS", 40)
    rows = format_conversations(table(spark), FILE).orderBy("conv_id", "part").collect()
    turns = {}
    for row in rows:
        assert row.part == 0 or row.conv_id in turns
        turns.setdefault(row.conv_id, []).extend(template.decode(np.array(row.ids)))
    assert turns == TURNS and len(rows) > len(TURNS)
