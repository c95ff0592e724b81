"""Formats conversations as token ids with a loss mask, segment by segment.

Roles and texts are encoded apart from each other, and reserved ids are put between them, so no text
can form a control token. Control strings inside texts are escaped as well, which keeps the written
form of a conversation unambiguous; reading it back restores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from martwright.llm.alignment import byte_encoding
from martwright.llm.conversations import as_batches, by_conversation, in_order
from martwright.llm.pretokens import special_tokens

#: Control strings of common chat templates and tokenizers.
FOREIGN = ("<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<|endoftext|>", "<|im_start|>", "<|im_end|>")
#: Tokens of a conversation that are written as one row; longer ones go on in further rows.
PART_TOKENS = 1 << 18
FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])


@dataclass
class Template:
    """``<|turn|>role<|text|>text<|end|>`` for each turn, with ids behind those of the tokenizer file.

    A control string in a role or text gets a backslash after its first character, and one more if it
    has some already. No control string holds a backslash, nor one's first character further on.
    """

    tokenizer_file: str
    learned: str = "assistant"
    marks: tuple[str, str, str] = ("<|turn|>", "<|text|>", "<|end|>")
    foreign: tuple[str, ...] = FOREIGN
    encoding: Encoding = field(init=False, repr=False)

    def __post_init__(self):
        self.encoding = byte_encoding(self.tokenizer_file)
        special = special_tokens(self.tokenizer_file)
        first = max([self.encoding.max_token_value, *special.values()]) + 1
        self.turn, self.text, self.end = self.reserved = range(first, first + 3)
        controls = sorted({*self.marks, *self.foreign, *special}, key=len, reverse=True)
        heads = {c[0] for c in controls}
        if any("\\" in c or heads & set(c[1:]) for c in controls):
            raise ValueError("control strings must not hold backslashes or begin inside each other")
        self._hide, self._show = (re.compile("|".join(rf"{re.escape(c[0])}\\{n}{re.escape(c[1:])}" for c in controls)) for n in "*+")

    def escape(self, text: str) -> str:
        return self._hide.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self._show.sub(lambda m: m[0][0] + m[0][2:], text)

    def encode(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some turns (role, text) in a row, and whether each is part of a text to be learned."""
        segments, learned = [], []
        for role, text in turns:
            segments += [[self.turn], self.encoding.encode_ordinary(self.escape(role)), [self.text],
                         self.encoding.encode_ordinary(self.escape(text)), [self.end]]
            learned.append(role == self.learned)
        ends = np.cumsum([len(s) for s in segments])
        steps = np.zeros(ends[-1] + 1, np.int8)
        steps[ends[2::5]] += np.array(learned)
        np.subtract.at(steps, ends[3::5], np.array(learned))
        return np.concatenate([np.array(s, np.int32) for s in segments]), np.cumsum(steps[:-1]) > 0

    def decode(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The turns (role, text) that ids were made of."""
        marks = np.flatnonzero(ids >= self.turn).reshape(-1, 3)
        return [(self.spell(ids[a + 1:b]), self.spell(ids[b + 1:c])) for a, b, c in marks]

    def spell(self, ids: np.ndarray) -> str:
        """The original text of one role's or text's ids."""
        return self.unescape(self.encoding.decode_bytes(ids.tolist()).decode())

    def written_length(self, ids: np.ndarray) -> int:
        """Characters of the formatted text, with its marks and escapes."""
        own = ids[ids < self.turn]
        return len(self.encoding.decode_bytes(own.tolist()).decode()) + sum(len(m) * int((ids == i).sum()) for i, m in zip(self.reserved, self.marks))


def format_conversations(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """(conv_id, part, ids, loss): each conversation as token ids, and which of them are to be learned.

    ``rows`` has conv_id, turn, role and text; other columns are not read. Turns are taken by number,
    nulls first, then by role and text; repeated rows are repeated turns. Null roles and texts are
    empty; null conv_ids are one conversation. Assistants' texts are learned, without the marks around
    them. A conversation is one row, unless it is very long: then each row has whole turns, and
    ``part`` counts them. Conversations stay together and in order. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(tokenizer_file)

        def parts() -> Iterator[tuple]:
            for conv_id, turns in by_conversation(batches):
                part, held, size = 0, [], 0
                for _, role, text in turns:
                    # A token has one byte at least, so this many characters may fill a part.
                    if held and size + len(text) > PART_TOKENS:
                        yield conv_id, part, *template.encode(held)
                        part, held, size = part + 1, [], 0
                    held.append((role, text))
                    size += len(role) + len(text) + 3
                yield conv_id, part, *template.encode(held)

        yield from as_batches(parts(), FORMATTED, 100)

    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return in_order(turns).select("conv_id", "role", "text").mapInArrow(run, "conv_id long, part int, ids array<int>, loss array<boolean>")
