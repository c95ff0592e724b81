"""Byte-pair encoding by speculation: greedy longest matches, kept where every adjacent pair is sound.

The pieces of a word are its encoding exactly when no merge can cross a border between two of
them. So each distinct word of a chunk is cut greedily into the longest tokens, all borders are
tested at once, and only words with an unsound border are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from martwright.llm.pretokens import pre_tokens, special_tokens, text_chunks

#: How the byte-level tokenizer splits text; every character belongs to one pre-token.
BYTE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Longer words are merged exactly at once, as a greedy cut of them rarely holds.
LONGEST_GUESS = 64
NEVER = np.int64(1) << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes with one byte-level tokenizer file."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.specials = special_tokens(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, letters = model["vocab"], byte_letters()
        spelled = {i: s.encode() for s, i in self.specials.items()}
        spelled |= {i: bytes(letters[c] for c in token) for token, i in vocab.items() if i not in spelled}
        size = max(spelled) + 1
        self.lengths = np.array([len(spelled.get(i, b"")) for i in range(size)])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(size)), np.uint8)
        self._read_merges(model["merges"], vocab, size)
        self._grow_trie({token: i for i, token in spelled.items() if i not in self.specials.values()})

    def _read_merges(self, merges: list, vocab: dict[str, int], size: int) -> None:
        """When each token is made (its merge's rank, -1 for bytes) and of which two."""
        self.made = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        pairs = []
        for rank, merge in enumerate(merges):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            token = vocab[a + b]
            pairs.append(vocab[a] << 32 | vocab[b])
            if self.made[token] < 0:
                self.made[token], self.left[token], self.right[token] = rank, vocab[a], vocab[b]
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.array(pairs)[order], order

    def _grow_trie(self, tokens: dict[bytes, int]) -> None:
        """Steps (node, byte) -> node over all beginnings of tokens, and the token that ends at a node."""
        nodes, steps, ends = {b"": 0}, [], {}
        for token, i in tokens.items():
            for n in range(1, len(token) + 1):
                if token[:n] not in nodes:
                    nodes[token[:n]] = len(nodes)
                    steps.append((nodes[token[:n - 1]] << 8 | token[n - 1], nodes[token[:n]]))
            ends[nodes[token]] = i
        steps = np.array(sorted(steps))
        self.steps, self.targets = steps[:, 0], steps[:, 1]
        self.ending = np.full(len(nodes), -1)
        self.ending[list(ends)] = list(ends.values())

    def guess(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(word, token) of the greedy longest matches of non-empty words, in order."""
        sizes = np.array([len(w) for w in words])
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        stop = np.cumsum(sizes)
        word, start = np.arange(len(words)), stop - sizes
        at, node = start.copy(), np.zeros(len(words), np.int64)
        token, after = np.full(len(words), -1), start.copy()
        found = []
        while len(word):
            key = node << 8 | text[at]
            place = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            goes = (self.steps[place] == key) & (at < stop[word])
            node = np.where(goes, self.targets[place], 0)
            at = at + goes
            ends = goes & (self.ending[node] >= 0)
            token, after = np.where(ends, self.ending[node], token), np.where(ends, at, after)
            stuck = ~goes
            if stuck.any():
                found.append((word[stuck], start[stuck], token[stuck]))
                start = np.where(stuck, after, start)
                at = np.where(stuck, after, at)
                going = start < stop[word]
                word, start, at, node, token, after = (x[going] for x in (word, start, at, node, token, after))
        words_, starts, tokens = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(starts, kind="stable")
        return words_[order], tokens[order]

    def sound(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border between tokens a and b that stand side by side.

        The two are taken apart again, latest merge first. A crossing merge happens if its turn
        comes before the next merge of either side; of equal merges, the left one comes first.
        """
        good = np.ones(len(a), bool)
        rows = np.arange(len(a))
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(rows):
            key = a << 32 | b
            place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            turn = np.where(self.pairs[place] == key, self.ranks[place], NEVER)
            crossed = (turn < until_a) & (turn <= until_b) & (turn < NEVER)
            good[rows[crossed]] = False
            made_a, made_b = self.made[a], self.made[b]
            undo_a = made_a > made_b
            until_a, a = np.where(undo_a, made_a, until_a), np.where(undo_a, self.right[a], a)
            until_b, b = np.where(undo_a, until_b, made_b), np.where(undo_a, b, self.left[b])
            going = ~crossed & (np.maximum(made_a, made_b) >= 0)
            rows, a, b, until_a, until_b = (x[going] for x in (rows, a, b, until_a, until_b))
        return good

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of each word's ids."""
        raw = [w.encode() for w in words]
        special = np.array([w in self.specials for w in words], bool)
        short = np.flatnonzero(np.array([len(w) <= LONGEST_GUESS for w in raw], bool) & ~special)
        word, token = self.guess([raw[i] for i in short]) if len(short) else (np.zeros(0, np.int64),) * 2
        word = short[word]
        failed = ~special
        failed[short] = False
        if len(word):
            inner = np.flatnonzero(word[1:] == word[:-1])
            failed[word[inner[~self.sound(token[inner], token[inner + 1])]]] = True
        keep = ~failed[word]
        again = np.flatnonzero(failed)
        merged = [e.ids for e in self.exact.encode_batch_fast([words[i] for i in again], add_special_tokens=False)]
        marked = np.flatnonzero(special)
        owner = np.concatenate((word[keep], np.repeat(again, [len(x) for x in merged]).astype(np.int64), marked))
        ids = np.concatenate((token[keep], np.array([i for x in merged for i in x], np.int64),
                              np.array([self.specials[words[i]] for i in marked], np.int64)))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text, as 32-bit integers."""
        held = pre_tokens(texts, BYTE_PATTERN, list(self.specials))
        if not len(held.index):
            return [np.zeros(0, "<u4") for _ in texts]
        ids, counts = self.encode_words(held.distinct)
        spread = _runs(np.cumsum(counts) - counts, counts, held.index)
        ends = np.concatenate(([0], np.cumsum(counts[held.index])))[held.bounds]
        return np.split(ids[spread].astype("<u4"), ends[1:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids spell; bytes that are not UTF-8 become replacement characters."""
        return self.bytes[_runs(self.begins, self.lengths, ids)].tobytes().decode(errors="replace")


def _runs(begins: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Positions of the chosen runs, one run after the other."""
    sizes = lengths[chosen]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[chosen] - ends + sizes, sizes)


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = True) -> DataFrame:
    """doc_id, ids and, if asked for, the text decoded from the ids, for each row of ``docs``.

    A null text is empty: it has no ids and decodes to an empty text. Repeated rows and null ids
    give one row each. Columns other than doc_id and text are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        codec = Codec(tokenizer_file)
        for batch in batches:
            for first, texts in text_chunks(batch["text"].to_pylist()):
                ids = codec.encode(texts)
                flat = pa.array(np.concatenate(ids).view("<i4"))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), flat)
                decoded = [codec.decode(i) if decode else None for i in ids]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), lists,
                                                  pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in batch["ids"]]
        texts = [hashlib.sha256(x.encode()).hexdigest() for x in batch["decoded"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.compute.list_value_length(batch["ids"]).cast(pa.int64()),
                                          pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                                         ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.mapInArrow(_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
