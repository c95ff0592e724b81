"""License scans: templates with optional and replaceable regions, compiled to automata over words.

A template is plain wording. ``[...]`` may be left out, ``{n}`` stands for up to n words of any
kind, and ``a/b`` for either word. A text is accepted where all other words stand in order, exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martwright.llm.words import ALPHANUMERIC, LOWER, chunks, hash_words, split_words

#: License names that count wherever their words stand, and their labels.
NAMES = [("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")]
_MIT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software/“software” to deal in the software without restriction including without limitation the
rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to
whom the software is furnished to do so subject to the following conditions the above copyright notice and this permission
notice [including the next paragraph] shall be included in all copies or substantial portions of the software the software
is provided as/“as is/is” without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall {20} be liable for any claim damages
or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software
or the use or other dealings in the software"""
#: With two, three or four clauses.
_BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met [1/a] redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer [2/b] redistributions in binary form must reproduce the above copyright notice this
list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution
[[3/c] all advertising materials mentioning features or use of this software must display the following acknowledgement this
product includes software developed by {20}] [[3/4/c/d] neither the name/names of {20} nor the names of its/their {3}
contributors may be used to endorse or promote products derived from this software without specific prior written permission]
[[3/4/c/d] the name of {20} may not be used to endorse or promote products derived from this software without specific prior
written permission] this software is provided by {20} as/“as is/is” and any express or implied warranties including but
not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall
{20} be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to
procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any
theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of
the use of this software even if advised of the possibility of such damage"""
_GPL = ["redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
        "foundation [either] version {} of the license", "redistribute it and or modify it under the terms of version {} of the "
        "gnu general public license as published by the free software foundation"]
#: Wording that grants a license, in more detail than its name: whole licenses, or whole sentences of notices.
GRANTS = [
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("licensed under the gnu general public license [as published by the free software foundation] [either] version 2", "gpl-2.0"),
    ("licensed under the gnu general public license [as published by the free software foundation] [either] version 3", "gpl-3.0"),
    ("licensed under [a] [the] cc by 4 0", "cc-by-4.0"),
    ("licensed under [a] [the] cc by nc 4 0", "cc-by-nc-4.0"),
    ("licensed under [a] [the] cc by sa 4 0", "cc-by-sa-4.0"),
    ("released under the [terms of the] mit license", "mit-notice"),
    *((notice.format(version), f"gpl-{version}.0") for notice in _GPL for version in (2, 3)),
    (_MIT, "mit-text"), (_MIT.replace("noninfringement", "non infringement"), "mit-text"),
    (_BSD, "bsd"),
]


class Automaton:
    """States are places between a template's words; ``accepts`` follows all of them at once."""

    def __init__(self, template: str, label: str):
        self.label = label
        self.steps: list[tuple[list[str] | None, int]] = []  # words and the state after them; None is any word
        self.skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            if part == "[":
                opened.append(len(self.steps))
            elif part == "]":
                self.skips.setdefault(opened.pop(), []).append(len(self.steps))
            elif part[0] == "{":
                for _ in range(int(part[1:-1])):
                    self.skips.setdefault(len(self.steps), []).append(len(self.steps) + 1)
                    self.steps.append((None, len(self.steps) + 1))
            else:
                self.steps.append((part.split("/"), len(self.steps) + 1))
        self.start = [_hash_of(words[0]) for words, _ in self.steps[:2]]

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for after in self.skips.get(todo.pop(), ()):
                if after not in states:
                    states.add(after)
                    todo.append(after)
        return states

    def accepts(self, words: Iterator[str]) -> int:
        """Words up to the first accepting state, or 0."""
        states = self._reach({0})
        for n, word in enumerate(words, 1):
            states = self._reach({self.steps[s][1] for s in states if s < len(self.steps) and (self.steps[s][0] is None or word in self.steps[s][0])})
            if len(self.steps) in states:
                return n
            if not states:
                return 0
        return 0


def _hash_of(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return hash_words(data, np.array([0]), np.array([len(data)]))[0]


def _places(hashes: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Where an automaton's first two words may stand."""
    first, second = automaton.start
    return np.flatnonzero((hashes[:-1] == first) & (hashes[1:] == second))


def scan_licenses(docs: DataFrame, names: list = NAMES, grants: list = GRANTS) -> DataFrame:
    """License wording in each row of ``docs``; words are runs of letters and digits, in lower case.

    Returns doc_id, n_words, n_base (places of ``names``), first_word and last_word (the first and
    last of these), base_labels, labels (those of ``grants`` too) and score: 1 for a full grant,
    0.5 for a name alone, 0 for neither. Templates must begin with two plain words. Null and empty
    texts have no words and empty labels. Each row gives one row; other columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(Automaton(*t), True) for t in names] + [(Automaton(*t), False) for t in grants]
        for batch in batches:
            for chunk in chunks(batch["text"]):
                data = LOWER[chunk.data]
                words = split_words(type(chunk)(chunk.first, data, chunk.offsets), ALPHANUMERIC)
                hashes = hash_words(data, words.starts, words.ends)
                base: list[list[int]] = [[] for _ in range(chunk.texts)]
                labels: list[tuple[set, set]] = [(set(), set()) for _ in range(chunk.texts)]
                for automaton, is_name in automata:
                    at = _places(hashes, automaton)
                    owners = np.searchsorted(words.bounds, at, "right") - 1
                    for place, text in zip(at.tolist(), owners.tolist()):
                        rest = (data[words.starts[w]:words.ends[w]].tobytes().decode(errors="replace")
                                for w in range(place, words.bounds[text + 1]))
                        if automaton.accepts(rest):
                            labels[text][not is_name].add(automaton.label)
                            if is_name:
                                base[text].append(place - int(words.bounds[text]))
                joined = [(",".join(sorted(a)), ",".join(sorted(a | b)), 1.0 if b else 0.5 if a else 0.0) for a, b in labels]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, chunk.texts), pa.array(words.counts, pa.int64()),
                     pa.array([len(b) for b in base], pa.int64()), pa.array([min(b, default=None) for b in base], pa.int64()),
                     pa.array([max(b, default=None) for b in base], pa.int64()), *map(pa.array, zip(*joined))],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and grants in every document, to keep or drop texts by license."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
