"""Pre-tokens of whole texts, each distinct one listed once per chunk of documents."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

#: Characters of text that are split and counted together.
CHUNK_CHARS = 4_000_000


@dataclass
class PreTokens:
    """Distinct pre-tokens of some texts, and which of them each text holds, in order.

    ``index`` names a distinct pre-token for every occurrence; text i has ``index[bounds[i]:bounds[i + 1]]``.
    Special tokens are listed under their own strings.
    """

    distinct: list[str]
    index: np.ndarray
    bounds: np.ndarray


def special_tokens(path: str) -> dict[str, int]:
    """Strings and ids of the special tokens of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


def text_chunks(texts: list, chars: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(position of the first, texts) in chunks of about ``chars`` characters; a null is an empty text."""
    first, held, some = 0, 0, []
    for i, text in enumerate(texts):
        some.append(text or "")
        held += len(some[-1])
        if held >= chars:
            yield first, some
            first, held, some = i + 1, 0, []
    if some:
        yield first, some


def pre_tokens(texts: list[str], pattern: str, specials: list[str],
               normalise: Callable[[str], str] = lambda text: text) -> PreTokens:
    """Split texts as a tokenizer does: special strings first, then the pattern on what lies between."""
    find = regex.compile(pattern).findall
    cut = regex.compile("(" + "|".join(regex.escape(s) for s in specials) + ")") if specials else None
    found, ends = [], [0]
    for text in texts:
        if cut is not None and any(s in text for s in specials):
            for k, part in enumerate(cut.split(text)):
                found.extend([part] if k % 2 else find(normalise(part)))
        else:
            found.extend(find(normalise(text)))
        ends.append(len(found))
    coded = pa.array(found, pa.large_string()).dictionary_encode()
    return PreTokens(coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.array(ends))
