"""Language identification with a linear-chain conditional random field over words.

Words are described by themselves, their affixes and their trigrams of bytes, all hashed. The
field also learns how likely one language follows another, from sequences that switch language
on purpose, and forward-backward gives each word's language in context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.words import ALPHANUMERIC, LOWER, Chunk, Words, chunks, hash_words, split_words

#: Labelled documents per language that the field is fitted on, at most.
SAMPLE_PER_LANGUAGE = 400
#: Words labelled together.
SPAN = 48
FEATURES = 1 << 16
AFFIXES = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class Field:
    """Languages, weights (feature, language), transitions (from, to)."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, feature) of lower-cased words: the word, its affixes and its trigrams."""
    sizes, every = ends - starts, np.arange(len(starts))
    found = [(every, hash_words(data, starts, ends))]
    for n in AFFIXES:
        long = every[sizes > n]
        found.append((long, hash_words(data, starts[long], starts[long] + n) + np.uint64(n)))
        # Ends must rise, as they do for words in order.
        found.append((long, hash_words(data, ends[long] - n, ends[long]) + np.uint64(n + 16)))
    grams = np.maximum(sizes - 2, 0)
    word = np.repeat(every, grams)
    at = np.arange(len(word)) - np.repeat(np.cumsum(grams) - grams, grams) + starts[word]
    found.append((word, hash_words(data, at, at + 3)))
    return (np.concatenate([w for w, _ in found]),
            (np.concatenate([h for _, h in found]) >> np.uint64(40)).astype(np.int64) % FEATURES)


def marginals(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of every word of (sequence, place, language), and summed pair probabilities.

    ``real`` marks the words; a sequence's words come first and padding after them.
    """
    n, steps, k = scores.shape
    moves = np.exp(transitions)
    local = np.exp(scores - scores.max(2, keepdims=True))
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, steps):
        ahead = (forward[:, t - 1] @ moves) * local[:, t]
        forward[:, t] = ahead / ahead.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        back = (local[:, t + 1] * backward[:, t + 1]) @ moves.T
        backward[:, t] = np.where(real[:, t + 1, None], back / back.sum(1, keepdims=True), 1.0)
    each = forward * backward
    each /= each.sum(2, keepdims=True)
    pairs = forward[:, :-1, :, None] * moves * (local * backward)[:, 1:, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return each * real[..., None], (pairs * real[:, 1:, None, None]).sum((0, 1))


def _windows(bounds: np.ndarray, width: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """The text and the first word of each sequence, as all texts are cut into ``width`` words."""
    counts = np.diff(bounds)
    pieces = -(-counts // width)
    text = np.repeat(np.arange(len(counts)), pieces)
    first = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * width
    return text, first


def fit(samples: list[tuple[str, str]], rounds: int = 8, rate: float = 0.5, seed: int = 5) -> Field:
    """A field learned from (text, language) pairs: whole texts, whose parts are joined so that languages switch."""
    languages = sorted({lang for _, lang in samples})
    k = max(len(languages), 1)
    field = Field(languages, np.zeros((FEATURES, k), np.float32), np.zeros((k, k), np.float32))
    draw = np.random.default_rng(seed)
    nothing = np.zeros(0, np.int64)
    held, sizes, parts, words_before = [nothing], [nothing], [np.zeros((3, 0), np.int64)], 0
    for chunk in chunks(pa.array([t for t, _ in samples], pa.string())):
        data = LOWER[chunk.data]
        words = split_words(Chunk(chunk.first, data, chunk.offsets), ALPHANUMERIC)
        word, feature = word_features(data, words.starts, words.ends)
        held.append(feature[np.argsort(word, kind="stable")].astype(np.int32))
        sizes.append(np.bincount(word, minlength=len(words.starts)))
        text, begins = _windows(words.bounds, SPAN // 2)
        own = np.array([languages.index(lang) for _, lang in samples[chunk.first:chunk.first + chunk.texts]])
        parts.append(np.stack((begins + words_before, np.minimum(words.bounds[text + 1] - begins, SPAN // 2), own[text])))
        words_before += len(words.starts)
    held, sizes, (begins, lengths, own) = np.concatenate(held[1:] or held), np.concatenate(sizes), np.concatenate(parts, 1)
    offsets = np.cumsum(sizes) - sizes
    for _ in range(rounds):
        order = draw.permutation(len(begins))
        half = -(-len(order) // 2)
        for at in range(0, half, 32):
            # Half of a sequence comes from elsewhere, so about one word in SPAN switches.
            a, b = order[:half][at:at + 32, None], np.roll(order, -half)[:half][at:at + 32, None]
            place = np.arange(SPAN)
            real = place < lengths[a] + lengths[b]
            in_a = place < lengths[a]
            word = np.where(in_a, begins[a] + place, begins[b] + place - lengths[a])[real]
            count = sizes[word]
            where = np.repeat(np.flatnonzero(real), count)
            features = held[np.repeat(offsets[word] - np.cumsum(count) + count, count) + np.arange(len(where))]
            scores = np.zeros((real.size, k))
            for lang in range(k):
                scores[:, lang] = np.bincount(where, field.weights[features, lang], real.size)
            truth = np.zeros((real.size, k))
            truth[np.flatnonzero(real), np.where(in_a, own[a], own[b])[real]] = 1
            each, pairs = marginals(scores.reshape(*real.shape, k), real, field.transitions)
            shaped = truth.reshape(*real.shape, k)
            missed = truth - each.reshape(-1, k)
            for lang in range(k):
                field.weights[:, lang] += rate / 32 * np.bincount(features, missed[where, lang], FEATURES)
            field.transitions += rate / real.size * (np.einsum("nti,ntj->ij", shaped[:, :-1], shaped[:, 1:]) - pairs)
    return field


def _has_letter(text: str | None) -> bool:
    return bool(text) and regex.search(r"\p{L}", text) is not None


def label_words(chunk: Chunk, field: Field) -> tuple[Words, np.ndarray]:
    """The words of a chunk of texts, and each word's probability of being in each language."""
    data = LOWER[chunk.data]
    words = split_words(Chunk(chunk.first, data, chunk.offsets), ALPHANUMERIC)
    k = len(field.languages)
    if not k or not len(words.starts):
        return words, np.zeros((len(words.starts), max(k, 1)))
    _, first, index = np.unique(hash_words(data, words.starts, words.ends), return_index=True, return_inverse=True)
    order = np.argsort(first)  # features need words in the order of the text
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    word, feature = word_features(data, words.starts[first[order]], words.ends[first[order]])
    scores = np.stack([np.bincount(word, field.weights[feature, lang], len(order)) for lang in range(k)], 1)
    text, begins = _windows(words.bounds)
    at = begins[:, None] + np.arange(SPAN)
    real = at < words.bounds[text + 1][:, None]
    each, _ = marginals(scores[place[index[np.where(real, at, 0)]]], real, field.transitions)
    return words, each[real]


def language_spans(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, first_word, last_word, lang, score) of each run of words in one language.

    Words are runs of ASCII letters, digits and other characters beyond ASCII, counted from 0; ends are
    included, and ``score`` is the mean probability of the language over the run. A text in two
    languages has several runs. Null texts and texts without words give no row, as does an empty
    table; repeated rows give their runs again. Nothing is labelled if nothing was learned.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                words, shares = label_words(chunk, field)
                if not field.languages or not len(shares):
                    continue
                best, text = shares.argmax(1), words.text_of
                begins = np.flatnonzero(np.concatenate(([True], (best[1:] != best[:-1]) | (text[1:] != text[:-1]))))
                sizes = np.diff(np.append(begins, len(best)))
                own = text[begins]
                first = begins - words.bounds[own]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(chunk.first + own)), pa.array(first), pa.array(first + sizes - 1),
                     pa.array(field.languages).take(pa.array(best[begins])), pa.array(np.add.reduceat(shares.max(1), begins) / sizes)],
                    ["doc_id", "first_word", "last_word", "lang", "score"])

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id long, first_word long, last_word long, lang string, score double")


def label_documents(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, lang_pred, score) of each row of ``docs``, from the text alone.

    The prediction is the language with the largest share of the text's words, and the score is
    that share. Null texts and texts without letters are ``und`` with score 0, as all texts are if
    nothing was learned. Repeated rows give one row each, an empty table none. Whole texts are read,
    in sequences of SPAN words.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(field.languages)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                words, each = label_words(chunk, field)
                shares = np.stack([np.bincount(words.text_of, column, chunk.texts) for column in each.T], 1)
                shares = shares / np.maximum(words.counts, 1)[:, None]
                known = np.array([_has_letter(t) for t in batch["text"].slice(chunk.first, chunk.texts).to_pylist()], bool) & (k > 0)
                best = shares.argmax(1)
                names = [field.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)]
                score = np.where(known, np.clip(shares.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(chunk.first, chunk.texts), pa.array(names, pa.string()),
                                                  pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_on(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Field:
    """A field fitted on at most ``per_language`` labelled documents of each language, drawn by hash.

    Held-out documents are never drawn. Drawn texts are fetched and learned from whole, as many open alike.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    drawn = labelled.select("lang", "text", F.xxhash64("doc_id", F.lit(3)).alias("draw"))
    # One text for each language and slot, so the number of texts collected is bounded.
    slots = drawn.groupBy("lang", F.pmod("draw", F.lit(per_language)).alias("slot")).agg(F.min("draw").alias("draw"))
    kept = drawn.join(F.broadcast(slots.select("lang", "draw")), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    return fit([(r["text"], r["lang"]) for r in sorted(kept.collect(), key=lambda r: (r["lang"], r["draw"]))])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return label_documents(docs, fit_on(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
