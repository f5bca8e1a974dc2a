"""Language of words and documents by a linear-chain conditional random field.

Every word has hashed features (the word itself as a lexicon entry, its
affixes, its character n-grams) with a learned weight per language, and learned
transitions tie neighbouring words together. Forward-backward gives each word's
language probabilities, also where a text switches between languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishflow.llm.words import SpanHasher, chunks, cuts, folded, kinds_of, text_bytes, word_spans

BITS = 18
LETTERS = kinds_of(bytes(b for b in range(256) if b >= 128 or chr(b).isalpha()))
AFFIXES = (1, 2, 3, 4)
GRAM = 3
SEGMENTS = 1024
# Bytes of text labelled at once: a few arrays of words by languages have to fit in memory.
CHUNK_BYTES = 1 << 19


def lower_case(data: np.ndarray) -> np.ndarray:
    """Fold the letters of ASCII and of the Latin-1 supplement to lower case."""
    low = folded(data)
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    low[accented] += np.uint8(32)
    return low


@dataclass
class WordFeatures:
    """Feature places of distinct words: a fixed number each, and n-grams of any number."""

    fixed: np.ndarray
    grams: np.ndarray
    gram_ends: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        running = np.zeros((len(self.grams) + 1, weights.shape[1]))
        np.cumsum(weights[self.grams], axis=0, out=running[1:])
        return weights[self.fixed].sum(axis=1) + np.diff(running[self.gram_ends], axis=0)


def word_features(hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray) -> WordFeatures:
    def place(hashes: np.ndarray, kind: int) -> np.ndarray:
        return ((hashes * np.uint64(2 * kind + 1)) >> np.uint64(64 - BITS)).astype(np.int32)

    fixed = [place(hasher(starts, ends), 0)]
    for n in AFFIXES:
        fixed.append(place(hasher(starts, np.minimum(starts + n, ends)), n))
        fixed.append(place(hasher(np.maximum(ends - n, starts), ends), n + len(AFFIXES)))
    count = np.maximum(ends - starts - GRAM + 1, 0)
    gram_ends = np.r_[0, np.cumsum(count)]
    at = np.arange(gram_ends[-1]) - np.repeat(gram_ends[:-1] - starts, count)
    return WordFeatures(np.stack(fixed, axis=1), place(hasher(at, at + GRAM), 2 * len(AFFIXES) + 1), gram_ends)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # 2**BITS x languages
    start: np.ndarray  # log-scores of the first word's language
    move: np.ndarray  # log-scores from one word's language to the next one's

    def probabilities(self, scores: np.ndarray, first: np.ndarray, with_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Forward-backward over a stream of words; ``first`` marks the first word of each text.

        The stream is cut into segments that advance in step. A first round finds what
        each segment does to any state, so that the second starts every segment from its
        exact state. Returns each word's language probabilities and, for training, expected moves.
        """
        n, k = scores.shape
        steps = max(-(-n // SEGMENTS), 1)
        emit = np.ones((steps * SEGMENTS, k))
        emit[:n] = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60.0))
        emit = emit.reshape(SEGMENTS, steps, k).transpose(1, 0, 2)
        cut = np.ones(steps * SEGMENTS, bool)
        cut[:n] = first
        cut = cut.reshape(SEGMENTS, steps).T[:, :, None]
        move, start = np.exp(self.move), np.exp(self.start)

        def forward(state: np.ndarray, t: int) -> np.ndarray:  # state: ... x k rows per segment
            wide = cut[t].reshape(-1, *[1] * (state.ndim - 1))
            new = np.where(wide, state.sum(-1, keepdims=True) * start, state @ move)
            return new * emit[t].reshape(SEGMENTS, *[1] * (state.ndim - 2), k)

        effect = np.broadcast_to(np.eye(k), (SEGMENTS, k, k))
        for t in range(steps):
            effect = forward(effect, t)
            effect = effect / effect.sum((1, 2), keepdims=True)
        entry, leave = np.full((SEGMENTS, k), 1 / k), np.ones((SEGMENTS, k))
        for s in range(SEGMENTS - 1):
            reached = entry[s] @ effect[s]
            entry[s + 1] = reached / reached.sum()
        for s in range(SEGMENTS - 1, 0, -1):
            reached = effect[s] @ leave[s]
            leave[s - 1] = reached / reached.sum()
        before = np.empty((steps, SEGMENTS, k))
        ahead = np.empty((steps, SEGMENTS, k))
        state = entry
        for t in range(steps):
            before[t] = state
            state = forward(state, t)
            state = state / state.sum(-1, keepdims=True)
        last = state
        state = leave
        for t in range(steps - 1, -1, -1):
            ahead[t] = state * emit[t]
            state = np.where(cut[t], (ahead[t] * start).sum(-1, keepdims=True), ahead[t] @ move.T)
            state = state / state.sum(-1, keepdims=True)
        after = np.concatenate([before[1:], last[None]]) * ahead / emit
        out = after.transpose(1, 0, 2).reshape(-1, k)[:n]
        out = out / out.sum(axis=1, keepdims=True)
        if not with_moves:
            return out, None
        joint = np.einsum("tsi,ij,tsj->tsij", before, move, ahead)
        joint = joint / joint.sum((2, 3), keepdims=True) * ~cut[..., None]
        return out, joint.sum((0, 1))


def _stream(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, SpanHasher, np.ndarray, np.ndarray]]:
    """Words of a column, chunk by chunk: the row of each piece of text and the offset of its
    first word (with the end appended), and what hashes the words, and where they start and end.

    A text longer than a chunk comes in pieces, cut between words.
    """
    data, bounds = text_bytes(column)
    ends = [cuts(data, a, b, CHUNK_BYTES) if b - a > CHUNK_BYTES else [b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    rows = np.repeat(np.arange(len(ends)), [len(e) for e in ends])
    bounds = np.array([bounds[0], *(end for own in ends for end in own)], np.int64)
    for first, last in chunks(bounds, CHUNK_BYTES):
        piece = lower_case(data[bounds[first]: bounds[last]])
        edges = bounds[first: last + 1] - bounds[first]
        starts, stops = word_spans(piece, edges, LETTERS)
        yield rows[first:last], np.searchsorted(starts, edges), SpanHasher(piece), starts, stops


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = 1500,
                         passes: int = 3, rate: float = 0.3, seed: int = 3) -> LanguageModel:
    """Learn from about ``rows`` documents of known language, chosen at random by text.

    This bound keeps training on one machine; rows without text or language are left
    out. Documents rarely switch languages themselves, so the words of the sample are cut into
    runs of up to forty and dealt anew: the model learns where texts do switch.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(text_col, lang_col)
    share = rows / max(known.count(), 1)
    sample = known.where(F.xxhash64(F.lit(seed), text_col) / F.lit(2.0**64) + 0.5 < share).sort(F.xxhash64(text_col), lang_col).toArrow()
    languages = sorted(set(sample.column(1).to_pylist()))
    k = max(len(languages), 1)
    model = LanguageModel(languages or ["und"], np.zeros((1 << BITS, k)), np.zeros(k), np.zeros((k, k)))
    deal, squares = np.random.default_rng(seed), np.full((1 << BITS, k), 1e-3)
    start_squares, move_squares = np.full(k, 1.0), np.full((k, k), 1.0)
    truth_of = np.array([languages.index(x) for x in sample.column(1).to_pylist()], np.int64)
    text = sample.column(0).combine_chunks() if sample.num_rows else pa.array([], pa.string())
    text = pa.concat_arrays(text.chunks) if isinstance(text, pa.ChunkedArray) else text
    for _ in range(passes):
        for rows_of, offsets, hasher, starts, ends in _stream(text):
            n = len(starts)
            if not n:
                continue
            truth = np.repeat(truth_of[rows_of], np.diff(offsets))
            edges = np.unique(np.r_[offsets[:-1], np.cumsum(deal.integers(1, 41, n // 10 + 1))])
            edges = edges[edges < n]
            runs = np.split(np.arange(n), edges[1:])
            deal.shuffle(runs)
            for part in range(0, len(runs), 2500):
                group = runs[part: part + 2500]
                words = np.concatenate(group)
                text_start = np.zeros(len(words), bool)
                text_start[np.r_[0, np.cumsum([len(r) for r in group])][:-1][::6]] = True
                features = word_features(hasher, starts[words], ends[words])
                guess, moves = model.probabilities(features.scores(model.weights), text_start, with_moves=True)
                y = truth[words]
                miss = guess.copy()
                miss[np.arange(len(y)), y] -= 1
                gradient = np.zeros_like(model.weights)
                np.add.at(gradient, features.fixed.ravel(), np.repeat(miss, features.fixed.shape[1], axis=0))
                np.add.at(gradient, features.grams, np.repeat(miss, np.diff(features.gram_ends), axis=0))
                inner = ~text_start[1:]
                np.add.at(moves, (y[:-1][inner], y[1:][inner]), -1)
                for value, slope, total in ((model.weights, gradient, squares), (model.move, moves, move_squares),
                                            (model.start, miss[text_start].sum(0), start_squares)):
                    total += slope * slope
                    value -= rate * slope / np.sqrt(total)
    return LanguageModel(model.languages, model.weights.astype(np.float32), model.start, model.move)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", *carried: Column | str, keep_text: bool = False) -> DataFrame:
    """The main language of every document, read from the languages of all its words.

    Returns the ``carried`` columns, the text if it is to be kept, ``lang_pred``, ``score`` (the language's share of the
    text, from the words' probabilities) and ``languages`` (such shares of all languages). A text that is null or has
    no letter is ``und`` with score 0. Only the text enters a prediction.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    hidden = 1 if keep_text else 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            total, words = np.zeros((len(batch), len(own.languages))), np.zeros(len(batch), np.int64)
            for rows, offsets, hasher, starts, ends in _stream(batch.column(1)):
                if not len(starts):
                    continue
                _, index, back = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
                scores = word_features(hasher, starts[index], ends[index]).scores(own.weights)[back]
                begins = np.zeros(len(starts), bool)
                begins[offsets[:-1][np.diff(offsets) > 0]] = True
                chances, _ = own.probabilities(scores, begins)
                running = np.zeros((len(starts) + 1, chances.shape[1]))
                np.cumsum(chances, axis=0, out=running[1:])
                np.add.at(total, rows, np.diff(running[offsets], axis=0))
                np.add.at(words, rows, np.diff(offsets))
            share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300)
            some = batch.column(0).to_numpy(zero_copy_only=False).astype(bool) & (words > 0)
            best = share.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                batch.columns[hidden:] + [
                    pa.array([own.languages[b] if s else "und" for b, s in zip(best, some)], pa.string()),
                    pa.array(np.where(some, np.clip(share.max(axis=1), 0, 1), 0.0)),
                    pa.array([[(name, float(x)) for name, x in zip(own.languages, row)] if s else [] for row, s in zip(share, some)],
                             pa.map_(pa.string(), pa.float64()))], [*batch.schema.names[hidden:], "lang_pred", "score", "languages"])

    letter = F.coalesce(F.rlike(text_col, F.lit(r"\p{L}")), F.lit(False))
    given = docs.select(letter.alias("__letter"), F.col(text_col).alias(text_col if keep_text else "__text"), *carried)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in given.schema.fields[hidden:])
    return given.mapInArrow(run, f"{kept}lang_pred string, score double, languages map<string,double>")
