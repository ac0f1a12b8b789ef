"""Toxicity scores from a small recurrent network trained on labelled documents.

A gated recurrent network reads windows of words in both directions. A word enters as
the sum of what is learnt for the word itself and for its character trigrams, so that
variants of a known word count too. Attention weighs the positions of a window, whose
weighted states give its score. Windows overlap by half, cover the whole text, and the
highest one decides about the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 32
STRIDE = WINDOW_WORDS // 2
UNITS = 8
INPUTS = 4
TRIGRAMS = 4096

# The network is fitted to at most this many labelled documents of each class.
TRAINING_DOCUMENTS = 1400
TRAINING_WINDOWS = 4000
PASSES = 5
STEP_SIZE = 0.02

# What stands for a word or trigram moves so much less than the rest: a few texts hold it, and they would be learnt by heart.
RARE_STEP = 0.01

# Scores are scaled by a network that does not know one of so many documents of each class.
KEPT_BACK = 4

# Words scored together, which bounds a task's memory.
BLOCK_WORDS = 400_000

_WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of all words, end to end, and where each word's begin."""
    coded = [b"^" + w.encode() + b"$" for w in words]
    sizes = np.array([len(w) for w in coded]) - 2
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
    codes = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) % TRIGRAMS
    begins = np.r_[0, np.cumsum(sizes + 2)[:-1]]
    inside = np.arange(sizes.sum()) + np.repeat(2 * np.arange(len(words)), sizes)
    return codes[inside], begins - 2 * np.arange(len(words))


def _windows(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows of one text's word numbers; -1 fills up a short text."""
    if len(ids) <= WINDOW_WORDS:
        return np.r_[ids, np.full(WINDOW_WORDS - len(ids), -1)][None] if len(ids) else np.empty((0, WINDOW_WORDS), int)
    starts = np.unique(np.r_[np.arange(0, len(ids) - WINDOW_WORDS, STRIDE), len(ids) - WINDOW_WORDS])
    return ids[starts[:, None] + np.arange(WINDOW_WORDS)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sum_rows(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum of the ``values`` that belong to each of ``count`` rows."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    total = np.zeros((count, values.shape[1]), np.float32)
    total[rows[first]] = np.add.reduceat(values[order], first)
    return total


class Network:
    """Bidirectional GRU with attention pooling; parameters are plain float32 arrays.

    ``leaning`` tells for each word of the vocabulary how much more toxic texts than
    others use it. Words start from there; all else that stands for words and trigrams
    starts at 0, so what training never saw says nothing.
    """

    def __init__(self, vocabulary: dict[str, int], leaning: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vocabulary = vocabulary
        gates = 6 * UNITS
        self.p = {
            "word": np.zeros((len(vocabulary) + 1, INPUTS), np.float32),
            "trigram": np.zeros((TRIGRAMS, INPUTS), np.float32),
            "project": rng.normal(0, 0.5, (INPUTS, gates)).astype(np.float32),
            "bias": np.zeros(gates, np.float32),
            "state": rng.normal(0, 0.3, (2, UNITS, 3 * UNITS)).astype(np.float32),
            "attend": rng.normal(0, 0.3, 2 * UNITS).astype(np.float32),
            "out": rng.normal(0, 0.5, 2 * UNITS).astype(np.float32),
            "shift": np.zeros(1, np.float32),
        }
        self.p["word"][:-1, 0] = leaning
        self.scale = (1.0, 0.0)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vocabulary rows (the last one for unknown words) and trigrams of distinct words."""
        unknown = len(self.vocabulary)
        return (np.array([self.vocabulary.get(w, unknown) for w in words]), *_trigrams(words))

    def embed(self, coded: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        rows, grams, begins = coded
        sizes = np.diff(np.r_[begins, len(grams)])[:, None].astype(np.float32)
        return self.p["word"][rows] + np.add.reduceat(self.p["trigram"][grams], begins) / sizes

    def inputs(self, coded: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Gate inputs of distinct words, with a last row of zeros for padding."""
        own = self.embed(coded) @ self.p["project"] + self.p["bias"]
        return np.r_[own, np.zeros((1, own.shape[1]), np.float32)]

    def forward(self, inputs: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Log-odds of each window; ``keep`` collects what :meth:`backward` needs."""
        count, u = len(windows), UNITS
        states = np.empty((WINDOW_WORDS, count, 2 * u), np.float32)
        steps = []
        for way in (0, 1):
            h = np.zeros((count, u), np.float32)
            own = inputs[:, way * 3 * u:(way + 1) * 3 * u]
            for t in (range(WINDOW_WORDS) if way == 0 else reversed(range(WINDOW_WORDS))):
                x, s = own[windows[:, t]], h @ self.p["state"][way]
                gate = _sigmoid(x[:, :2 * u] + s[:, :2 * u])
                z, r = gate[:, :u], gate[:, u:]
                new = np.tanh(x[:, 2 * u:] + r * s[:, 2 * u:])
                if keep is not None:
                    steps.append((way, t, h, z, r, new, s[:, 2 * u:]))
                h = new + z * (h - new)
                states[t, :, way * u:(way + 1) * u] = h
        weight = states @ self.p["attend"] + np.where(windows.T < 0, np.float32(-1e4), np.float32(0))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnk->nk", weight, states)
        if keep is not None:
            keep += [steps, states, weight, pooled]
        return pooled @ self.p["out"] + self.p["shift"][0]

    def backward(self, keep: list, coded: tuple, windows: np.ndarray, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients, given the loss's slope in each window's log-odds."""
        steps, states, weight, pooled = keep
        u, p = UNITS, self.p
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["out"], g["shift"][0] = pooled.T @ slope, slope.sum()
        to_pooled = slope[:, None] * p["out"]
        to_weight = np.einsum("nk,tnk->tn", to_pooled, states)
        to_weight = weight * (to_weight - (weight * to_weight).sum(0))
        g["attend"] = np.einsum("tn,tnk->k", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * p["attend"]
        to_steps = np.empty((WINDOW_WORDS, len(windows), 6 * u), np.float32)
        flow, last = None, None
        for way, t, h, z, r, new, s in reversed(steps):
            if way != last:
                flow, last = np.zeros_like(h), way
            flow = flow + to_states[t, :, way * u:(way + 1) * u]
            to_new = flow * (1 - z) * (1 - new * new)
            to_gates = np.concatenate([flow * (h - new) * z * (1 - z), to_new * s * r * (1 - r)], 1)
            to_state = np.concatenate([to_gates, to_new * r], 1)
            g["state"][way] += h.T @ to_state
            to_steps[t, :, way * 3 * u:(way + 1) * 3 * u] = np.concatenate([to_gates, to_new], 1)
            flow = flow * z + to_state @ p["state"][way].T
        rows, grams, begins = coded
        # The last row belongs to the padding.
        to_inputs = _sum_rows(windows.T.ravel() % (len(rows) + 1), to_steps.reshape(-1, 6 * u), len(rows) + 1)[:-1]
        sizes = np.diff(np.r_[begins, len(grams)])
        g["project"], g["bias"] = self.embed(coded).T @ to_inputs, to_inputs.sum(0)
        to_words = to_inputs @ p["project"].T
        g["word"] = _sum_rows(rows, to_words, len(p["word"]))
        g["trigram"] = _sum_rows(grams, np.repeat(to_words / sizes[:, None].astype(np.float32), sizes, axis=0), TRIGRAMS)
        return g

    def peaks(self, texts: list[str | None]) -> np.ndarray:
        """Log-odds of each text's highest window; minus infinity for a text without words."""
        found = np.full(len(texts), -np.inf)
        block: list[tuple[int, list[str]]] = []
        held = 0
        for at, text in enumerate(texts):
            words = _words(text)
            if words:
                block.append((at, words))
                held += len(words)
            if block and (held >= BLOCK_WORDS or at == len(texts) - 1):
                self._score(block, found)
                block, held = [], 0
        if block:
            self._score(block, found)
        return found

    def _score(self, block: list[tuple[int, list[str]]], found: np.ndarray) -> None:
        ids, distinct = pd.factorize(np.array([w for _, words in block for w in words], dtype=object))
        inputs = self.inputs(self.encode(list(distinct)))
        ends = np.cumsum([len(words) for _, words in block])
        windows = [_windows(part) for part in np.split(ids, ends[:-1])]
        owner = np.repeat([at for at, _ in block], [len(w) for w in windows])
        joined = np.concatenate(windows)
        for start in range(0, len(joined), 4096):
            np.maximum.at(found, owner[start:start + 4096], self.forward(inputs, joined[start:start + 4096]))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        slope, shift = self.scale
        return _sigmoid(slope * self.peaks(texts) + shift)


def _leaning(toxic: np.ndarray, texts: np.ndarray, all_toxic: float, all_texts: int) -> np.ndarray:
    """How surely toxic texts use a word more than others, or less, beyond what chance gives among so many words.

    This is the signed root of the log-likelihood ratio, which also holds for rare words.
    """
    share = all_toxic / all_texts
    own = toxic / texts
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(own * np.log(own / share)) + np.nan_to_num((1 - own) * np.log((1 - own) / (1 - share)))
    score, chance = np.sqrt(2 * texts * np.maximum(ratio, 0)), np.sqrt(2 * np.log(max(len(texts), 2)))
    return (np.sign(own - share) * np.clip(score - chance, 0, 12) / 3).astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, seed: int = 7) -> Network:
    """Fit a network to whole texts labelled 0 or 1.

    A toxic text has harmless windows as well, so after the first pass only its
    currently highest windows are taught as toxic. A harmless text's highest window is
    the one that could reject it, so these are taught before its others.
    """
    rng = np.random.default_rng(seed)
    tokens = [_words(t) for t in texts]
    seen = Counter(w for words in tokens for w in set(words))
    distinct = sorted(seen)
    vocabulary = [w for w in distinct if seen[w] >= 3]
    among_toxic = Counter(w for words, y in zip(tokens, toxic) if y for w in set(words))
    model = Network({w: i for i, w in enumerate(vocabulary)},
                    _leaning(np.array([among_toxic[w] for w in vocabulary]), np.array([seen[w] for w in vocabulary]),
                             toxic.sum(), len(toxic)), seed)
    coded_all = model.encode(distinct)
    number = {w: i for i, w in enumerate(distinct)}
    parts = [_windows(np.array([number[w] for w in words], int)) for words in tokens]
    windows, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(w) for w in parts])
    truth = toxic[owner].astype(np.float32)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items()}
    turn, chosen, hardest = 0, np.arange(len(windows)), np.empty(0, int)
    for step in range(PASSES):
        if step >= 1:
            inputs = model.inputs(coded_all)
            odds = np.concatenate([model.forward(inputs, windows[i:i + 4096])
                                   for i in range(0, len(windows), 4096)])
            highest = np.full(len(texts), -np.inf)
            np.maximum.at(highest, owner, odds)
            chosen = np.flatnonzero((truth == 0) | (odds >= np.minimum(highest[owner], 0)))
            falling = np.argsort(-odds, kind="stable")
            hardest = falling[np.unique(owner[falling], return_index=True)[1]]
        bad, good = (rng.permutation(chosen[truth[chosen] == k]) for k in (1, 0))
        good = np.r_[rng.permutation(hardest[truth[hardest] == 0]), good]
        half = min(TRAINING_WINDOWS // 2, max(len(bad), len(good)))
        picked = rng.permutation(np.r_[np.resize(bad, half if len(bad) else 0), np.resize(good, half if len(good) else 0)])
        for start in range(0, len(picked), 128):
            rate = STEP_SIZE * (1 - (step + start / len(picked)) / PASSES)
            batch = picked[start:start + 128]
            used, places = np.unique(windows[batch], return_inverse=True)
            places = places.reshape(len(batch), -1)
            if used[0] < 0:
                used, places = used[1:], places - 1
            coded = model.encode([distinct[i] for i in used])
            keep: list = []
            odds = model.forward(model.inputs(coded), places, keep)
            gradients = model.backward(keep, coded, places, ((_sigmoid(odds) - truth[batch]) / len(batch)).astype(np.float32))
            turn += 1
            for k, g in gradients.items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                own_rate = rate * RARE_STEP if k in ("word", "trigram") else rate
                model.p[k] -= own_rate * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-6)
    return model


def fitted_scale(peaks: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn log-odds of highest windows into those of a toxic text, by the texts' labels."""
    peaks = np.clip(peaks, -20, 20)
    slope, shift = 1.0, 0.0
    for _ in range(50):
        odds = slope * peaks + shift
        left, spread = _sigmoid(odds) - toxic, _sigmoid(odds) * (1 - _sigmoid(odds))
        first = np.array([left @ peaks + 0.1 * (slope - 1), left.sum() + 0.1 * shift])
        second = np.array([[(spread * peaks * peaks).sum() + 0.1, (spread * peaks).sum()],
                           [(spread * peaks).sum(), spread.sum() + 0.1]])
        move = np.linalg.solve(second, first)
        slope, shift = slope - np.clip(move[0], -1, 1), shift - np.clip(move[1], -1, 1)
    return float(max(slope, 1e-3)), float(shift)


def fitted_network(texts: list[str], toxic: np.ndarray) -> Network:
    """A network trained on all texts, with scores scaled by one that has not seen some of them."""
    place = np.empty(len(texts), int)
    for label in (0, 1):
        place[toxic == label] = np.arange((toxic == label).sum())
    kept_back = place % KEPT_BACK == KEPT_BACK - 1
    model = train(texts, toxic)
    if kept_back.any():
        trial = train([t for t, back in zip(texts, kept_back) if not back], toxic[~kept_back])
        model.scale = fitted_scale(trial.peaks([t for t, back in zip(texts, kept_back) if back]), toxic[kept_back])
    return model


def training_sample(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> tuple[list, np.ndarray]:
    """Texts and labels of up to ``limit`` documents of each class, chosen by hash of their id."""
    chosen = [r for k in (0, 1) for r in labels.where(F.col("toxic") == k).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id")).limit(limit).select("doc_id", F.lit(k).alias("toxic")).collect()]
    if not chosen:
        return [], np.empty(0)
    ids = documents.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    rows = (documents.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id")
            .select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [r["text"] for r in rows], np.array([r["toxic"] for r in rows], float)


def toxicity_scores(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Score every text of ``documents``: its ``doc_id`` and ``score``, one row per input row.

    Learns from the ``toxic`` column (0 or 1) of ``labels``, joined by ``doc_id``, where
    ``learn_from`` holds. Texts without words, null included, score 0. Labels that are
    null or name no document are ignored; without labels of both kinds every score is 0.
    """
    usable = labels if learn_from is None else labels.where(learn_from)
    texts, toxic = training_sample(documents, usable)
    if len(set(toxic)) < 2:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    model = documents.sparkSession.sparkContext.broadcast(fitted_network(texts, toxic))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.value.scores(part.tolist()).astype(float))

    return documents.select("doc_id", score("text").alias("score"))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, **settings) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged; those without a ``doc_id`` stay."""
    toxic = (toxicity_scores(documents, labels, **settings).where(F.col("score") >= threshold)
             .select(F.col("doc_id").alias("toxic_id")).distinct())
    return documents.join(toxic, documents.doc_id == toxic.toxic_id, "left_anti")
