"""Toxicity scores from a subsequence string kernel.

Two strings are alike as far as they share subsequences of three characters; gaps count, but
less the wider they are. So an insult is recognised with letters inserted, dropped or parted, and
the model is trained on such copies of it as well.
A support vector machine uses this kernel through landmarks (Nyström's method): strings that
labelled toxic texts have and others lack. What counts in a text is its
worst string, wherever it stands: one insult is enough, and length does not dilute it. Training takes the strings most like a landmark to be what makes
the sentences of toxic texts toxic, against the strings of all sentences of other texts.

The model is fitted on a bounded sample (``SAMPLE`` texts of each label) and is a few kilobytes.
Every whole text is scored; each distinct string is compared with the landmarks once per worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import staging

SAMPLE = 1_500
SUPPORT = 3  # toxic texts that must share a string for it to become a landmark
ORDER, DECAY = 3, 0.8
LONGEST = 24  # longer strings are compared by overlapping stretches
ALIKE = 0.8  # likeness from which a landmark speaks for a string as well
WITNESS, AHEAD = 0.6, 0.05  # a toxic string is at least so like a landmark, and by so much more than harmless ones
SHARP = 3  # the power of the kernel that the machine sees: what is only half alike hardly counts
COVERED = 3  # strings of each toxic text to be like a landmark, where it has as many
CUT = 0.6  # the margin from which a text is toxic; a certain insult alone has 1
REMEMBERED = 400_000
PARTED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")


def strings_of(text: str | None) -> set[str]:
    """The distinct strings of a text in lower case; single characters in a row are one string."""
    folded = PARTED.sub(lambda m: m[0].replace(" ", ""), (text or "").lower())
    return set(folded.split())


def _bare(word: str) -> str:
    """A string without punctuation, around or inside it."""
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


def _codes(words: list[str], width: int) -> np.ndarray:
    data = "".join(word.ljust(width, "\0") for word in words).encode("utf-32-le")
    return np.frombuffer(data, "<u4").reshape(len(words), width)


def _reach(size: int) -> np.ndarray:
    """DECAY ** (characters between), from each earlier place to each later one."""
    gap = np.arange(size)[:, None] - np.arange(size)[None, :] - 1
    return np.where(gap >= 0, DECAY ** np.maximum(gap, 0), 0).astype(np.float32)


def _kernel(same: np.ndarray) -> np.ndarray:
    """The kernel of string pairs from ``same`` (..., place in one, place in the other)."""
    before, other = _reach(same.shape[-2]), _reach(same.shape[-1]).T.copy()
    ending = same
    for _ in range(ORDER - 1):
        ending = same * (before @ (ending @ other))
    return ending.sum(axis=(-1, -2))


def _letters(words: list[str]) -> np.ndarray:
    """The characters each word has, as bits."""
    codes = np.frombuffer("".join("\0" + word for word in words).encode("utf-32-le"), "<u4")
    starts = np.cumsum([0, *(len(word) + 1 for word in words)])[:-1]
    return np.bitwise_or.reduceat(np.uint64(1) << (codes & 63).astype(np.uint64), starts)


def likeness(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The normalised kernel, 0 to 1, of each word with each landmark. A word that lacks over a
    sixth of a landmark's distinct characters counts as unlike it."""
    out = np.zeros((len(words), len(landmarks)), np.float32)
    if not words:
        return out
    marks = _codes(landmarks, max(ORDER, *map(len, landmarks)))
    own = np.sqrt(_kernel(((marks[:, :, None] == marks[:, None, :]) & (marks[:, :, None] > 0)).astype(np.float32)))
    wanted = _letters(landmarks)
    shared, needed = np.bitwise_count(_letters(words)[:, None] & wanted).astype(int) - 1, np.bitwise_count(wanted).astype(int) - 1
    near, mark = np.nonzero(shared >= needed - needed // 6)
    order = np.argsort(np.array([len(words[i]) for i in near], np.int64), kind="stable")
    for low in range(0, len(order), 2048):
        some = order[low : low + 2048]
        codes = _codes([words[i] for i in near[some]], max(ORDER, len(words[near[some[-1]]])))
        there = codes[:, :, None] > 0
        norm = np.sqrt(_kernel(((codes[:, :, None] == codes[:, None, :]) & there).astype(np.float32)))
        alike = _kernel(((codes[:, :, None] == marks[mark[some]][:, None, :]) & there).astype(np.float32))
        out[near[some], mark[some]] = alike / np.maximum(norm * own[mark[some]], 1e-9)
    return out


def _stretches(word: str) -> list[str]:
    half, word = LONGEST // 2, f"^{word}"  # how a string starts says more than what it holds
    return [word] if len(word) <= LONGEST else [word[i : i + LONGEST] for i in range(0, len(word) - half, half)]


def _altered(word: str) -> list[str]:
    """Copies of a word with a character inserted that it does not have, at each place inside."""
    return [word[:i] + "\1" + word[i:] for i in range(2, len(word))]


def _together(margins: np.ndarray | list[float]) -> float:
    """The margin of a text from those of its strings: the worst one, which can decide alone, and
    what the next ``COVERED - 1`` add if they are toxic as well; each is held to -1 ... 1."""
    worst = [min(1.0, max(-1.0, m)) for m in sorted(margins, reverse=True)[:COVERED]] or [-1.0]
    return worst[0] + sum(max(0.0, m) for m in worst[1:])


@dataclass(frozen=True)
class Model:
    """Landmarks and what likeness to each adds to a string's margin."""

    landmarks: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def margins(self, words: list[str]) -> np.ndarray:
        if not self.landmarks or not words:
            return np.full(len(words), self.bias)
        parts = [_stretches(word) for word in words]
        flat = likeness([p for some in parts for p in some], list(self.landmarks)) ** SHARP @ np.array(self.weights) + self.bias
        return np.maximum.reduceat(flat, np.cumsum([0, *map(len, parts)])[:-1])

    def probability(self, margin: float) -> float:
        return float(1 / (1 + np.exp(-4 * (margin - CUT))))


def _choose_landmarks(bags: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Strings that speak for the toxic label: as many as it takes for the strings of that kind in
    each toxic text, or ``COVERED`` of them, to be like a landmark. Each next one is like the most
    strings of texts still short of that."""
    has = [Counter(word for bag, t in zip(bags, toxic, strict=True) if t == label for word in bag if ORDER <= len(word) < LONGEST) for label in (0, 1)]
    n = np.maximum(1, [np.sum(toxic == 0), np.sum(toxic == 1)])
    gain = {w: c * np.log(c / n[1] / ((has[0][w] + 0.5) / n[0])) for w, c in has[1].items() if c >= SUPPORT and c / n[1] > 10 * (has[0][w] + 0.5) / n[0]}
    # Among many harmless words, some are in toxic texts only by chance; fewer than one such is let in.
    share, tested = n[1] / n.sum(), sum(c + has[0][w] >= SUPPORT for w, c in has[1].items())
    surprise = lambda c, other: c * np.log(c / (c + other) / share) + (other and other * np.log(other / (c + other) / (1 - share)))
    gain = {w: g for w, g in gain.items() if surprise(has[1][w], has[0][w]) > np.log(tested)}
    telling = sorted(gain, key=lambda w: (-gain[w], w))
    place = {word: i for i, word in enumerate(telling)}
    if not telling:
        return []
    marks = [f"^{word}" for word in telling]
    alike = likeness(marks, marks) >= ALIKE
    np.fill_diagonal(alike, True)
    texts = [np.array([place[w] for w in bag if w in place], np.int64) for bag, t in zip(bags, toxic, strict=True) if t]
    chosen, covered = [], np.zeros(len(marks), bool)
    while True:
        without = [own[~covered[own]] for own in texts if covered[own].sum() < COVERED]
        wanted = np.bincount(np.concatenate([*without, texts[0][:0]]), minlength=len(marks))
        if not wanted.any():
            return chosen
        best = int((wanted @ alike).argmax())
        chosen.append(marks[best])
        covered |= alike[:, best]


def fit(texts: list[str | None], toxic: list[int]) -> Model:
    """A model from labelled texts. Without toxic texts, or none that differ, all score 0."""
    labels = np.array(toxic, np.int64)
    bags = [{_bare(word) for word in strings_of(text)} | {""} for text in texts]
    landmarks = _choose_landmarks(bags, labels) if len(texts) else []
    if not landmarks:
        return Model((), (), -1.0)
    words = sorted({part for bag in bags for word in bag for part in _stretches(word)})
    place = {word: i for i, word in enumerate(words)}
    values, vectors = np.linalg.eigh(likeness(landmarks, landmarks).astype(np.float64) ** SHARP)
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    alike = likeness(words, landmarks)
    features = alike**SHARP @ root
    members = [np.array([place[p] for word in bag for p in _stretches(word)]) for bag in bags]
    everything = np.concatenate(members)
    clean = np.unique(np.concatenate([some for some, label in zip(members, labels, strict=True) if not label] or [everything[:0]]))
    # What is no more like a landmark than some harmless string is tells nothing.
    harmless = np.maximum(WITNESS, alike[clean].max(axis=0, initial=0) + AHEAD)
    toxic_ones = np.setdiff1d(np.flatnonzero((alike > harmless).any(axis=1)), clean)
    copies = likeness([copy for mark in landmarks for copy in _altered(mark)], landmarks)
    disguised = copies[(copies > harmless).any(axis=1)] ** SHARP @ root
    margin, weight, bias = alike.max(axis=1), np.zeros(len(landmarks)), 0.0
    for _ in range(8):
        hardest = clean[np.argsort(-margin[clean], kind="stable")[:2000]]
        seen = np.concatenate([features[toxic_ones], disguised, features[hardest]])
        sizes = [len(toxic_ones) + len(disguised), len(hardest)]
        sign, share = np.repeat([1.0, -1.0], sizes), np.repeat(0.5 / np.maximum(1, sizes), sizes)
        for step in range(1, 500):
            wrong = share * sign * (sign * (seen @ weight + bias) < 1)
            rate = 5 / (1 + 0.02 * step)
            weight += rate * (wrong @ seen - 1e-3 * weight)
            bias += rate * wrong.sum()
        margin = features @ weight + bias
    return Model(tuple(landmarks), tuple((root @ weight).tolist()), float(bias))


def held_out() -> F.Column:
    """Whether a document is kept from training, for measuring: one in five, by its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on up to ``SAMPLE`` toxic and as many other texts, none of them held out."""
    marked = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").where(F.col("toxic").isin(0, 1) & ~held_out())
    drawn = [marked.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for t in (0, 1)]
    rows = docs.join(drawn[0].unionByName(drawn[1]), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"]))
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows])


_KNOWN: dict[Model, dict[str, float]] = {}


def _remembered(model: Model) -> dict[str, float]:
    """What this worker knows of strings by ``model``. Workers outlive a job and serve others, so
    what was known by an earlier model is forgotten."""
    if model not in _KNOWN:
        _KNOWN.clear()
    return _KNOWN.setdefault(model, {})


def _margin(text: str | None, model: Model, known: dict[str, float]) -> float:
    strings = strings_of(text)
    new = strings.difference(known)
    if new:
        if len(known) > REMEMBERED:
            known.clear()
            new = strings
        stems = {word: _bare(word) for word in new}
        unknown = sorted(set(stems.values()).difference(known))
        known.update(zip(unknown, model.margins(unknown).tolist(), strict=True))
        known.update({word: known[stem] for word, stem in stems.items()})
    return _together(list(map(known.__getitem__, strings)))


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1 if the
    score is at least 0.5). Null and empty texts get the score of having nothing toxic. Columns
    but doc_id and text are ignored, and doc_id only tells what is held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _remembered(model)
        for batch in batches:
            scores = [model.probability(_margin(text.as_py(), model, known)) for text in batch.column(2)]
            predicted = pa.array([int(s >= 0.5) for s in scores], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64()), predicted], ["doc_id", "held_out", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without those predicted toxic. Rows without a doc_id stay."""
    toxic = staging.staged_texts(toxicity(docs, model).where("predicted = 1").select("doc_id"), "toxic-documents")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
