"""Toxicity by a string kernel: a word is toxic if it shares letter sequences with known insults.

The kernel counts common subsequences of three and four letters, with gaps,
so that inserted or missing letters cost little. A support vector machine
works on its Nyström approximation: a word is described by its kernel values
with a few landmark words. The decision is linear in the subsequences, so the
landmarks and weights fold into one table, and scoring needs no landmark.

Labels belong to texts, not to words. Words that mark toxic texts are the
first positive examples; what the machine then finds most toxic in clean texts
becomes negative in the next round. A text is as toxic as its worst word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of a subsequence, and the most letters it may span.
SPANS = {3: 4, 4: 6}
DECAY = 0.5
LONGEST_WORD = 40
KEPT_WORDS = 500_000
GROUP_CHARS = 1_000_000
STEM_LETTERS = (4, 5, 6)
EDGES = "\"'.,;:!?()[]{}<>*_-#$%&|…«»“”„’"
SPELLED_OUT = re.compile(r"(?<!\S)(?:\w[ .*_-]){3,}\w(?!\S)")


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: word numbers, codes of the subsequences found, and their weight.

    A mark before each word makes its start part of the sequences.
    """
    widest = max(SPANS.values())
    padded = [("^" + w[:LONGEST_WORD]) for w in words]
    letters = np.frombuffer(("\0" * widest).join([*padded, ""]).encode("utf-32-le", "replace"), "<u4").astype(np.uint64) & np.uint64(0xFFFF)
    lengths = np.fromiter(map(len, padded), np.int64, len(padded)) + widest
    owner = np.repeat(np.arange(len(words)), lengths)[: len(letters)]
    n = len(letters) - widest + 1
    for size, span in SPANS.items():
        for steps in combinations(range(1, span), size - 1):
            code, whole = letters[:n].copy(), letters[:n] > 0
            for step in steps:
                here = letters[step : step + n]
                code = (code << np.uint64(16)) | here
                whole &= here > 0
            yield owner[:n][whole], code[whole], DECAY ** (steps[-1] + 1 - size)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of words with landmarks: 1 for the same word, 0 for no common subsequence."""
    found = [(o, c, np.full(len(o), w)) for o, c, w in subsequences(landmarks)]
    owner, code, weight = (np.concatenate(x) for x in zip(*found))
    known, column = np.unique(code, return_inverse=True)
    features = np.zeros((len(known), len(landmarks)))
    np.add.at(features, (column, owner), weight)
    out, size = np.zeros((len(words), len(landmarks))), np.zeros(len(words))
    for o, c, w in subsequences(words):
        size += np.bincount(o, minlength=len(words)) * w**2
        at = np.minimum(np.searchsorted(known, c), len(known) - 1)
        hit = known[at] == c
        np.add.at(out, o[hit], w * features[at[hit]])
    return out / np.sqrt(np.maximum(size[:, None], 1e-9) * np.maximum((features**2).sum(axis=0), 1e-9))


@dataclass
class Model:
    """Weights of subsequences, and how a text's worst word becomes a probability."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        """Decision values between -1 and 1; what lies beyond the machine's margins says no more."""
        out, size = np.zeros(len(words)), np.zeros(len(words))
        listed = np.zeros(1 << 18, bool)  # tells most sequences of no weight apart at once
        place = lambda c: ((c * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)
        listed[place(self.codes)] = True
        for owner, code, weight in subsequences(words):
            size += np.bincount(owner, minlength=len(words)) * weight**2
            maybe = listed[place(code)]
            owner, code = owner[maybe], code[maybe]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            out += np.bincount(owner, np.where(self.codes[at] == code, self.weights[at] * weight, 0), len(words))
        return np.clip(out / np.sqrt(np.maximum(size, 1e-9)) + self.bias, -1, 1)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def text_words(text: str) -> set[str]:
    """Distinct words of a text in lower case, and words spelled out letter by letter.

    Longer runs, as in scripts without spaces, come as overlapping windows.
    """
    lower = text.lower()
    words = set(lower.split()).union(re.sub(r"[\W_]", "", s) for s in SPELLED_OUT.findall(lower))
    for run in [w for w in words if len(w) > LONGEST_WORD]:
        words.remove(run)
        words.update(run[at : at + LONGEST_WORD] for at in range(0, len(run) - LONGEST_WORD // 2, LONGEST_WORD // 2))
    return words


class WordMargins:
    """Margins of distinct words, each computed once while they fit."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}

    def worst(self, texts: list[str]) -> Iterator[tuple[float, str]]:
        """The highest margin in each text and its word; -1 and no word for a text without words."""
        group, size = [], 0
        for k, text in enumerate(texts):
            group.append(text_words(text))
            size += len(text)
            if size < GROUP_CHARS and k + 1 < len(texts):
                continue
            if len(self.known) > KEPT_WORDS:
                self.known = {}
            new = list(set().union(*group).difference(self.known))
            for at in range(0, len(new), 20_000):
                some = new[at : at + 20_000]
                self.known.update(zip(some, self.model.margins([w.strip(EDGES) for w in some]).tolist()))
            for words in group:
                word = max(words, key=self.known.__getitem__, default="")
                yield (self.known[word] if words else -1.0), word
            group, size = [], 0


def fit_svm(values: np.ndarray, sign: np.ndarray, weight: np.ndarray, penalty: float = 1e-6, rounds: int = 60) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps; the last is the offset."""
    x = np.column_stack([values, np.ones(len(values))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        inside = sign * (x @ w) < 1
        a = x[inside] * weight[inside, None]
        step = np.linalg.solve(a.T @ x[inside] + penalty * weight.sum() * np.eye(len(w)), a.T @ sign[inside])
        if np.allclose(step, w, atol=1e-7):
            break
        w = step
    return w


def fit_words(toxic: list[str], texts_with: list[int], clean: list[str], landmarks: int, seed: int = 7) -> Model:
    """A model from example words, the most telling first. Toxic words weigh as much as texts hold them."""
    rng = np.random.default_rng(seed)
    spread = lambda words, n: [words[i] for i in sorted(rng.choice(len(words), min(n, len(words)), replace=False))]
    marks = list(dict.fromkeys([*toxic[: landmarks // 4], *spread(toxic, landmarks // 2), *spread(clean, landmarks // 4)]))
    words = toxic + clean
    own = kernel(marks, marks)
    own = (own + own.T) / 2
    value, vector = np.linalg.eigh(own)
    kept = value > 1e-6 * value.max()
    nystroem = vector[:, kept] / np.sqrt(value[kept])
    sign = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    weight = np.concatenate([np.array(texts_with) / sum(texts_with), np.full(len(clean), 1 / len(clean))]) / 2
    w = fit_svm(kernel(words, marks) @ nystroem, sign, weight)
    # Back from landmarks to subsequences.
    share = nystroem @ w[:-1]
    found = [(o, c, np.full(len(o), d)) for o, c, d in subsequences(marks)]
    owner, code, decay = (np.concatenate(x) for x in zip(*found))
    codes, column = np.unique(code, return_inverse=True)
    features = np.zeros((len(codes), len(marks)))
    np.add.at(features, (column, owner), decay)
    return Model(codes, (features / np.sqrt(np.maximum((features**2).sum(axis=0), 1e-9))) @ share, float(w[-1]))


def fit_logistic(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, with softened labels."""
    x = np.column_stack([margins, np.ones(len(margins))])
    n1, n0 = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
    return float(w[0]), float(w[1])


def is_held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, example_words: int = 2_000, landmarks: int = 384, rounds: int = 5) -> Model | None:
    """Fit a model on labelled documents outside the held-out fold; None if a class has no words.

    labels has doc_id and toxic (0 or 1; others are not used). At most
    max_documents of them are used, chosen by a hash of their id, so the
    table of chosen ids has a fixed bound and may be broadcast.
    """
    chosen = labels.where("toxic in (0, 1)").where(~is_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()

    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {w.strip(EDGES) for w in text_words(text)}
                # Insults are inflected: their first letters count as words of their own.
                starts = {w[:n] for w in words for n in STEM_LETTERS if len(w) > n}
                yield pd.DataFrame({"word": sorted(words | starts - {""}), "toxic": toxic})

    counts = texts.mapInPandas(words_of, "word string, toxic int").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    counts = counts.checkpoint()
    usual, words = texts.agg(F.avg("toxic")).first()[0], counts.count()
    if not usual or usual == 1:
        return None
    # Words that stand in toxic texts alone, more often than any of so many words would by chance.
    telling = counts.where((F.col("bad") >= 0.98 * F.col("n")) & (-F.col("bad") * math.log(usual) > math.log(10 * words)))
    toxic = [(r["word"], r["bad"]) for r in telling.orderBy(F.desc("bad"), "word").limit(example_words).collect()]
    clean = [r["word"] for r in counts.where("bad <= n * 0.5").orderBy(F.desc("n"), "word").limit(2 * example_words).collect()]
    if not toxic or not clean:
        return None
    toxic, texts_with = zip(*toxic)

    def judge(model: Model) -> list:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            margins = WordMargins(model)
            for batch in batches:
                rows = pd.DataFrame(margins.worst(batch["text"].tolist()), columns=["margin", "word"])
                yield rows.assign(toxic=batch["toxic"].to_numpy())

        return texts.mapInPandas(run, "margin double, word string, toxic int").collect()

    for k in range(rounds):
        model = fit_words(list(toxic), list(texts_with), clean, landmarks)
        judged = judge(model)
        known = set(clean) | set(toxic)
        if k + 1 < rounds:
            hard = sorted({(-r["margin"], r["word"].strip(EDGES)) for r in judged if not r["toxic"]})
            clean += [w for w in dict.fromkeys(w for _, w in hard) if w and w not in known][:example_words]
    model.slope, model.offset = fit_logistic(np.array([r["margin"] for r in judged]), np.array([float(r["toxic"]) for r in judged]))
    return model


def score_toxicity(docs: DataFrame, model: Model | None, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from the threshold on) of every document.

    docs has doc_id and text (null: empty); nothing else is read. Without a
    model every score is 0.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margins = WordMargins(model) if model else None
        for batch in batches:
            worst = np.array([m for m, _ in margins.worst(batch["text"].tolist())]) if model else None
            score = model.probability(worst) if model else np.zeros(len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": score, "predicted": (score >= threshold).astype(np.int32)})

    texts = docs.select("doc_id", is_held_out().alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, model: Model | None, threshold: float = 0.3) -> DataFrame:
    """The documents whose score is below the threshold, with all their columns. Null texts are empty; without a model all stay."""
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins = WordMargins(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            worst = np.fromiter((m for m, _ in margins.worst(texts)), float, len(texts))
            yield batch.filter(pa.array(model.probability(worst) < threshold))

    text = docs.columns.index("text")
    return docs.mapInArrow(run, docs.schema)
