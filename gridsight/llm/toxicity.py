"""Toxicity by a classifier chain of linear models over hashed words and word stems."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight.llm.frames import joined, text_slices, with_results

FEATURES = 1 << 18
STEMS = (5, 7)
FOLDS = 3
STEPS = 150
CLEAR = 3.0
MAX_LABELLED = 10_000
CACHED_WORDS = 400_000
LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Hashed features of a written word: its letters and the beginnings of longer words.

    The beginnings stand in for stems in languages that inflect. Unused places hold ``FEATURES``.
    """
    found = LETTERS.search(word.lower())
    body = found.group() if found else ""
    names = [body] + [f"^{body[:n]}" for n in STEMS if len(body) > n]
    ids = [zlib.crc32(n.encode()) % FEATURES for n in names if n]
    return ids + [FEATURES] * (1 + len(STEMS) - len(ids))


def _fit(terms: np.ndarray, owner: np.ndarray, new: np.ndarray, extra: np.ndarray, label: np.ndarray,
         weight: np.ndarray, l2: float = 2e-4) -> np.ndarray:
    """Weights of a logistic model: hashed terms (one always 0), extra inputs, and the intercept last.

    ``terms`` holds the features of all rows, ``owner`` the row of each in rising order, and ``new``
    whether its row has it for the first time; ``weight`` is the number of rows that each row stands for. A term counts by the log
    ratio of its frequency in the two classes, and only if that ratio is clearly not chance, so
    that rare words don't explain single texts. Full-batch steps repeat exactly on every run.
    """
    n, more = extra.shape
    there = [np.bincount(terms[new & of_class[owner]], minlength=FEATURES + 1) + 0.5 for of_class in (label > 0, label == 0)]
    ratio = np.log(there[0] / (label.sum() + 1)) - np.log(there[1] / (n - label.sum() + 1))
    ratio[np.abs(ratio) < CLEAR * np.sqrt(1 / there[0] + 1 / there[1])] = 0
    ratio[FEATURES] = 0
    used = ratio[terms] != 0
    terms, owner = terms[used], owner[used]
    # The used terms as a sparse matrix, held by row for the margins and by column for the slopes.
    per_column = np.bincount(terms, minlength=FEATURES + 1)
    names = np.flatnonzero(per_column)
    column = (np.cumsum(per_column > 0) - 1)[terms]
    rows, row_starts = np.unique(owner, return_index=True)
    by_column = owner[np.argsort(column, kind="stable")]
    column_starts = np.cumsum(per_column[names]) - per_column[names]
    scale, k = ratio[names], len(names)
    weights = np.zeros(k + more + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    dense, per_row = np.hstack((extra, np.ones((n, 1)))), weight / weight.sum()
    for step in range(1, STEPS + 1):
        margin = dense @ weights[k:]
        margin[rows] += np.add.reduceat((weights[:k] * scale)[column], row_starts)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) * per_row
        slope = np.concatenate((np.add.reduceat(error[by_column], column_starts) * scale, error @ dense)) + l2 * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    out = np.zeros(FEATURES + 2 + more)
    out[names] = weights[:k] * scale
    out[FEATURES + 1:] = weights[k:]
    return out


def _predict(weights: np.ndarray, sums: np.ndarray, extra: np.ndarray) -> np.ndarray:
    margin = sums + extra @ weights[FEATURES + 1: -1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _terms(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each text's distinct words, the text that each belongs to, and whether it is new there."""
    known: dict[str, int] = {}
    words = [np.array([known.setdefault(w, len(known)) for w in dict.fromkeys((text or "").split())], np.int64) for text in texts]
    features = np.array([word_features(w) for w in known], np.int64).reshape(-1, 1 + len(STEMS))
    terms = features[np.concatenate(words)].ravel() if words else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(words)), [len(w) * (1 + len(STEMS)) for w in words])
    there = terms != FEATURES
    terms, owner = terms[there], owner[there]
    pairs = owner * FEATURES + terms
    order = np.argsort(pairs, kind="stable")
    new = np.zeros(len(pairs), bool)
    new[order] = np.diff(pairs[order], prepend=-1) != 0
    return terms, owner, new


def fit_models(texts: list[str | None], folds: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A row of weights for each column of ``labels``, in order.

    Later models learn from out-of-fold probabilities of the earlier categories: those come from
    models that did not see the row, as will be so for new texts.
    """
    terms, owner, new = _terms(texts)
    seen = np.zeros((len(texts), 0))
    models = []
    for k, label in enumerate(labels.T):
        models.append(_fit(terms, owner, new, seen, label, weight))
        if k == labels.shape[1] - 1:
            break
        held_out = np.zeros(len(texts))
        for fold in range(FOLDS):
            inside = folds != fold
            number = np.cumsum(inside) - 1
            part = inside[owner]
            weights = _fit(terms[part], number[owner[part]], new[part], seen[inside], label[inside], weight[inside])
            sums = np.bincount(owner, weights[terms], len(texts))
            held_out[~inside] = _predict(weights, sums, seen)[~inside]
        seen = np.hstack((seen, held_out[:, None]))
    width = FEATURES + 2 + labels.shape[1] - 1
    return np.array([np.concatenate((m[:-1], np.zeros(width - len(m)), m[-1:])) for m in models], np.float32)


class _WordWeights(dict):
    """Numbers written words as they are met and keeps each one's weight in every model."""

    def __init__(self, models: np.ndarray) -> None:
        self.models, self.new, self.known = models, [], np.zeros((0, len(models)))

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word_features(word))
        return number

    def weights(self) -> np.ndarray:
        if self.new:
            self.known = np.vstack((self.known, self.models[:, np.array(self.new)].sum(axis=2).T))
            self.new = []
        return self.known


class ToxicityChain:
    """Predicts categories in order; each model also reads the probabilities of the earlier ones."""

    def __init__(self, categories: list[str], weights: np.ndarray) -> None:
        self.categories, self.weights = categories, weights

    def score(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``p_<category>`` for each category; input columns of these names are replaced.

        NULL and empty texts are scored as texts without words. Whole texts are read.
        """
        names = [f"p_{c}" for c in self.categories]
        schema = with_results(df, [T.StructField(n, T.DoubleType(), False) for n in names])
        sent = df.sparkSession.sparkContext.broadcast(self.weights)

        def run(batches):
            from pyspark.sql.pandas.types import to_arrow_schema

            out, weights = to_arrow_schema(schema), sent.value.astype(np.float64)
            words = _WordWeights(weights)
            for batch in text_slices(batches, text):
                if len(words) > CACHED_WORDS:
                    words = _WordWeights(weights)
                numbers = [np.fromiter(map(words.__getitem__, set((x or "").split())), np.int64)
                           for x in batch.column(text).to_pylist()]
                owner = np.repeat(np.arange(len(numbers)), [len(n) for n in numbers])
                by_word = words.weights()[np.concatenate(numbers)]
                seen, results = np.zeros((batch.num_rows, len(names) - 1)), {}
                for k, name in enumerate(names):
                    p = _predict(weights[k], np.bincount(owner, by_word[:, k], batch.num_rows), seen)
                    if k < len(names) - 1:
                        seen[:, k] = p
                    results[name] = pa.array(p)
                yield joined(batch, out, results)

        return df.mapInArrow(run, schema)


def draw_labels(labels: DataFrame, categories: list[str], max_rows: int = MAX_LABELLED) -> DataFrame:
    """About ``max_rows`` of the rows whose labels are all known, drawn for each combination of labels.

    Rare combinations keep all their rows and the others share what is left, so that a rare category is
    never missed. ``_weight`` is the number of known rows that a drawn row stands for.
    """
    known = labels.dropna(subset=categories)
    sizes = known.groupBy(*categories).count().collect()  # at most two to the number of categories
    free, weight = max_rows, F.lit(1.0)
    for rest, group in enumerate(sorted(sizes, key=lambda r: (r["count"], r)), -len(sizes)):
        kept = min(group["count"], free / -rest)
        free -= kept
        weight = F.when(reduce(and_, (F.col(c) == group[c] for c in categories)), group["count"] / kept).otherwise(weight)
    return known.withColumn("_weight", weight).where(F.rand(3) * F.col("_weight") < 1)


def fit_chain(labelled: DataFrame, text: str, categories: list[str], max_rows: int = MAX_LABELLED) -> ToxicityChain:
    """Fit the chain on labelled texts (0 or 1 in each category's column; rows with a NULL label are left out).

    At most about ``max_rows`` labelled rows are used, drawn for each combination of labels.
    """
    return fit_drawn(draw_labels(labelled, categories, max_rows), text, categories)


def fit_drawn(drawn: DataFrame, text: str, categories: list[str]) -> ToxicityChain:
    """Fit the chain on all rows of ``draw_labels``, joined with their texts.

    They are small enough for one task, which fits the models. Without rows every probability is one half.
    """
    fold = F.pmod(F.xxhash64(text, F.lit(5)), F.lit(FOLDS)).cast("int")
    rows = drawn.select(
        F.lit(0).alias("all"), F.col(text).alias("text"), fold.alias("fold"), "_weight",
        F.array(*[F.col(c).cast("double") for c in categories]).alias("labels"))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text", "ascending"), ("fold", "ascending")])
        labels = np.array(table["labels"].to_pylist())
        weights = fit_models(table["text"].to_pylist(), table["fold"].to_numpy(), labels, table["_weight"].to_numpy())
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    row = rows.groupBy("all").applyInArrow(fit, "weights binary").first()
    width = FEATURES + 1 + len(categories)
    weights = np.frombuffer(row["weights"], np.float32) if row else np.zeros(width * len(categories), np.float32)
    return ToxicityChain(categories, weights.reshape(len(categories), width))
