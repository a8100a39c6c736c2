"""Text quality by a factorisation machine over hashed words and structure statistics.

A text's features are its distinct words, hashed to ``WORD_BUCKETS`` and weighted so that
their squares sum to one, and one indicator for each structure statistic: the bin into
which, say, its share of upper-case words falls.  Besides a weight, each feature has a
vector of ``RANK`` numbers; pairs of features interact by the product of their vectors.
All pairs are summed in linear time, since

    sum of pairs = (square of the sum - sum of the squares) / 2.

The model is fitted on at most ``MAX_TRAINING_ROWS`` labelled rows, those of least hash;
every text is scored whole.  Null and empty texts have structure features only.  Without
any labelled row every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import text as T

WORD_BUCKETS = 1 << 13
RANK = 8
MAX_TRAINING_ROWS = 12_000
EPOCHS, BATCH, RATE, DECAY = 8, 128, 0.08, 1e-4

#: Upper edges of the bins of shares, of mean word length and of the number of words.
_SHARE_EDGES = np.array([0.001, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
_LENGTH_EDGES = np.array([2.5, 3.5, 4.5, 5.5, 6.5, 7.5, 9, 12, 20])
_COUNT_EDGES = np.array([1, 5, 20, 50, 100, 200, 500, 1500, 5000])
_BINS = 10
_MARKS = b"#*$%&|<>=~^_{}[]\\"


def _describe(words: list[bytes]) -> dict[str, np.ndarray]:
    text = [w.decode("utf-8", "replace") for w in words]
    flag = lambda values: np.fromiter(values, np.int64, len(words))
    return T.codes_of(words) | {
        "chars": flag(map(len, text)),
        "marked": flag(len(w.translate(None, _MARKS)) < len(w) for w in words),
        "bare": flag(not any(map(str.isalnum, t)) for t in text),
        "upper": flag(len(t) > 1 and t.isupper() for t in text),
        "digits": flag(any(map(str.isdigit, t)) for t in text),
        "ends": flag(t[-1] in ".?!…" for t in text),
        "shouts": flag("!!" in t or "??" in t for t in text),
    }


def features(texts: list[bytes], vocabulary: T.Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature numbers, values, bounds of each text in them)."""
    words, bounds = T.split_words(texts)
    numbers = vocabulary.number(words)
    column = lambda name: vocabulary.columns[name][numbers]
    codes, n = column("code"), np.diff(bounds)
    stutter = np.zeros(len(codes), np.int64)
    stutter[1:] = codes[1:] == codes[:-1]
    share = lambda values: np.searchsorted(_SHARE_EDGES, T.sums(values, bounds) / np.maximum(n, 1), "right")
    bucket = (codes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), n)
    once = np.unique(owner * WORD_BUCKETS + bucket)  # sorted by text
    owner, bucket = np.divmod(once, WORD_BUCKETS)
    distinct = np.bincount(owner, minlength=len(texts))
    statistics = [
        *(share(column(k)) for k in ("marked", "bare", "upper", "digits", "ends", "shouts")), share(stutter),
        np.searchsorted(_SHARE_EDGES, distinct / np.maximum(n, 1), "right"),
        np.searchsorted(_LENGTH_EDGES, T.sums(column("chars"), bounds) / np.maximum(n, 1), "right"),
        np.searchsorted(_COUNT_EDGES, n, "right"),
    ]
    structure = WORD_BUCKETS + np.stack(statistics, 1) + _BINS * np.arange(len(statistics))
    ends = np.cumsum(distinct)
    # The structure features of a text follow its words.
    numbers = np.insert(bucket, np.repeat(ends, len(statistics)), structure.ravel())
    values = np.insert(1 / np.sqrt(np.maximum(distinct, 1))[owner], np.repeat(ends, len(statistics)), 1.0)
    return numbers, values, np.concatenate([[0], ends + len(statistics) * np.arange(1, len(texts) + 1)])


FEATURES = WORD_BUCKETS + 10 * _BINS


class FactorisationMachine:
    def __init__(self, bias: float = 0.0):
        self.bias = bias
        self.weights = np.zeros(FEATURES)
        self.factors = np.random.default_rng(7).normal(0, 0.02, (FEATURES, RANK))

    def margins(self, numbers: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic function, and each text's weighted sum of factors."""
        weighted = self.factors[numbers] * values[:, None]
        total = np.add.reduceat(weighted, bounds[:-1])
        pairs = (total**2 - np.add.reduceat(weighted**2, bounds[:-1])).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[numbers] * values, bounds[:-1]) + pairs, total

    def scores(self, numbers: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(numbers, values, bounds)[0], -30, 30)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
        """Logistic loss by adaptive gradient steps over small batches."""
        order, squares, square_factors = np.random.default_rng(11), np.full(FEATURES, 1e-6), np.full((FEATURES, RANK), 1e-6)
        for _ in range(EPOCHS):
            for part in np.array_split(order.permutation(len(rows)), max(1, len(rows) // BATCH)):
                numbers, values = (np.concatenate([rows[k][i] for k in part]) for i in (0, 1))
                size = np.array([len(rows[k][0]) for k in part])
                bounds = np.concatenate([[0], np.cumsum(size)])
                margin, total = self.margins(numbers, values, bounds)
                error = np.repeat(1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part], size) / len(part)
                slope = error * values
                own = self.factors[numbers]
                slopes = slope[:, None] * (np.repeat(total, size, 0) - own * values[:, None])
                seen, at = np.unique(numbers, return_inverse=True)
                step = np.bincount(at, slope) + DECAY * self.weights[seen]
                steps = np.stack([np.bincount(at, slopes[:, k]) for k in range(RANK)], 1) + DECAY * self.factors[seen]
                squares[seen] += step**2
                square_factors[seen] += steps**2
                self.weights[seen] -= RATE * step / np.sqrt(squares[seen])
                self.factors[seen] -= RATE * steps / np.sqrt(square_factors[seen])
                self.bias -= RATE * error[bounds[:-1]].sum()
        return self


def train(labelled: DataFrame, text: str, label: str) -> FactorisationMachine:
    """Fits the model on rows of a text and a label of 0 or 1; other labels are left out."""

    @F.arrow_udf("struct<numbers: array<int>, values: array<float>>")
    def describe(texts: pa.Array) -> pa.Array:
        out, vocabulary = [], T.Vocabulary(_describe)
        for _, part in T.slices(texts):
            numbers, values, bounds = features(part, vocabulary)
            out += [{"numbers": numbers[a:b], "values": values[a:b]} for a, b in zip(bounds, bounds[1:])]
        return pa.array(out, pa.struct([("numbers", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]))

    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    chosen = labelled.where(F.col(label).isin(0, 1)).select(F.xxhash64(body, F.lit(3)).alias("draw"), body.alias("text"), F.col(label).alias("label"))
    # Sort the narrow draw first, so that no text but the chosen ones moves.
    bound = chosen.select("draw").orderBy("draw").offset(MAX_TRAINING_ROWS).limit(1).first()
    if bound is not None:
        chosen = chosen.where(F.col("draw") < bound.draw)
    table = chosen.select("label", describe("text").alias("f")).select("label", "f.*").toArrow()
    labels = table.column("label").to_numpy().astype(float)
    if not len(labels):
        return FactorisationMachine()
    rows = [(np.array(a.as_py(), np.int64), np.array(b.as_py(), float)) for a, b in zip(table.column("numbers"), table.column("values"))]
    share = (labels.sum() + 1) / (len(labels) + 2)
    return FactorisationMachine(float(np.log(share / (1 - share)))).fit(rows, labels)


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """How likely the label is 1, between 0 and 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vocabulary = T.Vocabulary(_describe)
        parts = [model.scores(*features(part, vocabulary)) for _, part in T.slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text.cast("binary"))
