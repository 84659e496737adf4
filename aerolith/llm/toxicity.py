"""Toxicity of documents by a support vector machine over string kernels.

Two words are compared by the character subsequences they share, gaps
included at a discount. An insult therefore stays close to itself when
characters are inserted, dropped or appended: "idiot", "id-i0t", "idiotic".
A few landmark words span an approximate feature space of that kernel
(Nystroem), in which a linear machine separates insults from other words. The
two worst words of a document decide its score: one may just look like an insult.

Labels belong to whole documents, so the words to learn from are found first:
those that toxic documents use in many different places and clean ones do not.
Forms of one word ("idiot", "idiots", "idiotic") count together, so that an
insult is found even if each of its forms is rare.
Training reads a bounded number of labelled documents; scoring reads everything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.session import written_table
from aerolith.sources.tables import read_table

# Training reads at most so many labelled documents of either kind, and a sample
# of so many distinct words that are no insults. It uses every insult it finds.
TRAINING_DOCUMENTS = 5000
TRAINING_WORDS = 20_000
# Words that begin with the same letters, at least so many, can be forms of one word.
STEM_LETTERS = 4
LANDMARKS = 80
DECAY = 0.6
# Longer words are compared in overlapping windows of this many characters.
WINDOW = 16
NO_WORD = -1e3
THRESHOLD = 0.3
CACHE_ENTRIES = 400_000

_EDGES = re.compile(r"^\W+|\W+$")
_MARKS = re.compile(r"[\W_]+")
_SPACED = re.compile(r"(?<!\S)\w(?:[ ]\w){2,}(?!\S)")


def words_of(text: str | None) -> list[str]:
    """Lower-case words without outer punctuation, in order. At the end follow
    words with inner punctuation once more without it ("i.d.i.o.t"), and letters
    that stand alone in a row ("i d i o t") as one word."""
    text = (text or "").lower()
    words = [w if w.isalnum() else _EDGES.sub("", w) for w in text.split()]
    return (words + [_MARKS.sub("", w) for w in words if w and not w.isalnum()]
            + [m[0].replace(" ", "") for m in _SPACED.finditer(text)])


def windows(word: str) -> list[str]:
    """The word with marks at its ends, cut into windows if it is long."""
    word = f"^{word}$"
    if len(word) <= WINDOW:
        return [word]
    step = WINDOW // 2
    return [word[i:i + WINDOW] for i in range(0, len(word) - step, step)]


class SubsequenceKernel:
    """Kernel of character subsequences of length three between any words and
    fixed ones; each character that a subsequence spans costs a factor."""

    def __init__(self, fixed: list[str]):
        self.fixed = fixed
        self.width = max(map(len, fixed))
        self.code = {c: i + 1 for i, c in enumerate(sorted({c for w in fixed for c in w}))}
        hits = np.zeros((len(self.code) + 1, len(fixed), self.width), np.float32)
        for row, word in enumerate(fixed):
            for column, c in enumerate(word):
                hits[self.code[c], row, column] = DECAY**2
        k, j = np.indices((self.width, self.width))
        # Carries what was matched at k on to every later place j.
        self.carry = np.where(k < j, DECAY ** (j - 1.0 - k), 0).astype(np.float32)
        self.hits, self.first = hits, hits @ self.carry

    def __call__(self, words: list[str]) -> np.ndarray:
        """Kernel values, one row per word and one column per fixed word."""
        out = np.zeros((len(words), len(self.fixed)), np.float32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code = self.code.get
        for length in np.unique(lengths[lengths >= 3]):
            at = np.flatnonzero(lengths == length)
            codes = np.array([[code(c, 0) for c in words[i]] for i in at])
            for part in range(0, len(at), 512):
                out[at[part:part + 512]] = self._equal_length(codes[part:part + 512])
        return out

    def _equal_length(self, codes: np.ndarray) -> np.ndarray:
        shape = (len(codes), len(self.fixed), self.width)
        one, two = np.zeros(shape, np.float32), np.zeros(shape, np.float32)
        total = np.zeros(shape[:2], np.float32)
        for step, column in enumerate(codes.T):
            hits = self.hits[column]
            if step >= 2:
                total += np.einsum("wfj,wfj->wf", hits, two)
            two *= DECAY
            two += (hits * one) @ self.carry
            one *= DECAY
            one += self.first[column]
        return total


def _subsequences(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of every subsequence of length three in words of equal length,
    one row per word, and the discount of each place."""
    i, j, k = np.array(list(combinations(range(codes.shape[1]), 3))).T
    return ((codes[:, i] * size + codes[:, j]) * size + codes[:, k],
            (DECAY ** (k - i + 1.0)).astype(np.float32))


def self_kernel(words: list[str]) -> np.ndarray:
    """Kernel of each word with itself."""
    out = np.zeros(len(words), np.float64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths >= 3]):
        at = np.flatnonzero(lengths == length)
        codes = np.array([list(map(ord, words[i])) for i in at])
        k, j = np.indices((length, length))
        carry = np.where(k < j, DECAY ** (j - 1.0 - k), 0)
        one, two = np.zeros(codes.shape), np.zeros(codes.shape)
        for column in codes.T:
            hits = (codes == column[:, None]) * DECAY**2
            out[at] += (hits * two).sum(axis=1)
            two = DECAY * two + (hits * one) @ carry
            one = DECAY * one + hits @ carry
    return out


def _spread(words: list[str], count: int) -> list[str]:
    """Up to ``count`` words that differ most from one another, the first included."""
    scale = np.sqrt(np.maximum(self_kernel(words), 1e-12))

    def likeness(i: int) -> np.ndarray:
        return SubsequenceKernel([words[i]])(words)[:, 0] / scale / scale[i]

    chosen, nearest = [0], likeness(0)
    while len(chosen) < min(count, len(words)) and nearest.min() < 0.95:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, likeness(chosen[-1]))
    return [words[i] for i in chosen]


class InsultModel:
    """Margin of a word: above zero for insults."""

    def __init__(self, insults: list[str], others: list[str], landmarks: int = LANDMARKS):
        insults, others = ([p for w in words for p in windows(w)] for words in (insults, others))
        words = insults + others
        label = np.r_[np.ones(len(insults)), -np.ones(len(others))]
        weight = np.where(label > 0, 0.5 / len(insults), 0.5 / len(others))
        chosen = _spread(insults, landmarks)
        # The second fit adds the other words that the first one takes for insults.
        for last in (False, True):
            self.kernel = SubsequenceKernel(chosen)
            self.scale = np.sqrt(self_kernel(chosen))
            between = self._normalised(chosen)
            values, vectors = np.linalg.eigh((between + between.T) / 2)
            usable = values > 1e-4 * values.max()
            to_features = vectors[:, usable] / np.sqrt(values[usable])
            features = np.c_[self._normalised(words) @ to_features, np.ones(len(words))]
            solution = self._fit(features, label, weight)
            if not last:
                margins = features[len(insults):] @ solution
                near = np.argsort(-margins, kind="stable")[:20 * landmarks]
                chosen = chosen + _spread([others[i] for i in near], landmarks)
        self.bias = solution[-1]
        self.weights = self._fold(to_features @ solution[:-1] / self.scale)
        self._start()

    def _start(self) -> None:
        self.cache: dict[str, float] = {"": NO_WORD}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "cache"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _normalised(self, words: list[str]) -> np.ndarray:
        scale = np.sqrt(np.maximum(self_kernel(words), 1e-12))[:, None]
        return self.kernel(words) / scale / self.scale

    @staticmethod
    def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
        """Squared-hinge support vector machine by Newton steps on its support."""
        w = np.zeros(x.shape[1])
        for _ in range(50):
            active = y * (x @ w) < 1
            xa = x[active] * weight[active, None]
            new = np.linalg.solve(xa.T @ x[active] + ridge * np.eye(x.shape[1]), xa.T @ y[active])
            if np.allclose(new, w, atol=1e-9):
                break
            w = 0.5 * (w + new)
        return w

    def _fold(self, slope: np.ndarray) -> np.ndarray:
        """One weight for each subsequence instead of one for each landmark.

        The kernel is a sum over shared subsequences, so the weighted sum over
        all landmarks is a single sum over the subsequences of the word.
        """
        size = len(self.kernel.code) + 1
        weights = np.zeros(size**3, np.float64)
        for word, part in zip(self.kernel.fixed, slope):
            codes = np.array([[self.kernel.code[c] for c in word]])
            at, decay = _subsequences(codes, size)
            np.add.at(weights, at[0], part * decay)
        return weights.astype(np.float32)

    def score(self, words: list[str]) -> np.ndarray:
        """Margins of marked words of at most ``WINDOW`` characters."""
        sums = np.zeros(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code = self.kernel.code.get
        for length in np.unique(lengths[lengths >= 3]):
            rows = np.flatnonzero(lengths == length)
            codes = np.array([[code(c, 0) for c in words[i]] for i in rows], np.int32)
            for part in range(0, len(rows), 512):
                at, decay = _subsequences(codes[part:part + 512], len(self.kernel.code) + 1)
                sums[rows[part:part + 512]] = self.weights[at] @ decay
        return sums / np.sqrt(np.maximum(self_kernel(words), 1e-12)) + self.bias

    def learn(self, words: set[str]) -> None:
        parts = [(w, p) for w in words for p in windows(w)]
        margins = self.score([p for _, p in parts])
        for (word, _), margin in zip(parts, margins.tolist()):
            self.cache[word] = max(margin, self.cache.get(word, NO_WORD))

    def margins(self, texts: list[str | None]) -> list[list[float]]:
        """Margins of each text's two worst words, worst first; -1000 for a missing word."""
        split = [set(words_of(t)) for t in texts]
        if len(self.cache) > CACHE_ENTRIES:
            self._start()
        if new := set().union(*split).difference(self.cache):
            self.learn(new)
        return [sorted([NO_WORD, NO_WORD, *map(self.cache.__getitem__, words)])[:-3:-1] for words in split]


def worst_margins(text: str | Column, model: InsultModel) -> Column:
    """``array<double>``: margins of the two worst words of a text column."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def margins(column: pa.Array) -> pa.Array:
        out: list[list[float]] = []
        for at in range(0, len(column), 128):
            out += shared.value.margins(column.slice(at, 128).to_pylist())
        return pa.array(out, pa.list_(pa.float64()))

    return F.arrow_udf(margins, "array<double>")(text)


def _word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a text with the word before it, once per text."""
    for batch in batches:
        for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = words_of(text)
            pairs = {(w, b) for w, b in zip(words, ["", *words]) if len(w) >= 3}
            yield pa.RecordBatch.from_pydict({
                "word": pa.array([w for w, _ in pairs], pa.string()),
                "before": pa.array([b for _, b in pairs], pa.string()),
                "toxic": pa.array([toxic] * len(pairs), pa.int32())})


def _stems(word: str) -> Column:
    """Beginnings of a word, itself included unless it is longer than a window."""
    size = F.least(F.length(word), F.lit(WINDOW))
    return F.transform(F.sequence(F.least(F.lit(STEM_LETTERS), size), size),
                       lambda n: F.substring(F.col(word), F.lit(1), n))


def _training_words(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Insults and other words of labelled texts.

    A word counts once for each different word before it, so passages that are
    copied many times count once. An insult is found almost only in toxic
    texts, and the words with its stem are there more often than chance explains.
    """
    places = texts.select("toxic", "text").mapInArrow(
        _word_places, "word string, before string, toxic int").distinct()
    counts = written_table(places.groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")), "word-counts")
    total = counts.agg(F.sum("t").alias("t"), F.sum("c").alias("c"), F.count("word").alias("n")).first()
    if not total.n or not total.t or not total.c:
        return [], []
    usual = total.t / (total.t + total.c)
    formed = counts.select("word", "t", "c", F.explode(_stems("word")).alias("stem"))
    share = F.col("st") / (F.col("st") + F.col("sc"))
    # Log-likelihood ratio of the stem's share of toxic places to the usual one.
    surprise = (F.col("st") * F.log(share / usual)
                + F.when(F.col("sc") > 0, F.col("sc") * F.log((1 - share) / (1 - usual))).otherwise(0.0))
    marked = formed.groupBy("stem").agg(F.sum("t").alias("st"), F.sum("c").alias("sc")).filter(
        (F.col("st") > F.col("sc")) & (share > usual) & (surprise >= float(np.log(500.0 * total.n))))
    insults = formed.filter((F.col("t") >= 2) & (F.col("c") <= 0.05 * F.col("t"))).join(
        marked, "stem", "left_semi").select("word", "t").distinct().orderBy(F.desc("t"), "word")
    others = counts.filter(F.col("c") > F.col("t")).orderBy(F.xxhash64("word")).limit(TRAINING_WORDS)
    return [r.word for r in insults.collect()], [r.word for r in others.collect()]


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic curve from the two worst margins to probabilities: a weight for
    each, never negative, and the offset."""
    x = np.c_[np.clip(margins, -3, 3), np.ones(len(margins))]
    w = np.array([1.0, 0.0, 0.0])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        # A weight that would turn negative stays at zero.
        slope = x.T @ (toxic - p) - 1e-2 * w
        free = (w > 0) | (slope > 0) | np.array([False, False, True])
        xf = x[:, free]
        step = np.linalg.solve((xf * (p * (1 - p))[:, None]).T @ xf + 1e-2 * np.eye(free.sum()), slope[free])
        w[free] += np.clip(step, -2, 2)
        w[:2] = np.maximum(w[:2], 0)
    return w


def toxicity_score(docs: DataFrame, labelled: DataFrame, text: str = "text",
                   id_col: str = "doc_id") -> Column:
    """Column with the toxicity of ``text``, from 0 to 1, learned from ``docs``.

    ``labelled`` has ``doc_id, toxic`` for the documents to learn from. Without
    labels of both kinds, or without any insult to learn, all scores are the
    share of toxic documents. NULL and empty texts have no words and score low.
    """
    known = labelled.filter(F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
    pick = F.xxhash64("label_id")
    chosen = [known.filter(F.col("toxic") == t).orderBy(pick, "label_id").limit(TRAINING_DOCUMENTS)
              for t in (0, 1)]
    # At most twice TRAINING_DOCUMENTS short rows.
    sample = F.broadcast(chosen[0].union(chosen[1]))
    texts = docs.select(F.col(id_col).alias("label_id"), F.col(text).alias("text")).join(
        sample, "label_id").select("toxic", "text").checkpoint()
    insults, others = _training_words(texts)
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    if not insults or not others:
        return F.lit(float(share))
    model = InsultModel(insults, others)
    rows = texts.select("toxic", worst_margins("text", model).alias("margins")).toPandas()
    *weights, offset = map(float, _calibrate(np.stack(rows.margins), rows.toxic.to_numpy()))
    weighted = F.zip_with(worst_margins(text, model), F.array(*map(F.lit, weights)),
                          lambda margin, weight: weight * F.greatest(F.lit(-3.0), F.least(F.lit(3.0), margin)))
    return 1 / (1 + F.exp(-F.aggregate(weighted, F.lit(offset), lambda a, b: a + b)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, with a quarter of all rows held out of the training:
    ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, root, "labels").filter(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
