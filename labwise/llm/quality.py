"""A document quality classifier trained by two views that teach each other.

One view sees only what a text looks like, the other only the metadata of its page.
Both start from the same labelled documents. In each round, each view labels every
unlabelled document it is sure about, and the other view learns from them too: Spark adds
up what they contribute to its regression, so only sums reach the driver. The views'
scores are then calibrated and weighed on labelled documents that neither has seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.session import small_batches, stored

#: How many labelled documents, at most, the classifier is fitted on; all unlabelled ones take part, and all are scored.
FIT_DOCS = 10_000
ROUNDS = 5
#: Probability from which a view's own label is passed on.
SURE = 0.98
#: Share of the labelled documents that calibrates and weighs the views.
HELD_OUT = 0.25
#: Documents of at least this probability stay.
KEPT_FROM = 0.5
#: The columns that the two views look at.
SEEN = ("text", "source", "lang", "n_chars")
#: Columns with the features of each view.
VIEWS = ("text_view", "page_view")
#: Buckets that the values of a metadata column fall into.
BUCKETS = 32

_KIND = np.full(256, 7)  # 7: bytes beyond ASCII
for _k, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:?'\"()-")):
    _KIND[list(_chars)] = _k
_KIND[[b for b in range(128) if _KIND[b] == 7]] = 6  # other symbols


def text_features(text: str | None) -> list[float]:
    """Shares of kinds of characters, and how much words and lines vary and repeat."""
    data = (text or "").encode("utf-8", "replace")
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=8) / max(1, len(data))
    words, lines = Counter(data.split()), data.split(b"\n")
    n = words.total()
    top = max(words.values(), default=0)
    variety = np.log1p(len(words)) / np.log1p(n) if n else 1.0
    return [
        *np.sqrt(kinds), np.log1p(n), variety, np.sqrt(top / max(1, n)), len(set(lines)) / len(lines),
        np.log1p(len(data) / max(1, n)), float(n == 0),
    ]


def page_features(source: str | None, lang: str | None, chars: float | None) -> list[float]:
    """Indicators for the site and the language, and the length the page states."""
    flags = np.zeros(2 * BUCKETS)
    for k, value in enumerate((source, lang)):
        if isinstance(value, str):
            flags[k * BUCKETS + crc32(value.encode()) % BUCKETS] = 1
    known = chars is not None and chars == chars
    return [*flags, np.log1p(max(0.0, float(chars))) if known else 0.0, float(not known)]


def text_view(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(len(texts), -1)


def page_view(batch: pd.DataFrame) -> np.ndarray:
    rows = [page_features(*row) for row in zip(batch["source"], batch["lang"], batch["n_chars"])]
    return np.array(rows, float).reshape(len(batch), -1)


@dataclass
class Logistic:
    """Logistic regression on standardised features, fitted by Newton's method."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Logistic:
        scale = x.std(axis=0)
        model = cls(x.mean(axis=0), np.where(scale > 1e-9, scale, 1.0), np.zeros(x.shape[1] + 1))
        for _ in range(25):
            before, model = model, model.improved(model.sums(x, y))
            if np.abs(model.weights - before.weights).max() < 1e-6:
                break
        return model

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack(((x - self.mean) / self.scale, np.ones(len(x))))

    def sums(self, x: np.ndarray, y: np.ndarray, bounded: bool = False) -> np.ndarray:
        """What rows contribute to a step: the Hessian, and the gradient as its last column.

        With ``bounded``, the largest Hessian there can be stands in for it. The step is shorter then,
        and never overshoots, even when the rows contradict what the model was sure about.
        """
        z = self._design(x)
        p = _probability(z @ self.weights)
        bend = np.full(len(p), 0.25) if bounded else p * (1 - p)
        return np.column_stack(((z * bend[:, None]).T @ z, z.T @ (y - p)))

    def improved(self, sums: np.ndarray, penalty: float = 1.0) -> Logistic:
        """The model after one Newton step with the ``sums`` of all rows."""
        ridge = np.diag([*np.full(len(self.mean), penalty), 1e-6])
        step = np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1] - ridge @ self.weights)
        return Logistic(self.mean, self.scale, self.weights + step)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of label 1."""
        return self._design(x) @ self.weights


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


@dataclass
class CoTrained:
    """Both views and the regression that calibrates and combines their scores."""

    text: Logistic
    page: Logistic
    both: Logistic

    def probabilities(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        scores = np.column_stack((self.text.score(text), self.page.score(page)))
        return _probability(self.both.score(np.clip(scores, -15, 15)))


def told(models: list[Logistic], views: list[np.ndarray]) -> np.ndarray:
    """What each view learns from the labels that the other is sure about: a count and its sums, one after the other."""
    found = []
    odds = [_probability(m.score(x)) for m, x in zip(models, views)]
    for k, other in ((0, 1), (1, 0)):
        sure = np.maximum(odds[other], 1 - odds[other]) >= SURE
        found += [[sure.sum()], models[k].sums(views[k][sure], odds[other][sure] > 0.5, bounded=True).ravel()]
    return np.concatenate(found)


def exchanged(pool: DataFrame, models: list[Logistic]) -> np.ndarray:
    """:func:`told`, added up over all documents of ``pool`` (``text_view``, ``page_view``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(told(models, [np.stack(batch[v]) for v in VIEWS]) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    rows = pool.select(*VIEWS).mapInPandas(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("at")["value"].to_numpy()


def co_train(labelled: list[np.ndarray], y: np.ndarray, pool: DataFrame) -> CoTrained:
    """Fit both views on the ``labelled`` documents and on what they tell each other about the ``pool``.

    However large the pool is, it weighs no more than the labelled documents.
    """
    held = np.arange(len(y)) % round(1 / HELD_OUT) == 0 if len(y) > 20 else np.zeros(len(y), bool)
    models = [Logistic.fit(x[~held], y[~held]) for x in labelled]
    for _ in range(ROUNDS):
        sums = exchanged(pool, models)
        if not len(sums):
            break
        for k, x in enumerate(labelled):
            size = models[k].weights.size
            sure, new, sums = sums[0], sums[1 : 1 + size * (size + 1)].reshape(size, -1), sums[1 + size * (size + 1) :]
            weight = min(1.0, np.count_nonzero(~held) / max(1.0, sure))
            models[k] = models[k].improved(models[k].sums(x[~held], y[~held], bounded=True) + weight * new)
    judged = held if held.any() else ~held
    scores = np.column_stack([np.clip(m.score(x[judged]), -15, 15) for m, x in zip(models, labelled)])
    return CoTrained(*models, Logistic.fit(scores, y[judged]))


def fit_quality(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> CoTrained | float:
    """The classifier for ``docs``, or the only label there is to learn (1 without any).

    About ``fit_docs`` labelled documents at most take part, drawn by a hash of their id, and all unlabelled ones.
    """
    small_batches(docs.sparkSession)
    marked = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            views = zip(VIEWS, (text_view(batch["text"]), page_view(batch)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{name: list(view) for name, view in views}})

    seen = docs.select("doc_id", *SEEN[:-1], F.col("n_chars").cast("double"))
    views = seen.mapInPandas(featured, f"doc_id long, {VIEWS[0]} array<double>, {VIEWS[1]} array<double>")
    rows = stored(views.join(marked, "doc_id", "left"), "quality-views")
    known = rows.filter("quality is not null")
    share = int(10**6 * min(1.0, fit_docs / max(1, known.count())))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(10**6)) < share).toPandas().sort_values("doc_id")
    y = known["quality"].to_numpy()
    if len(np.unique(y)) < 2:
        return float(y[0]) if len(y) else 1.0
    return co_train([np.stack(known[v]) for v in VIEWS], y, rows.filter("quality is null"))


def quality_score(model: CoTrained | float) -> Column:
    """The probability of good quality, from the columns ``text``, ``source``, ``lang`` and ``n_chars``."""

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        if isinstance(model, float) or not len(text):
            return pd.Series(np.full(len(text), model if len(text) else 0.0))
        page = page_view(pd.DataFrame({"source": source, "lang": lang, "n_chars": n_chars}))
        return pd.Series(model.probabilities(text_view(text), page))

    return score(*SEEN)


def quality_scores(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """The quality of each document, learnt from the labelled ones.

    ``docs`` needs ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``, all but the id nullable;
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with null are ignored). Without
    labels of both kinds every document scores the only label there is, or 1. Other columns are
    ignored, repeated rows are scored each, and an empty table gives an empty result. Returns ``doc_id``, ``score`` (0 to 1) and
    ``kept`` (a score of at least 0.5).
    """
    scored = docs.select("doc_id", quality_score(fit_quality(docs, labels, fit_docs)).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= KEPT_FROM).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_scores` keeps, unchanged."""
    return docs.filter(quality_score(fit_quality(docs, labels, fit_docs)) >= KEPT_FROM)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality_scores(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
