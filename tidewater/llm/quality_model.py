"""Quality scores by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.storage import labelled_sample, stored
from tidewater.llm.text import covered, gram_hashes, utf8, word_hashes

#: Labelled documents that the classes' means and covariances are estimated from.
FIT_ROWS = 20_000
#: Part of a class covariance that is replaced by the pooled one, and by its diagonal.
SHRINK_TO_POOLED, SHRINK_TO_DIAGONAL = 0.1, 0.05
_UPPER, _LOWER = range(65, 91), range(97, 123)


def _share(*groups) -> np.ndarray:
    chosen = np.zeros(256)
    for group in groups:
        chosen[[c if isinstance(c, int) else ord(c) for c in group]] = 1
    return chosen


_SHARES = np.stack([_share(_UPPER), _share(_LOWER), _share("0123456789"), _share(".,;:"), _share("!?"), _share("#*$%&|<>{}[]=_~^\\/@"), _share(" "), _share("\n"), _share(range(128, 256))], 1)


def statistics(text: str | bytes | None) -> np.ndarray:
    """Transformed statistics of one whole text: size, character classes, word lengths, repetition, lines."""
    data = utf8(text)
    codes, lengths = word_hashes(data)
    if not len(codes):
        return np.zeros(_SHARES.shape[1] + 8)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _SHARES / len(data)
    _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
    grams = gram_hashes(codes, 5)
    _, first, times = np.unique(grams, return_inverse=True, return_counts=True)
    repeated = covered(np.flatnonzero(times[first] > 1), 5, len(codes)).mean() if len(grams) else 0.0
    lines = [x for x in data.split(b"\n") if x.strip()]
    return np.concatenate((
        np.sqrt(shares),
        [
            np.log1p(len(codes)),
            np.log(lengths.mean()),
            np.log1p(lengths.std()),
            len(counts) / len(codes) ** 0.9,
            np.sqrt(counts.max() / len(codes)),
            np.sqrt(repeated),
            np.sqrt(1 - len(set(lines)) / len(lines)),
            (codes[1:] == codes[:-1]).mean() if len(codes) > 1 else 0.0,
        ],
    ))


def document_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``statistics`` of every text as (id, features)."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({id_col: batch[id_col], "features": [statistics(x) for x in batch["text"]]})

    rows = documents.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(measure, rows.drop("text").schema.add("features", T.ArrayType(T.DoubleType())))


@dataclass
class DiscriminantModel:
    """Mean, scaled inverse Cholesky factor and log density constant of each class, and the calibration."""

    mean: list[np.ndarray]
    factor: list[np.ndarray]
    constant: list[float]
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, by Mahalanobis distances, on a root scale."""
        inside = [c - 0.5 * (((x - m) @ f) ** 2).sum(1) for m, f, c in zip(self.mean, self.factor, self.constant)]
        gap = inside[1] - inside[0]
        return np.sign(gap) * np.sqrt(np.abs(gap))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(x) + self.offset, -30, 30)))


def fit_discriminant(x: np.ndarray, y: np.ndarray) -> DiscriminantModel:
    """Fit both classes and calibrate the evidence by logistic regression on the same rows.

    A class without rows borrows the other's estimates, so every score is then
    the rate of label 1.
    """
    groups = [x[y == k] if (y == k).any() else x for k in (0, 1)]
    centred = np.concatenate([g - g.mean(0) for g in groups])
    pooled = centred.T @ centred / len(centred) + 1e-6 * np.eye(x.shape[1])
    means, factors, constants = [], [], []
    for group in groups:
        own = np.cov(group, rowvar=False, bias=True) if len(group) > 1 else pooled
        mixed = (1 - SHRINK_TO_POOLED) * own + SHRINK_TO_POOLED * pooled
        mixed = (1 - SHRINK_TO_DIAGONAL) * mixed + SHRINK_TO_DIAGONAL * np.diag(np.diag(mixed))
        cholesky = np.linalg.cholesky(mixed)
        means.append(group.mean(0))
        factors.append(np.linalg.inv(cholesky).T)
        constants.append(-float(np.log(np.diag(cholesky)).sum()))
    model = DiscriminantModel(means, factors, constants)
    evidence = np.stack([model.evidence(x), np.ones(len(x))], 1)
    weights = np.zeros(2)
    for _ in range(50):  # Newton steps with a light penalty, which keeps separable classes finite
        chance = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (y - chance) - 0.01 * weights
        weights += np.linalg.solve((evidence * (chance * (1 - chance))[:, None]).T @ evidence + 0.01 * np.eye(2), slope)
    model.slope, model.offset = weights.tolist()
    return model


def score_quality(documents: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chance that a text is of good quality, as (id, score), one row per document.

    Fitted on at most ``FIT_ROWS`` of the (id, label) rows in ``labels``, with one
    text for each; null
    labels count as none, and without any label every score is 0.5. Null and
    empty texts have statistics of zero and are scored like any other. Every
    text is read once and whole; repeated ids keep their rows.
    """
    measured = stored(document_statistics(documents, id_col, text_col), "statistics")
    sample = labelled_sample(labels, id_col, label_col, FIT_ROWS)
    fitted = measured.join(F.broadcast(sample), id_col).groupBy(id_col, "label").agg(F.max("features").alias("features"))
    rows = sorted((r["label"], list(r["features"])) for r in fitted.select("label", "features").collect())
    if not rows:
        return measured.select(id_col, F.lit(0.5).alias("score"))
    model = fit_discriminant(np.array([x for _, x in rows]), np.array([float(y > 0) for y, _ in rows]))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(features.to_list())) if len(features) else [], dtype=float)

    return measured.select(id_col, score("features").alias("score"))
