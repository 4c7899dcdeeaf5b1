"""Text quality as graded ratings: an ordinal regression on hashed text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areamail.llm.common import labelled_sample

BUCKETS = 4096


def hashed_features(text: str | None) -> np.ndarray:
    """Hashed features of the whole text.

    The first half of the buckets holds byte trigrams. The second half holds what
    words look like: length, last byte, and whether the word one or two places
    before is the same. Both halves are square roots of shares, so long and short
    texts compare. An empty text has no features.
    """
    out = np.zeros(BUCKETS, dtype=np.float32)
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(raw):
        return out
    half = BUCKETS // 2
    for start in range(0, len(raw), 1 << 20):  # bounds the temporary arrays of a very long text
        x = raw[start:start + (1 << 20) + 2].astype(np.uint32)
        grams = (x[:-2] * 961 + x[1:-1] * 31 + x[2:]) * np.uint32(2654435761) >> np.uint32(21)
        out[:half] += np.bincount(grams, minlength=half)[:half]
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        sums = np.concatenate(([0], np.cumsum(raw, dtype=np.int64)))
        cubes = np.concatenate(([0], np.cumsum(raw.astype(np.int64) ** 3)))
        word = (sums[ends] - sums[starts]) * 1_000_003 + (cubes[ends] - cubes[starts])
        same = np.zeros(len(word), dtype=np.int64)
        same[1:] += word[1:] == word[:-1]
        same[2:] += 2 * (word[2:] == word[:-2])
        shape = np.minimum(ends - starts, 31) * 64 + (raw[ends - 1] >> 2)
        buckets = (shape * 4 + same) % half
        out[half:] += np.bincount(buckets, minlength=half)
    for part in (out[:half], out[half:]):
        np.sqrt(part / max(part.sum(), 1), out=part)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Cumulative-link model: P(grade > k) = sigmoid(text . weights - cuts[k]), with ascending cuts."""

    weights: np.ndarray
    cuts: np.ndarray

    def tails(self, position: np.ndarray) -> np.ndarray:
        """P(grade > k) for each k, from the texts' positions on the shared scale."""
        return 1 / (1 + np.exp(-np.clip(position[:, None] - self.cuts[None, :], -30, 30)))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.05,
                shrink: float = 1e-4) -> QualityModel:
    """Maximum likelihood by Adam; grades are 0, 1, 2, ...

    Cuts are a first value and positive steps, so they stay ordered. Each grade
    weighs the same in total, however rare it is.
    """
    top = int(grades.max(initial=0))
    n_cuts = max(1, top)
    share = np.bincount(grades, minlength=top + 1).astype(float)
    row_weight = (1 / (share[grades] * np.count_nonzero(share))) if len(grades) else np.zeros(0)
    theta = np.concatenate([np.zeros(features.shape[1]), [0.0], np.full(n_cuts - 1, 0.5)])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    d = features.shape[1]
    for step in range(1, steps + 1):
        gaps = np.exp(theta[d + 1:])
        cuts = theta[d] + np.concatenate([[0.0], np.cumsum(gaps)])
        position = features @ theta[:d].astype(np.float32)
        tail = 1 / (1 + np.exp(-np.clip(position[:, None] - cuts[None, :], -30, 30)))
        padded = np.concatenate([np.ones((len(grades), 1)), tail, np.zeros((len(grades), 1))], axis=1)
        rows = np.arange(len(grades))
        chance = np.maximum(padded[rows, grades] - padded[rows, grades + 1], 1e-9)
        slope = np.concatenate([np.zeros((len(grades), 1)), tail * (1 - tail), np.zeros((len(grades), 1))], axis=1)
        upper, lower = slope[rows, grades], slope[rows, grades + 1]
        d_position = -row_weight * (upper - lower) / chance
        d_cuts = np.zeros(n_cuts + 2)
        np.add.at(d_cuts, grades, row_weight * upper / chance)
        np.add.at(d_cuts, grades + 1, -row_weight * lower / chance)
        d_cuts = d_cuts[1:-1]
        gradient = np.concatenate([features.T @ d_position.astype(np.float32) + shrink * theta[:d], [d_cuts.sum()],
                                   np.cumsum(d_cuts[::-1])[::-1][1:] * gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(theta[:d].astype(np.float32),
                        theta[d] + np.concatenate([[0.0], np.cumsum(np.exp(theta[d + 1:]))]))


def learn_quality(documents: DataFrame, ratings: DataFrame, sample_rows: int = 6000) -> QualityModel:
    """Model fitted to at most ``sample_rows`` rated documents.

    ``ratings`` has ``doc_id`` and an integer ``grade`` from 0 (poor) up. The
    tasks turn texts into features, and the driver gets ``sample_rows`` times 4
    KB at most. Without ratings the model is neutral: every tail is one half.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [(hashed_features(t) * 255).round().astype(np.uint8).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "features": values})

    sample = labelled_sample(documents, ratings.where("grade is not null").select("doc_id", "grade"), sample_rows)
    rows = sample.select("text", F.col("grade").cast("int")).mapInPandas(features, "grade int, features binary").collect()
    grades = np.array([r["grade"] for r in rows], dtype=np.int64)
    matrix = np.empty((len(rows), BUCKETS), dtype=np.float32)
    for at, row in enumerate(rows):
        matrix[at] = np.frombuffer(row["features"], dtype=np.uint8)
    del rows[:]  # the matrix is by far the largest thing in the driver; nothing is kept beside it
    matrix /= 255
    return fit_ordinal(matrix, grades)


def score_quality(docs: DataFrame, model: QualityModel, least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is the chance that the grade is ``least_grade`` or
    better; a document is kept from ``least_chance`` on. NULL texts count as
    empty and are scored by the thresholds alone; repeated rows score alike;
    columns of ``docs`` with the names of added ones are replaced.
    """
    added = ["expected_grade", "tail_probability", "kept"]
    columns = [c for c in docs.columns if c not in added]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            position = np.array([float(hashed_features(t) @ model.weights) for t in batch["text"]])
            tails = model.tails(position)
            chance = tails[:, min(least_grade, tails.shape[1]) - 1]
            yield batch.assign(expected_grade=tails.sum(axis=1), tail_probability=chance, kept=chance >= least_chance)

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns).mapInPandas(
        score, f"{kinds}, expected_grade double, tail_probability double, kept boolean")
