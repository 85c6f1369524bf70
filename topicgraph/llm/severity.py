"""Severity of harmful text by ordinal regression.

Grades 0, 1, 2 and so on are ordered. One weight for each word says how much it raises the
severity; thresholds cut the sum of a text's weights into grades (a cumulative-link model: the
odds of reaching each grade differ only by its threshold). The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.llm.words import LETTERS_DIGITS, Words, text_slices

BITS = 20
#: From this chance on a text counts as harmful. Harmful texts are rare, which pulls chances down.
HARMFUL = 0.25


@dataclass
class Model:
    """Weights by hashed word, and the threshold of each grade above 0, in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of each text, one text after the other, and where each begins and ends."""
    words = Words(texts, LETTERS_DIGITS, lower=True)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts())
    keys = np.unique(row << np.uint64(BITS) | words.hashes() >> np.uint64(64 - BITS))
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _telling(codes: np.ndarray, row: np.ndarray, grades: np.ndarray, chance: float = 3.0) -> np.ndarray:
    """Which of the codes belong to words that go with the grade beyond ``chance`` standard errors."""
    many = np.bincount(codes, minlength=1 << BITS)
    excess = np.bincount(codes, (grades - grades.mean())[row], minlength=1 << BITS)
    return (np.abs(excess) > chance * grades.std() * np.sqrt(many))[codes] & (many >= 3)[codes]


def fit(codes: np.ndarray, first: np.ndarray, grades: np.ndarray, sparsity: float = 3e-5, steps: int = 300) -> Model:
    """Maximum likelihood with an absolute penalty on the weights, which leaves many of them zero."""
    n, top = len(grades), int(grades.max(initial=0))
    row = np.repeat(np.arange(n), np.diff(first))
    if n:
        telling = _telling(codes, row, grades)
        codes, row = codes[telling], row[telling]
    used, column = np.unique(codes, return_inverse=True)
    share = np.array([(grades >= k).mean() for k in range(1, top + 1)])
    cuts = -np.log(np.clip(share, 1e-6, 1 - 1e-6) / np.clip(1 - share, 1e-6, 1))
    weights, size_w, size_c = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(top, 1e-8)
    reach = np.concatenate([np.zeros((n, 0)), grades[:, None] >= np.arange(1, top + 1)], axis=1)
    for _ in range(steps if top else 0):
        sums = np.bincount(row, weights[column], minlength=n)
        # Chance of reaching each grade, with those of reaching grade 0 (1) and beyond the top (0).
        p = np.column_stack([np.ones(n), _sigmoid(sums[:, None] - cuts), np.zeros(n)])
        slope = p * (1 - p)
        here = np.arange(n)
        held = np.maximum(p[here, grades] - p[here, grades + 1], 1e-12)
        up, down = slope[here, grades] / held, slope[here, grades + 1] / held
        pull = (up - down) / n
        grad = -np.bincount(column, pull[row], minlength=len(used))
        grad_c = np.array([up[grades == k].sum() - down[grades == k - 1].sum() for k in range(1, top + 1)]) / n
        size_w += grad**2
        size_c += grad_c**2
        rate = 0.5 / np.sqrt(size_w)
        weights -= rate * grad
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
        cuts = np.maximum.accumulate(cuts - 0.5 / np.sqrt(size_c) * grad_c + 1e-6 * np.arange(top))
    out = np.zeros(1 << BITS, np.float32)
    out[used] = weights
    return Model(out, cuts)


def refine(codes: np.ndarray, first: np.ndarray, grades: np.ndarray, levels: int) -> np.ndarray:
    """Grades 1 to ``levels`` for the texts that are only known to be harmful (1) and not harmless (0).

    A first fit tells the words of harmful texts; the more of their weight a harmful text holds,
    the higher its grade, with as many texts in each.
    """
    weights = fit(codes, first, grades).weights
    upto = np.r_[0, np.cumsum(weights[codes], dtype=np.float64)]
    harmful = np.flatnonzero(grades == 1)
    sums = (upto[first[1:]] - upto[first[:-1]])[harmful]
    out = grades.copy()
    if len(sums):
        out[harmful] = 1 + np.searchsorted(np.quantile(sums, np.arange(1, levels) / levels), sums, "right")
    return out


def learn(labelled: DataFrame, most: int = 20_000, levels: int = 1, **options) -> Model:
    """Fit on the columns doc_id, text and grade (0 and up) of about ``most`` rows, chosen by a hash of doc_id.

    Where the labels are only 0 and 1, ``levels`` above 1 first splits grade 1 by :func:`refine`.

    Rows with a null text or grade teach nothing. The features of the chosen rows are gathered in
    one place, so ``most`` bounds memory.
    """
    labelled = labelled.where("text is not null and grade >= 0").select("doc_id", "text", F.col("grade").cast("int").alias("grade"))
    share = min(1.0, most / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit("severity"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            codes, first = _features(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(codes, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("grade"), lists], ["doc_id", "grade", "codes"])

    rows = chosen.mapInArrow(run, "doc_id bigint, grade int, codes array<int>").toArrow().sort_by("doc_id").combine_chunks()
    lists = rows.column("codes").combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
    codes, first = lists.flatten().to_numpy().astype(np.int64), np.r_[0, np.cumsum(sizes)].astype(np.int64)
    grades = rows.column("grade").to_numpy().astype(np.int64)
    if levels > 1 and grades.max(initial=0) == 1:
        grades = refine(codes, first, grades, levels)
    return fit(codes, first, grades, **options)


def grade(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with severity, the expected grade, and harmful, the chance of grade 1 or more.

    Whole texts count. A null or empty text gets 0 for both, as does every text if the model was
    fitted on one grade only. Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("severity", "harmful")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            codes, first = _features(part.column("text"))
            upto = np.r_[0, np.cumsum(model.weights[codes], dtype=np.float64)]
            chance = _sigmoid((upto[first[1:]] - upto[first[:-1]])[:, None] - model.thresholds)
            chance[np.diff(first) == 0] = 0
            new = [chance.sum(axis=1), chance[:, 0] if chance.shape[1] else np.zeros(len(chance))]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, new)], [*part.schema.names, "severity", "harmful"])

    return docs.mapInArrow(run, docs.limit(0).selectExpr("*", "0D as severity", "0D as harmful").schema)
