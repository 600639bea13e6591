"""The best entries of many groups at once, with defined ties."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_k(groups: np.ndarray, scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """Indices of each group's ``k`` entries with the highest score; equal scores by the lower place."""
    order = np.lexsort((places, -scores, groups))
    sorted_groups = groups[order]
    starts = np.flatnonzero(np.append(True, sorted_groups[1:] != sorted_groups[:-1])) if len(order) else order
    within = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[within < k]


def leading(scores: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` best entries of every row that reach the row's ``floor``; ties to the lower column."""
    if scores.shape[1] > k:
        floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
    rows, columns = np.nonzero(scores >= floor[:, None])
    best = first_k(rows, scores[rows, columns], columns, k)
    return rows[best], columns[best]


def ranked(found: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The ``k`` rows of each key with the highest ``score``, numbered from 1 as ``rank``; ties by ascending ``tie``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
