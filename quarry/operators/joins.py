"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this on the large side never need a broadcast.
MIN_HOT_ROWS = 1 << 16
# The most hot keys in the broadcast.
BROADCAST_KEYS = 1 << 18


def join_splitting_hot_keys(
    large: DataFrame,
    per_key: DataFrame,
    key: str,
    weight: str,
    min_hot_rows: int = MIN_HOT_ROWS,
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Inner join of ``large`` with ``per_key`` (one row per ``key``) that splits off hot keys.

    ``per_key[weight]`` is the number of ``large`` rows of each key, usually taken in the same
    aggregation that built ``per_key``. Keys that hold more than one in ``broadcast_keys`` of all rows, and at
    least ``min_hot_rows``, are hot. There can't be more than ``broadcast_keys`` of them, so one broadcast
    hash join, which needs no shuffle of ``large``, takes them all. Every other key is too small to
    matter to the task that gets it in the shuffle join of the remaining rows.
    """
    rows = per_key.agg(F.sum(weight)).first()[0] or 0
    least = max(min_hot_rows, math.ceil(rows / broadcast_keys))
    hot = per_key.filter(F.col(weight) >= least).drop(weight)
    cold = per_key.filter(F.col(weight) < least).drop(weight)
    if hot.isEmpty():
        return large.join(cold, key, "inner")
    found = large.join(F.broadcast(hot), key, "inner")
    rest = large.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rest.join(cold, key, "inner").unionByName(found)
