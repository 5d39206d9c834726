"""Deal rows out in ascending key order without one task seeing them all."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_starts(df: DataFrame, key: str, n: int) -> list[int]:
    """Ascending keys of df that start at most n ranges of about equal row counts.

    Reads the key column alone. The first start is the smallest key, so every
    range holds at least one row; an empty table has no starts.
    """
    shares = [i / n for i in range(1, n)] or [0.5]
    row = df.agg(F.min(key).alias("low"), F.percentile_approx(key, shares, max(10_000, 20 * n)).alias("cuts")).first()
    return [] if row["low"] is None else sorted({row["low"], *row["cuts"]})


def range_of(key: str, starts: list[int]) -> Column:
    """The number of the range a key falls into (null keys: the first)."""
    bounds = np.array(starts[1:], dtype=np.int64)

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        low = np.iinfo(np.int64).min
        return pd.Series(np.searchsorted(bounds, keys.fillna(low).to_numpy(np.int64), side="right").astype(np.int32))

    return number(F.col(key))
