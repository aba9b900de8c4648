"""Keys: epoch-aligned time buckets and seeded hash splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_bucket(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long span, aligned to the Unix epoch, holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    span = seconds * 1_000_000
    start = micros - F.pmod(micros, F.lit(span))
    return F.timestamp_micros(start)


def split_number(key: Column | str, seed: int = 42) -> Column:
    """The first 8 hex digits of MD5('<seed>:<key>') as a number from 0 up to 2^32."""
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def fold_of(key: Column | str, folds: int = 5, seed: int = 42) -> Column:
    """A key's fold, 1 to ``folds``. Fold 1 of five holds the keys of the default test split."""
    return (F.floor(split_number(key, seed) * folds / F.lit(2 ** 32)) + 1).cast("int")


def in_test_split(key: Column | str, seed: int = 42, test_fraction: float = 0.2) -> Column:
    """Reproducible hold-out membership from a key.

    A key is a test key when its :func:`split_number` is below ``test_fraction * 2^32``.
    The same key always lands on the same side, whatever the partitioning.
    """
    return split_number(key, seed) < F.lit(test_fraction * 2 ** 32)


def train_test_split(df, key: str | None = None, test_fraction: float = 0.2, seed: int = 42):
    """(train, test) frames: by a seeded key hash when ``key`` is given, else by randomSplit.

    The keyed split is reproducible across runs and partitionings, and keeps
    all rows of one key on one side.
    """
    if key is None:
        return tuple(df.randomSplit([1.0 - test_fraction, test_fraction], seed))
    flag = in_test_split(F.col(key), seed, test_fraction)
    return df.filter(~flag), df.filter(flag)
