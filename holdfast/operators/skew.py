"""Joins and per-key transformations that handle data skew caused by hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.workspace import materialize, measure_size

BROADCAST_BYTES = 32 * 2**20

# A key with more than BUSY_KEY_ROWS rows is hot. At most MAX_HOT_KEYS are handled separately.
BUSY_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the limit.

    Otherwise a join shuffles both sides, so adaptive query execution can split skewed partitions.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with skewed keys to a lookup table that has one row per join key.

    ``how`` is inner, left, left_semi or left_anti. The lookup is broadcast if its measured size is
    small enough. Otherwise only its entries for the hottest keys are broadcast, which keeps their
    rows out of the shuffle and limits skew when joining the remaining keys.
    """
    on = list(on)
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), on, how)

    # Struct equality treats null fields as equal, so a null key can also be handled as a hot key.
    join_key = F.struct(*on)
    hot_key_counts = (
        rows.groupBy(join_key.alias("_busy_key"))
        .count()
        .filter(F.col("count") > BUSY_KEY_ROWS)
    )
    hot_keys = materialize(
        hot_key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).drop("count")
    )
    if not measure_size(hot_keys).rows:
        return rows.join(lookup_df, on, how)
    broadcast_keys = F.broadcast(hot_keys)
    is_hot_key = join_key == F.col("_busy_key")
    hot_lookup_df = F.broadcast(lookup_df.join(broadcast_keys, is_hot_key, "left_semi"))
    hot_joined_df = rows.join(broadcast_keys, is_hot_key, "left_semi").join(
        hot_lookup_df, on, how
    )
    return (
        rows.join(broadcast_keys, is_hot_key, "left_anti")
        .join(lookup_df, on, how)
        .unionByName(hot_joined_df)
    )


def route_by_key_size(
    rows: DataFrame, key: str, *, ordinary: Transform, busy: Transform
) -> DataFrame:
    """Route rows to one of two equivalent transforms based on the row count of their non-null key.

    ``ordinary`` receives keys with at most ``BUSY_KEY_ROWS`` rows and may shuffle each key's rows
    to a single partition. ``busy`` receives the hot keys and must not. If there are more than
    ``MAX_HOT_KEYS`` hot keys, ``busy`` receives all rows.
    """
    hot_key_counts = rows.groupBy(key).count().filter(F.col("count") > BUSY_KEY_ROWS)
    hot_keys = [row[key] for row in hot_key_counts.take(MAX_HOT_KEYS + 1)]
    if not hot_keys:
        return ordinary(rows)
    if len(hot_keys) > MAX_HOT_KEYS:
        return busy(rows)
    is_hot_key = F.col(key).isin(hot_keys)
    return ordinary(rows.filter(~is_hot_key)).unionByName(busy(rows.filter(is_hot_key)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame produced by ``materialize`` is small enough to broadcast."""
    return measure_size(df).bytes <= BROADCAST_BYTES
