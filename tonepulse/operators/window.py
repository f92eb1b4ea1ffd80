"""The recent window: the newest posts by arrival, cut before bad times drop.

The dashboard reports read the newest N stored posts by arrival order and only
then drop rows without a usable event time, so the window can hold fewer than
N rows although older usable rows exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonepulse.functions.timecols import event_time
from tonepulse.schemas import RECENT_WINDOW_ROWS


def _near_newest(posts: DataFrame, key: str, n: int) -> DataFrame:
    """The posts whose whole-number key lies so close to the largest that n of them are among them.

    Tasks count posts by how many bits their distance to the largest key has, 64 counts at
    most, and the first distance that covers n posts is enough. Where keys are dense that
    leaves a few thousand posts, and the filter on the key skips all older row groups.
    """
    newest = posts.select(F.max(key)).scalar()
    bits = F.length(F.bin(newest - F.col(key)))
    counts = posts.where(F.col(key).isNotNull()).groupBy(bits.alias("_bits")).agg(F.count(F.lit(1)).alias("_n"))
    so_far = counts.select("_bits", F.sum("_n").over(Window.orderBy("_bits")).alias("_posts"))
    # None: the table has fewer posts, or keys that lie too far apart to leave anything out.
    enough = so_far.where((F.col("_posts") >= n) & (F.col("_bits") < 62)).select(F.min("_bits")).scalar()
    oldest = newest - F.pow(F.lit(2.0), enough).cast("long")
    return posts.where(F.col(key) > F.coalesce(oldest, F.lit(-(1 << 63))))


def recent_window(
    posts: DataFrame,
    n: int | None = RECENT_WINDOW_ROWS,
    newest_first: Sequence[Column] | None = None,
    key: Sequence[str] = ("seq",),
) -> DataFrame:
    """The n newest posts by arrival; all posts when n is None.

    Arrival is the unique, non-null ``key`` (one column or several compared
    in order, larger is newer), by default ``seq``. The cut-off, the n-th
    largest key, comes from a scalar subquery that ranks the key columns
    alone; the posts are then filtered by it, so no task has to merge the top
    rows of every other task with their texts. A single whole-number key is ranked
    among the newest posts only. ``newest_first`` instead
    orders posts by any unique sort order, planned as a distributed top-k.
    """
    if n is None:
        return posts
    if newest_first is not None:
        return posts.orderBy(*newest_first).limit(n)
    arrival = F.col(key[0]) if len(key) == 1 else F.struct(*key)
    numbered = len(key) == 1 and isinstance(posts.schema[key[0]].dataType, T.LongType)
    candidates = _near_newest(posts, key[0], n) if numbered else posts
    cutoff = candidates.select(arrival.alias("_k")).orderBy(F.col("_k").desc()).limit(n).select(F.min("_k"))
    return posts.where(arrival >= cutoff.scalar())


def with_event_time(posts: DataFrame, timestamp: str = "timestamp", datetime: str = "datetime") -> DataFrame:
    """Add the UTC instant of the epoch-seconds column; null when unusable."""
    return posts.withColumn(datetime, event_time(F.col(timestamp)))


def drop_invalid_time(
    posts: DataFrame,
    timestamp: str = "timestamp",
    datetime: str = "datetime",
) -> DataFrame:
    """Keep posts whose event time is usable, with it as ``datetime``."""
    return with_event_time(posts, timestamp, datetime).where(F.col(datetime).isNotNull())


def report_window(
    posts: DataFrame,
    n: int | None = RECENT_WINDOW_ROWS,
    newest_first: Sequence[Column] | None = None,
) -> DataFrame:
    """The snapshot every dashboard report reads: cut to n, then drop bad times."""
    return drop_invalid_time(recent_window(posts, n, newest_first))
