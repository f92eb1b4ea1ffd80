"""What the dashboard showed at past times, computed from the store.

The dashboard keeps no history, but its window only depends on arrival order. At any time
it held the newest posts received before, which are consecutive ranks of that order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonepulse.functions.timecols import bucket_index, event_time
from tonepulse.operators.ranking import with_rank
from tonepulse.operators.reports import bucket_spine, share_pct
from tonepulse.schemas import NEGATIVE, NEUTRAL, POSITIVE, RECENT_WINDOW_ROWS

HOUR = 3600
ARRIVAL = ("record_time", "partition", "offset")


def headline_history(posts: DataFrame, first: dt.datetime, last: dt.datetime, n: int = RECENT_WINDOW_ROWS) -> DataFrame:
    """Window size and label percentages at every full hour from ``first`` to ``last``.

    ``posts`` are ingested posts with their bus position and receive time. The window of an
    hour is the n newest posts received before it; those without a usable time then drop out.

    All posts are ranked once. The number received before an hour gives the ranks its window
    spans, and ranks are cut into blocks of n, so a window meets two blocks at most and no
    hour scans the store again. The table of windows has two rows per hour, so it is broadcast.
    """
    usable = event_time(F.col("timestamp")).isNotNull()
    ranked = with_rank(posts.select(*ARRIVAL, "sentiment", usable.alias("_usable")), ARRIVAL)
    bounds = [int(t.timestamp()) // HOUR for t in (first, last)]
    hours = bucket_spine(posts.sparkSession, *bounds, HOUR, "hour")
    # A post counts from the first full hour after it was received.
    arrivals = ranked.groupBy((bucket_index(F.col("record_time"), HOUR) + 1).alias("_bucket")).agg(F.count(F.lit(1)).alias("_new"))
    every_hour = arrivals.unionByName(hours.select("_bucket", F.lit(0).cast("long").alias("_new"))).groupBy("_bucket").agg(F.sum("_new").alias("_new"))
    so_far = every_hour.select("_bucket", F.sum("_new").over(Window.orderBy("_bucket")).alias("_end"))
    begin = F.greatest(F.col("_end") - n, F.lit(0))
    blocks = F.explode(F.sequence(F.floor(begin / n), F.floor(F.col("_end") / n)))
    windows = hours.join(so_far, "_bucket").select("hour", begin.alias("_begin"), "_end", blocks.alias("_block"))
    shown = ranked.withColumn("_block", F.floor(F.col("rank") / n)).join(F.broadcast(windows), "_block")
    shown = shown.where((F.col("rank") >= F.col("_begin")) & (F.col("rank") < F.col("_end")) & F.col("_usable"))
    return sentiment_kpis_by(shown, hours.select("hour"), "hour")


def sentiment_kpis_by(posts: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """The headline of each group's posts; groups without posts show zeros."""
    of_label = lambda label: F.count_if(F.col("sentiment") == label)
    counts = posts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), of_label(POSITIVE).alias("_pos"), of_label(NEGATIVE).alias("_neg"), of_label(NEUTRAL).alias("_neu"))
    total = F.coalesce("_n", F.lit(0))
    return groups.join(counts, key, "left").select(
        key, total.alias("total"), share_pct(F.col("_pos"), total).alias("pos_pct"), share_pct(F.col("_neg"), total).alias("neg_pct"), share_pct(F.col("_neu"), total).alias("neu_pct")
    )
