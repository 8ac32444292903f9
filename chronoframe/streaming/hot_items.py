"""Hot items as a Structured Streaming query.

The log is read as a stream, event time gets a 5-second watermark before
the page-view filter, views are counted per item and sliding window, and a
second aggregation ranks each window once the watermark passes its end
(append mode emits a window exactly once).  Spark moves the watermark per
micro-batch, so a stream may admit a few more late rows than the batch job,
which applies the watermark row by row; on data within the delay both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_items_stream(log: DataFrame, size: str = "1 hour", slide: str = "5 minutes", delay: str = "5 seconds", n: int = 3) -> DataFrame:
    timed = log.withColumn("event_time", F.timestamp_seconds("ts_s")).withWatermark("event_time", delay)
    views = timed.where(F.col("behavior") == "pv")
    counts = views.groupBy(F.window("event_time", size, slide).alias("w"), "item_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    ranked = counts.groupBy("w").agg(
        F.slice(
            F.array_sort(
                F.collect_list(F.struct((-F.col("views")).alias("neg_views"), "item_id", "views"))
            ),
            1,
            n,
        ).alias("top")
    )
    return ranked.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.posexplode("top").alias("pos", "t"),
    ).select(
        "window_start",
        "window_end",
        (F.col("pos") + F.lit(1)).cast("int").alias("rank"),
        F.col("t.item_id").alias("item_id"),
        F.col("t.views").alias("views"),
    )
