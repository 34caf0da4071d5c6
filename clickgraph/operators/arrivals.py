"""Which dump files land in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def on_time_files(files: DataFrame, watermark_hours: int = 6) -> DataFrame:
    """``file_name, hour_start`` of the files of a listing that are not late.

    A file is late when one that arrived strictly earlier covers an hour more
    than ``watermark_hours`` after its own. Only earlier arrivals count, so a
    file's status never changes as the listing grows.

    The newest hour so far is the maximum over the earlier days, a window over
    one row per day, and over the earlier files of the same day.
    """
    day = F.floor(F.unix_micros("arrived_at") / 86_400_000_000)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = files.groupBy(day.alias("day")).agg(F.max("hour_start").alias("newest"))
    files = files.withColumn("day", day).join(days.select("day", F.max("newest").over(before).alias("before_day")), "day")
    earlier = Window.partitionBy("day").orderBy(F.unix_micros("arrived_at")).rangeBetween(Window.unboundedPreceding, -1)
    prior_max = F.greatest("before_day", F.max("hour_start").over(earlier))
    limit = F.col("hour_start") + F.make_dt_interval(hours=F.lit(watermark_hours))
    judged = files.select("file_name", "hour_start", F.coalesce(prior_max > limit, F.lit(False)).alias("late"))
    return judged.where("not late").select("file_name", "hour_start")
