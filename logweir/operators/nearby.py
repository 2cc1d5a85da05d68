"""Count events before and after anchor timestamps without a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.arithmetic import int_div
from logweir.plans.sizing import materialize_if_large


def count_events_around(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    category_col: str,
    seconds: int,
) -> DataFrame:
    """Count events per key and category in [t - seconds, t) and [t, t + seconds) for each anchor t.

    Both inputs must have `key` and `time_col`, and anchors must be distinct. The result has those
    columns, `category_col`, `before` and `after`, for categories with an event in either window.

    A range join would emit every pair of an anchor and a nearby event, which is quadratic for a
    hot key. Instead, time is split into window-sized buckets, so an anchor's window boundaries fall
    at the same offset in three adjacent buckets, and per-bucket running counts give the result.
    """
    window_micros = seconds * 1_000_000
    epoch_micros = F.unix_micros(time_col)
    offset = F.pmod(epoch_micros, F.lit(window_micros))
    bucket = int_div(epoch_micros - offset, window_micros)

    bucket_keys = [key, "slot", category_col]
    counts = events.groupBy(
        key, bucket.alias("slot"), category_col, offset.alias("offset")
    ).count()
    counts = materialize_if_large(counts, "event-counts")
    bucket_totals = counts.groupBy(*bucket_keys).agg(F.sum("count").alias("in_slot"))
    shifts = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    probes = (
        anchors.select(key, time_col, shifts.alias("shift"))
        .withColumns({"slot": bucket + F.col("shift"), "offset": offset})
        .join(bucket_totals, [key, "slot"])
    )
    preceding_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("offset")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    probe_counts = (
        probes.unionByName(counts, allowMissingColumns=True)
        .withColumn("earlier", F.zeroifnull(F.sum("count").over(preceding_window)))
        .filter(F.col("shift").isNotNull())
    )
    shift, earlier = F.col("shift"), F.col("earlier")
    later = F.col("in_slot") - earlier
    anchor_counts = probe_counts.groupBy(key, time_col, category_col).agg(
        F.sum(F.when(shift == -1, later).when(shift == 0, earlier).otherwise(0)).alias(
            "before"
        ),
        F.sum(F.when(shift == 0, later).when(shift == 1, earlier).otherwise(0)).alias(
            "after"
        ),
    )
    return anchor_counts.filter(F.col("before") + F.col("after") > 0)
