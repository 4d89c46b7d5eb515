"""Exact visitor counts computed directly from the behavior log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    posexplode,
    sequence,
    shiftright,
    to_date,
)

from tallyard.functions.dates import (
    in_month_range,
    format_month_label,
    truncate_to_month,
)
from tallyard.sources.tables import load

# The default reporting period.
FIRST_MONTH, LAST_MONTH = "2019-02", "2019-07"


def monthly_uniques(
    hits: DataFrame, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH
) -> DataFrame:
    """Count distinct profiles per behavior and month, omitting months with no profiles."""
    return (
        hits.filter(in_month_range(col("hit_ts"), first_month, last_month))
        .dropna(subset=["profile_id", "behavior_id"])
        .groupBy("behavior_id", truncate_to_month(col("hit_ts")).alias("month"))
        .agg(count_distinct("profile_id").alias("monthly_uniques"))
        .select(
            "behavior_id",
            format_month_label(col("month")).alias("ref_month"),
            "monthly_uniques",
        )
    )


def build_id_bitmaps(hits: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Encode each group's hit IDs (``kind`` 0) and profile IDs (1) as 64-bit bitmaps in ``bits``.

    Adjacent IDs share a bitmap ``word``, which reduces shuffle size by up to 64x.
    """
    ids = hits.select(
        *group_cols, posexplode(array("hit_id", "profile_id")).alias("kind", "id")
    )
    grouped = ids.dropna().groupBy(
        shiftright("id", 6).alias("word"), "kind", *group_cols
    )
    return grouped.agg(expr("bit_or(shiftleft(1L, int(id & 63)))").alias("bits"))


def count_bitmap_ids(bitmaps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count distinct ``hits`` and ``profiles`` per group from :func:`build_id_bitmaps` output."""
    hit_count, profile_count = (
        expr(f"sum(if(kind = {kind}, bit_count(bits), 0))") for kind in (0, 1)
    )
    return bitmaps.groupBy(*group_cols).agg(
        hit_count.alias("hits"), profile_count.alias("profiles")
    )


def count_daily_traffic(hits: DataFrame) -> DataFrame:
    """Count hits and profiles for every day in the log's date range, so outages show as zeros."""
    dated_hits = hits.withColumn("hit_date", to_date("hit_ts"))
    counts = count_bitmap_ids(build_id_bitmaps(dated_hits, ["hit_date"]), ["hit_date"])
    date_range = sequence(to_date(F.min("hit_ts")), to_date(F.max("hit_ts")))
    date_spine = hits.agg(date_range.alias("days")).select(
        explode("days").alias("hit_date")
    )
    return date_spine.join(counts, "hit_date", "left").fillna(0)


def behavior_monthly_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique profiles per behavior and month over the reporting period."""
    return monthly_uniques(load(spark, data_dir, "behavior_hits"))


def daily_hit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and visitors for every calendar day."""
    return count_daily_traffic(load(spark, data_dir, "behavior_hits"))
