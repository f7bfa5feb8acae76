"""Changes in the format of a site's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.sources.json_paths import SHAPES, count_shapes


def format_changes(responses: DataFrame) -> DataFrame:
    """Paths and value types that a line's answers have on one crawl day and not on the
    one before ('added'), or the other way round ('removed'), with the number of answers
    that have them.  Answers are responses with status 200 and one JSON object."""
    answers = responses.filter(F.col("status") == 200).select("line_id", F.to_date("crawl_ts").alias("crawl_date"), "body")
    shapes = answers.mapInArrow(count_shapes, SHAPES).groupBy("line_id", "crawl_date", "path", "json_type").agg(F.sum("n").alias("n_responses"))
    line = Window.partitionBy("line_id").orderBy("crawl_date")
    # The empty path stands for the answers themselves, so its days are the line's.
    days = shapes.filter("path = '' and json_type = 'object'").select(
        "line_id", "crawl_date", F.lag("crawl_date").over(line).alias("day_before"), F.lead("crawl_date").over(line).alias("day_after"))
    same = Window.partitionBy("line_id", "path", "json_type").orderBy("crawl_date")
    seen = shapes.filter("path <> ''").join(days, ["line_id", "crawl_date"]).withColumns(
        {"last_seen": F.lag("crawl_date").over(same), "next_seen": F.lead("crawl_date").over(same)})
    shape = ("path", "json_type")
    added = seen.filter(F.col("day_before").isNotNull() & ~F.col("last_seen").eqNullSafe(F.col("day_before"))).select(
        "line_id", "crawl_date", F.col("day_before").alias("prev_date"), *shape, F.lit("added").alias("change"), "n_responses")
    removed = seen.filter(F.col("day_after").isNotNull() & ~F.col("next_seen").eqNullSafe(F.col("day_after"))).select(
        "line_id", F.col("day_after").alias("crawl_date"), F.col("crawl_date").alias("prev_date"), *shape, F.lit("removed").alias("change"), "n_responses")
    return added.union(removed)
