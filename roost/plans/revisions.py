"""How published monthly figures changed as files were delivered, late and again.

Rows have two times: the month they describe, and the span in which they counted, from their
delivery until the next delivery of the same file. Each row is an event at both ends of that
span, and running sums of the events give the figures after every delivery in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roost.functions.measures import month_start
from roost.operators.joins import bounded_broadcast
from roost.plans import landing, silver


def _observed_spans(extracts: DataFrame) -> DataFrame:
    """Cleaned rows of every delivery with ``arrived_at`` and the time they were superseded, if ever."""
    next_delivery = F.lead("arrived_at").over(Window.partitionBy("file_name").orderBy("arrived_at"))
    spans = extracts.select("file_name", "arrived_at").distinct().withColumn("superseded_at", next_delivery)
    rows = extracts.join(bounded_broadcast(spans), ["file_name", "arrived_at"]).where(landing.readable_numbers())
    times = ["arrived_at", "superseded_at"]
    return silver.silver_listings(rows.select(*landing.typed_listing_columns(), *times), keep=times)


def published_figure_revisions(extracts: DataFrame) -> DataFrame:
    """Active listings and revenue of each neighbourhood and month after every delivery that changed them.

    A listing is active while any counting row of it has availability; revenue is 30 less the
    free nights, times the price, over all such rows. ``revision`` numbers a month's changes
    from 0, and the last one shows the figures over all deliveries.
    """
    month = ["listing_neighbourhood", "month"]
    active = _observed_spans(extracts).where("has_availability AND scraped_date IS NOT NULL")
    revenue = ((30 - F.col("availability_30")) * F.col("price")).cast("decimal(38,2)")
    ends = F.array(
        F.struct(F.col("arrived_at").alias("at"), F.lit(1).alias("rows"), revenue.alias("revenue")),
        F.struct(F.col("superseded_at").alias("at"), F.lit(-1).alias("rows"), (-revenue).alias("revenue")),
    )
    events = active.select(
        "listing_neighbourhood", month_start(F.col("scraped_date")).alias("month"), "listing_id", F.inline(ends)
    ).where(F.col("at").isNotNull())
    # per listing first: few rows each, however many listings a neighbourhood has
    of_listing = events.groupBy(*month, "listing_id", "at").agg(F.sum("rows").alias("rows"), F.sum("revenue").alias("revenue"))
    so_far = F.sum("rows").over(Window.partitionBy(*month, "listing_id").orderBy("at"))
    turned = (so_far > 0).cast("long") - (so_far - F.col("rows") > 0).cast("long")
    changes = (
        of_listing.withColumn("turned", turned)
        .groupBy(*month, "at")
        .agg(F.sum("turned").alias("active"), F.sum("revenue").alias("revenue"))
        .where("active <> 0 OR revenue <> 0")
    )
    in_order = Window.partitionBy(*month).orderBy("at")
    return changes.select(
        *month,
        F.col("at").alias("published_at"),
        (F.row_number().over(in_order) - 1).alias("revision"),
        F.sum("active").over(in_order).alias("active_listings"),
        F.sum("revenue").over(in_order).cast("decimal(38,2)").alias("revenue"),
    )
