"""Price index of matched listings, and the price a listing's features suggest."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roost.functions.measures import month_start

#: What a model learns a price from: named kinds, and numbers taken by their logarithm.
KINDS = ["listing_neighbourhood", "property_type", "room_type", "host_is_superhost", "month"]
SIZES = ["accommodates", "number_of_reviews"]
SCORES = [f"review_scores_{of}" for of in ("rating", "accuracy", "cleanliness", "checkin", "communication", "value")]


def matched_price_index(silver: DataFrame) -> DataFrame:
    """Monthly price index per neighbourhood from listings priced in consecutive months.

    Only a listing's own price change moves the index, not a changing mix of listings. It is 100
    in a neighbourhood's first month and stays as it is in a month without matched listings.
    """
    priced = silver.where("has_availability AND price > 0 AND scraped_date IS NOT NULL")
    last = F.max(F.struct("scraped_date", "price"))
    monthly = priced.groupBy("listing_neighbourhood", "listing_id", month_start(F.col("scraped_date")).alias("month")).agg(
        last.getField("price").cast("double").alias("price")
    )
    before = Window.partitionBy("listing_neighbourhood", "listing_id").orderBy("month")
    matched = F.lag("month").over(before) == F.add_months("month", -1)
    changes = monthly.select(
        "listing_neighbourhood", "month", F.when(matched, F.ln("price") - F.ln(F.lag("price").over(before))).alias("change")
    )
    means = changes.groupBy("listing_neighbourhood", "month").agg(
        F.count("change").alias("matched_listings"), F.avg("change").alias("change")
    )
    so_far = F.sum(F.coalesce("change", F.lit(0.0))).over(Window.partitionBy("listing_neighbourhood").orderBy("month"))
    return means.select(
        "listing_neighbourhood",
        "month",
        "matched_listings",
        F.exp("change").alias("price_relative"),
        (100 * F.exp(so_far)).alias("price_index"),
    )


def listing_price_model(silver: DataFrame) -> DataFrame:
    """Every priced listing row with the price that its features suggest.

    A linear regression of the logarithm of the price, learned from four fifths of the listings;
    ``held_out`` marks the others. Kinds that were never seen in learning count as a kind of
    their own. If there is nothing to learn from, the expected price is 1.
    """
    priced = silver.where("has_availability AND price > 0")
    kinds = {c: F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in KINDS if c != "month"}
    month = F.coalesce(F.month("scraped_date").cast("string"), F.lit("none"))
    numbers = {c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in SIZES + SCORES}
    rows = priced.select(
        "listing_id",
        "scrape_id",
        "price",
        (F.pmod("listing_id", F.lit(5)) == 0).alias("held_out"),
        F.struct(*[value.alias(c) for c, value in (kinds | {"month": month} | numbers).items()]).alias("features"),
    ).select("listing_id", "scrape_id", "price", "held_out", "features.*")
    known = rows.where("NOT held_out").withColumn("log_price", F.ln(F.col("price").cast("double")))
    if known.isEmpty():
        return rows.select("listing_id", "scrape_id", "price", "held_out", F.lit(1.0).alias("expected_price"))
    names = [f"{c}_number" for c in KINDS]
    flags = [f"{c}_flags" for c in KINDS]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=KINDS, outputCols=names, handleInvalid="keep"),
            OneHotEncoder(inputCols=names, outputCols=flags, handleInvalid="keep"),
            VectorAssembler(inputCols=[*flags, *SIZES, *SCORES], outputCol="all_features"),
            LinearRegression(featuresCol="all_features", labelCol="log_price", predictionCol="expected", regParam=1e-4, solver="l-bfgs"),
        ]
    ).fit(known)
    expected = F.exp(F.greatest(F.least("expected", F.lit(50.0)), F.lit(-50.0)))  # finite for any features
    return model.transform(rows).select("listing_id", "scrape_id", "price", "held_out", expected.alias("expected_price"))


# ---------------------------------------------------------------- reference SQL

MATCHED_PRICE_INDEX_SQL = """
WITH prices AS (
  SELECT listing_neighbourhood, listing_id, date_trunc('month', scraped_date)::DATE AS month,
         arg_max(price, (scraped_date, price))::DOUBLE AS price
  FROM silver_listings WHERE has_availability AND price > 0 AND scraped_date IS NOT NULL GROUP BY ALL
),
means AS (
  SELECT p.listing_neighbourhood, p.month, count(q.price) AS matched_listings, avg(ln(p.price / q.price)) AS change
  FROM prices p LEFT JOIN prices q ON q.listing_neighbourhood = p.listing_neighbourhood AND q.listing_id = p.listing_id
       AND q.month = p.month - INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT listing_neighbourhood, month, matched_listings, exp(change) AS price_relative,
       100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY listing_neighbourhood ORDER BY month)) AS price_index
FROM means
"""
