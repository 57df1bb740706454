"""What listings tell about the market: homes offered again, and comparable homes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.config import CLEANED_COLUMNS
from dwellstat.functions.parsing import parse_date

HOME_COLUMNS = tuple(c for c in CLEANED_COLUMNS if c not in ("date", "price_per_m2"))


def exact_day(date: str) -> Column:
    """The calendar day of a text like 2020-08-05 or 05/08/2020, else NULL."""
    return F.when(F.col(date).rlike(r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})\z"), parse_date(date))


def relisting_history(cleaned: DataFrame) -> DataFrame:
    """Homes listed on two or more days, with the first and last day and asking price.

    A home is all listings equal in every column but date and price; NULLs are equal.  Listings
    without an address or a readable date are left out.  ``offers`` counts distinct pairs
    of day and price; a day with several prices counts with its lowest.
    """
    dated = cleaned.select(*HOME_COLUMNS, exact_day("date").alias("day"), "price_per_m2")
    offers = dated.where("address is not null and day is not null").distinct()
    latest = F.min(F.struct(-F.unix_date("day"), "price_per_m2"))
    return offers.groupBy(*HOME_COLUMNS).agg(
        F.count(F.lit(1)).alias("offers"), F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.min(F.struct("day", "price_per_m2"))["price_per_m2"].alias("first_price"), latest["price_per_m2"].alias("last_price"),
    ).where("first_date < last_date")


PLACE_COLUMNS = ("district", "ward", "house_type")


def value_by_comparables(delivered: DataFrame, stored: DataFrame, nearest: int = 10) -> DataFrame:
    """``delivered`` with the count and median price of its comparables, and its own price over that median.

    Comparables are stored listings of the same district, ward and house type whose area is among
    the ``nearest`` ones, and all others as near as the last of those.  Without any, the count is 0
    and the rest NULL; a missing place equals nothing.

    Listings are counted per place, area and price first.  The nearest ones lie within ``nearest``
    distinct areas on either side, so each asked area meets a few rows, however many listings share it.
    """
    places = list(PLACE_COLUMNS)
    counted = stored.where(" and ".join(f"{c} is not null" for c in (*places, "area"))).groupBy(*places, "area", "price_per_m2").agg(F.count(F.lit(1)).alias("n"))
    areas = counted.groupBy(*places, "area").agg(F.sum("n").alias("n"))
    asked = delivered.select(*places, F.col("area").alias("own")).distinct().where("own is not null")

    # The number of stored areas up to each asked one says where it stands among them.
    place = Window.partitionBy(*places)
    numbered = areas.withColumn("at", F.row_number().over(place.orderBy("area")))
    both = areas.select(*places, "area", F.lit(1).alias("one")).unionByName(asked.select(*places, F.col("own").alias("area"), F.lit(0).alias("one")))
    upto = place.orderBy("area").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    standing = both.withColumn("upto", F.sum("one").over(upto)).where("one = 0").withColumnRenamed("area", "own")
    around = standing.select(*places, "own", F.explode(F.sequence(F.col("upto") - nearest + 1, F.col("upto") + nearest)).alias("at"))
    near = around.join(numbered, [*places, "at"]).withColumn("distance", F.abs(F.col("area") - F.col("own")))

    # An area counts while fewer than ``nearest`` listings are strictly nearer.
    closer = Window.partitionBy(*places, "own").orderBy("distance").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy(*places, "own", "distance")
    chosen = near.withColumn("nearer", F.sum("n").over(closer) - F.sum("n").over(same)).where(F.col("nearer") < nearest)
    priced = chosen.select(*places, "own", "area").join(counted, [*places, "area"])
    values = priced.groupBy(*places, "own").agg(F.sum("n").alias("comparables"), F.percentile("price_per_m2", 0.5, F.col("n")).alias("comparable_price"))
    found = delivered.join(values.withColumnRenamed("own", "area"), [*places, "area"], "left")
    return found.select(*delivered.columns, F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"), "comparable_price",
                        (F.col("price_per_m2") / F.col("comparable_price")).alias("price_ratio"))
