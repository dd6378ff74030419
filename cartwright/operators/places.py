"""Places: the sellers nearest to customers, and one name for each city."""

from __future__ import annotations

from functools import reduce
from unicodedata import category, normalize

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.geo import EARTH_RADIUS_KM, great_circle_km
from cartwright.operators.components import connected_components
from cartwright.operators.marts import zip_places
from cartwright.session import work_folder

FIRST_RING_KM = 25.0
WIDER = 4

# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _cells(side: float, around: int) -> Column:
    """The cells of a cubic grid that a place on the unit sphere lies in, or lies beside if ``around`` is 1."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = [F.floor(axis / side) for axis in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]
    steps = range(-around, around + 1)
    return F.array(*[F.struct((axes[0] + x).alias("x"), (axes[1] + y).alias("y"), (axes[2] + z).alias("z"))
                     for x in steps for y in steps for z in steps])


def nearest_sellers(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sellers closest to each customer zip code prefix, however far away.

    Places are points in space, sorted into the cells of a grid, so neither the date line nor the
    poles are edges.  Each prefix looks at its cell and those around it.  If it finds ``k`` sellers
    no further than a cell is wide, no other can be closer; if not, it looks again in a grid of four times
    the width.  Of the sellers at one prefix only the first ``k`` can matter.
    """
    spark, folder = customers.sparkSession, work_folder(customers.sparkSession, "nearest-sellers")
    zip_places(geolocation).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    at_zip = Window.partitionBy("zip").orderBy("seller_id")
    (sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip"))
     .withColumn("number", F.row_number().over(at_zip)).where(F.col("number") <= k).drop("number")
     .join(places, "zip").select("seller_id", "lat", "lng").write.parquet(f"{folder}/sellers"))
    shops = spark.read.parquet(f"{folder}/sellers")
    waiting = customers.select(F.col("customer_zip_code_prefix").alias("zip")).distinct().join(places, "zip")

    by_distance = Window.partitionBy("zip").orderBy("km", "seller_id")
    found, ring_km, number = [], FIRST_RING_KM, 0
    while True:
        side = 2 * F.sin(F.lit(min(ring_km / EARTH_RADIUS_KM / 2, 1.5)))  # the straight line through the earth
        last = ring_km > 3.2 * EARTH_RADIUS_KM  # half way round: every seller is in reach
        own = waiting.select("zip", "lat", "lng", F.explode(_cells(side, 1)).alias("cell"))
        near = (own.join(shops.select("seller_id", F.col("lat").alias("shop_lat"), F.col("lng").alias("shop_lng"),
                                      F.explode(_cells(side, 0)).alias("cell")), "cell")
                .select("zip", "lat", "lng", "seller_id",
                        great_circle_km(F.col("lat"), F.col("lng"), F.col("shop_lat"), F.col("shop_lng")).alias("km"))
                .withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k))
        near.write.parquet(f"{folder}/ring-{number}")
        near = spark.read.parquet(f"{folder}/ring-{number}")
        if last:
            found.append(near)
            break
        settled = near.where((F.col("rank") == k) & (F.col("km") <= 0.999 * ring_km)).select("zip")
        found.append(near.join(settled, "zip", "left_semi"))
        waiting.join(settled, "zip", "left_anti").write.parquet(f"{folder}/waiting-{number}")
        waiting = spark.read.parquet(f"{folder}/waiting-{number}")
        if waiting.isEmpty():
            break
        ring_km, number = WIDER * ring_km, number + 1
    return reduce(DataFrame.unionByName, found).select(F.col("zip").alias("customer_zip_code_prefix"), "rank", "seller_id", "km")


def plain_form(name: str) -> str:
    """A city in lower case, without accents, with single blanks between its words."""
    letters = "".join(char for char in normalize("NFD", name.lower()) if category(char)[0] != "M")
    return " ".join(word for word in letters.translate(dict.fromkeys(WHITE_SPACE, " ")).split(" ") if word)


def _plain_forms(names: pd.Series) -> pd.Series:
    return names.map(plain_form)


def city_spellings(cities: DataFrame) -> DataFrame:
    """One name for all spellings of a city, from ``cities`` (state, city, zip).

    Spellings belong together if their plain forms are equal, or if these differ in one character
    and share a zip code prefix.  Forms that differ in one replaced character are equal once that
    place is left open; one with a character more gives the other when it is dropped.  So forms
    meet by these keys instead of in pairs.  The spelling with the most rows gives the name.
    """
    spark, folder = cities.sparkSession, work_folder(cities.sparkSession, "cities")
    counts = cities.groupBy("state", F.col("city").alias("spelling"), "zip").agg(F.count(F.lit(1)).alias("rows"))
    plain = F.pandas_udf(_plain_forms, "string")
    (counts.groupBy("state", "spelling").agg(F.sum("rows").alias("rows"), F.collect_set("zip").alias("zips"))
     .withColumn("form", F.struct("state", plain("spelling").alias("plain"))).write.parquet(folder))
    spellings = spark.read.parquet(folder)

    form, size = F.col("form.plain"), F.length("form.plain")
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))

    def key(open_at: Column, text: Column, whole: bool) -> Column:
        return F.struct(open_at.cast("int").alias("open_at"), text.alias("text"), F.lit(whole).alias("whole"))

    def without(at: Column) -> Column:
        return F.concat(F.substring(form, F.lit(1), at - 1), F.substring(form, at + 1, size))

    keys = F.concat(F.array(key(F.lit(0), form, True)), F.transform(places, lambda at: key(F.lit(0), without(at), False)),
                    F.transform(places, lambda at: key(at, without(at), True)))
    by_key = (spellings.select("form", F.explode("zips").alias("zip")).distinct()
              .select("form", "zip", F.explode(F.array_distinct(keys)).alias("key"))
              .select("form", "zip", "form.state", "key.open_at", "key.text", "key.whole"))
    # with nothing left open, forms with a character more meet the whole form; without one they have nothing in common
    hub = F.min(F.when(F.col("whole"), F.col("form"))).over(Window.partitionBy("state", "zip", "open_at", "text"))
    links = by_key.withColumn("hub", hub).where("hub IS NOT NULL AND hub <> form").select("form", "hub").distinct()
    cities = connected_components(links).withColumnsRenamed({"node": "form", "root": "city_form"})
    named = spellings.join(cities, "form", "left").withColumn("city_form", F.coalesce("city_form", "form"))
    names = named.groupBy("city_form").agg(F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias("city"))
    return named.join(names, "city_form").select("state", "spelling", "city", "rows")
