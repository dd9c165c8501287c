"""One marker per map tile at every zoom level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.categories import in_city
from reviewlens.operators.joins import join_dimension

FINEST = 18


def map_clusters(business: DataFrame, review: DataFrame, business_rows: int, city: str, finest: int = FINEST) -> DataFrame:
    """``(zoom, tile_x, tile_y, businesses, reviews, latitude, longitude)`` of the city's businesses.

    Tiles are those of web maps (Mercator). Businesses are grouped by their
    tile at the ``finest`` zoom once; a tile of a coarser zoom is the sum of
    the tiles inside it, whose numbers begin with the same bits. Businesses
    without a usable position are left out; one without reviews counts.
    ``business_rows`` bounds the businesses.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    placed = business.where(in_city("city", city) & latitude.between(-85, 85) & (longitude >= -180) & (longitude < 180))
    places = placed.select("business_id", "latitude", "longitude")
    reviews = join_dimension(review.select("review_id", "business_id"), places.select("business_id"), "business_id", business_rows, "left_semi", F.xxhash64("review_id"))
    counts = reviews.dropDuplicates(["review_id"]).groupBy("business_id").agg(F.count("*").alias("reviews"))

    angle = F.radians("latitude")
    x = F.floor(F.lit(2**finest) * ((longitude + 180) / 360))
    y = F.floor(F.lit(2**finest) * ((1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2))
    tiles = places.join(counts, "business_id", "left").groupBy(x.alias("x"), y.alias("y")).agg(
        F.count("*").alias("businesses"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"), F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude")
    )
    zoomed = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(finest))))
    inside = [F.expr(f"CAST(shiftright({axis}, {finest} - zoom) AS INT)").alias(f"tile_{axis}") for axis in "xy"]
    means = [(F.sum(c) / F.sum("businesses")).alias(c) for c in ("latitude", "longitude")]
    return zoomed.groupBy("zoom", *inside).agg(F.sum("businesses").alias("businesses"), F.sum("reviews").alias("reviews"), *means)
