"""City data prepared for maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.sources.tables import read_table

CITY_BUBBLE_SQL = """
SELECT city_id, longitude, latitude,
       CASE WHEN population_total >= 1 THEN least(7.0::DOUBLE, greatest(3.0::DOUBLE, log10(population_total))) END
         AS log10_population,
       area_total_km2
FROM cities"""


def city_bubble_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bubble map of cities: position, area as size, and as colour the
    population's base-10 logarithm, limited to 3 to 7 (null without people)."""
    limited = F.least(F.lit(7.0), F.greatest(F.lit(3.0), F.log10("population_total")))
    return read_table(spark, source_dir, "cities").select(
        "city_id", "longitude", "latitude",
        F.when(F.col("population_total") >= 1, limited).alias("log10_population"), "area_total_km2")
