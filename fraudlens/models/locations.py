"""Dictionary that maps raw locations to the codes a model was trained on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from fraudlens.frames import extend, materialize
from fraudlens.operators.skew import find_split_points, salted_left_join

MAX_BROADCAST_BYTES = 64 << 20
LOCATION_STATE = "CASE WHEN location IS NULL THEN 'missing' WHEN location_code IS NULL THEN 'unseen' ELSE 'known' END"


class Locations:
    """The full dictionary as a stored table of ``location`` and ``code``. Lookups use a join, so it can be any size."""

    def __init__(self, table: DataFrame):
        self.table = table
        (self._bytes,) = table.selectExpr(
            "coalesce(sum(32 + octet_length(location)), 0)"
        ).first()

    def recode(self, encoded: DataFrame, where: str = "true") -> DataFrame:
        """Add ``location_code`` (null if unseen) and use it as the location feature for rows matching ``where``."""
        df = encoded.drop("location_code")
        lookup = self.table.selectExpr("location", "code AS location_code")
        if self._bytes <= MAX_BROADCAST_BYTES:
            joined = df.join(broadcast(lookup), "location", "left")
        else:
            materialized = materialize(extend(df, _spread="xxhash64(*)"))
            joined = salted_left_join(
                materialized,
                lookup,
                find_split_points(materialized, ["location"], ["_spread"]),
            )
        feature = expr(f"IF({where}, float(location_code), features.location)")
        joined = joined.selectExpr(*df.columns, "location_code")
        return joined.withColumn(
            "features", col("features").withField("location", feature)
        )
