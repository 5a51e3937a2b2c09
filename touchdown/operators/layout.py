"""Tables stored by place, so that a search around an airport opens few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.functions.geodesy import valid_position
from touchdown.operators.tracks import GRID_DEGREES, airport_cells, airport_points, near_airports
from touchdown.schemas import APPROACH_RADIUS_KM

#: Rows of a stored file; and the files of a smaller table, with their least rows.
FILE_ROWS, FILES, LEAST_ROWS = 1_000_000, 128, 500


def place_key(latitude: str, longitude: str) -> Column:
    """Place on a Z-shaped curve through a grid of 2^16 by 2^16 cells: the bits of
    row and column by turns.  Near places mostly have near keys; null without a
    valid position."""

    def spaced(share: Column) -> Column:
        bits = F.floor(share * 65535).cast("bigint")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask).cast("bigint"))
        return bits

    row, column = spaced((F.col(latitude) + 90) / 180), spaced((F.col(longitude) + 180) / 360)
    return F.when(valid_position(latitude, longitude), F.shiftleft(row, 1).bitwiseOR(column))


def by_place(rows: DataFrame, count: int) -> DataFrame:
    """``count`` rows dealt and sorted by place, for files that each hold near places."""
    files = max(min(FILES, count // LEAST_ROWS + 1), count // FILE_ROWS)
    key = place_key("latitude", "longitude")
    return rows.repartitionByRange(files, key).sortWithinPartitions(key)


def search_costs(stored: DataFrame, airports: DataFrame, radius_km: float = APPROACH_RADIUS_KM) -> DataFrame:
    """Per airport: the stored rows, those within the radius (rows_near), and all
    rows of the files that a search for these has to open (rows_read), as the
    files' smallest and largest coordinates do not rule them out.

    Files meet airports by grid cell, so none is compared with every airport."""
    # Some readers count NaN as no value, others as the largest; either way it rules nothing in.
    lat, lon = (F.nanvl(c, F.lit(None).cast("double")) for c in ("latitude", "longitude"))
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(lat).alias("south"), F.max(lat).alias("north"), F.min(lon).alias("west"), F.max(lon).alias("east")
    )
    cells = lambda low, high, least, most: F.sequence(*(F.floor(F.greatest(F.lit(least), F.least(F.lit(most), F.col(c))) / GRID_DEGREES) for c in (low, high)))
    spread = files.withColumn("cell_y", F.explode(cells("south", "north", -90.0, 90.0))).withColumn("cell_x", F.explode(cells("west", "east", -180.0, 180.0)))
    spread = spread.withColumn("cell_x", F.pmod("cell_x", F.lit(int(360 / GRID_DEGREES))))
    points = airport_points(airports)
    opened = spread.join(airport_cells(points, radius_km), ["cell_y", "cell_x"]).select(
        "airport", "file", "rows", "south", "north", "west", "east", "airport_latitude", "airport_longitude", "airport_dlat", "airport_dlon"
    ).distinct()
    beside = lambda turn: (F.col("airport_longitude") + turn).between(F.col("west") - F.col("airport_dlon"), F.col("east") + F.col("airport_dlon"))
    reached = F.col("airport_latitude").between(F.col("south") - F.col("airport_dlat"), F.col("north") + F.col("airport_dlat"))
    read = opened.where(reached & (beside(0) | beside(360) | beside(-360))).groupBy("airport").agg(F.sum("rows").alias("rows_read"))
    near = near_airports(stored.select("latitude", "longitude"), points, radius_km).groupBy("airport").agg(F.count(F.lit(1)).alias("rows_near"))
    total = stored.agg(F.count(F.lit(1)).alias("n")).scalar()
    found = airports.select("airport").join(near, "airport", "left").join(read, "airport", "left").fillna(0)
    return found.select("airport", total.alias("stored_rows"), "rows_near", "rows_read")
