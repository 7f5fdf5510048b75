"""Labels computed from values by first-match rules (CASE chains)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_of_day(hour: Column) -> Column:
    """'Morning' for hours 0 to 11, 'Afternoon' 12 to 17, 'Evening' 18 to 23."""
    return (F.when(hour.between(0, 11), "Morning")
            .when(hour.between(12, 17), "Afternoon")
            .when(hour.between(18, 23), "Evening"))


def duration_band(duration: Column) -> Column:
    """'Extra Short' up to 3, 'Short' 4 to 6, 'Long' 7 to 10, otherwise (NULL
    included) 'Extra Long'."""
    return (F.when(duration <= 3, "Extra Short")
            .when(duration.between(4, 6), "Short")
            .when(duration.between(7, 10), "Long")
            .otherwise("Extra Long"))


def label_games(games: DataFrame, id_col: str = "id", start_col: str = "start",
                duration_col: str = "duration") -> DataFrame:
    """Each game with the part of day of its start and its duration band."""
    return games.select(F.col(id_col), part_of_day(F.hour(start_col)).alias("part_of_day"),
                        duration_band(F.col(duration_col)).alias("duration_band"))
