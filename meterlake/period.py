"""Reporting periods defined as ranges of calendar months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from meterlake.functions.wallclock import midnight


@dataclass(frozen=True)
class Period:
    """An inclusive range of months within a single year."""

    year: int
    first_month: int = 1
    last_month: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.first_month <= self.last_month <= 12:
            raise ValueError(
                f"months {self.first_month} to {self.last_month} are not a period"
            )

    def __str__(self) -> str:
        return f"{self.year}:{self.first_month}-{self.last_month}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse ``2023:1-5`` (January to May), ``2023:2`` (February) or ``2023`` (full year)."""
        year, _, months = text.partition(":")
        first, _, last = (months or "1-12").partition("-")
        return cls(int(year), int(first), int(last or first))

    @property
    def start(self) -> date:
        """The first day of the period."""
        return date(self.year, self.first_month, 1)

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the period."""
        return date(self.year + self.last_month // 12, self.last_month % 12 + 1, 1)

    @property
    def days(self) -> list[date]:
        """All dates in the period, in ascending order."""
        return [self.start + timedelta(n) for n in range((self.end - self.start).days)]

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Build a date spine of ``pickup_date`` values so reports can include days with no trips."""
        offsets = spark.range(len(self.days), numPartitions=1)
        day = date_add(lit(self.start), col("id").cast("int"))
        return offsets.select(day.alias("pickup_date"))

    def covers_pickup(self) -> Column:
        """Return a predicate for pickups in the period, enabling Parquet row group skipping."""
        pickup = col("pickup_datetime")
        return (pickup >= midnight(self.start)) & (pickup < midnight(self.end))

    def covers_partition(self) -> Column:
        """Return a predicate for the period's year and months, enabling partition pruning."""
        in_months = col("month").between(self.first_month, self.last_month)
        return (col("year") == self.year) & in_months


ANALYSIS_PERIOD = Period(2023, 1, 5)
