"""UTC date ranges, used as pushdown filters and as date spines for filling missing dates."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, as_utc, epoch_seconds, instant


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The date range {self.first} to {self.last} holds no date"
            )

    @classmethod
    def last_days(cls, as_of: datetime, days: int) -> Self:
        """Return the range of `days` dates ending on the UTC date of `as_of`."""
        today = as_utc(as_of).date()
        return cls(today - timedelta(days=days - 1), today)

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )

    def holds_date(self, column: str) -> Column:
        """Return a predicate that tests whether a date column is in the range."""
        return F.col(column).between(self.first, self.last)

    def holds_time(self, column: str) -> Column:
        """Return a predicate that tests whether a timestamp column is in the range."""
        return F.col(column).between(*map(instant, self._moments()))

    def holds_epoch(self, column: str) -> Column:
        """Return a predicate that tests whether an epoch-seconds column is in the range."""
        return F.col(column).between(*map(epoch_seconds, self._moments()))

    def spine(self, spark: SparkSession, column: str) -> DataFrame:
        """Build a date spine with one row per date."""
        return spark.tvf.explode(F.sequence(F.lit(self.first), F.lit(self.last))).toDF(
            column
        )

    def fill(self, column: str, *count_dfs: DataFrame) -> DataFrame:
        """Left join per-date counts onto the date spine, filling missing counts with zero."""
        joined = self.spine(count_dfs[0].sparkSession, column)
        for count_df in count_dfs:
            joined = joined.join(count_df, column, "left")
        return joined.fillna(0)

    def _moments(self) -> tuple[datetime, datetime]:
        start = datetime.combine(self.first, time.min, UTC)
        return start, datetime.combine(self.last, time.max, UTC)


def date_predicate(
    days: Iterable[date | str], date_column: str, epoch_column: str
) -> Column:
    """Return a predicate that matches rows on any of the given days.

    Days may be strings, to allow years outside Python's date range. The date filter prunes
    partitions, and the epoch-seconds filter skips row groups.
    """
    date_literals = [F.lit(str(day)).cast("date") for day in days]
    if not date_literals:
        return F.lit(False)
    epoch_days = F.array(*[F.unix_date(day).cast("bigint") for day in date_literals])
    start = F.array_min(epoch_days) * DAY
    end = (F.array_max(epoch_days) + 1) * DAY - 1
    return F.col(date_column).isin(date_literals) & F.col(epoch_column).between(
        start, end
    )
