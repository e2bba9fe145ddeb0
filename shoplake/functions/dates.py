"""Date expressions: lenient parsing of text dates and calendar helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading date with a four-digit year and one- or two-digit month and day. Text after it is ignored.
YMD_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}(?!\d)"
DMY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?!\d)"


def parse_date(col: Column | str) -> Column:
    """Read a text date written as y-M-d or d/M/y, after trimming spaces.

    Accepts `2024-03-05`, `2024-3-5`, `05/03/2024`, `5/3/2024` and any of them
    followed by a time (`2024-03-05 10:00:00`, `2024-03-05T09:30:00Z`).
    Impossible dates (`31/02/2023`), two-digit years (`05/03/24`),
    month-first dates that do not fit day/month (`03/25/2024`) and other text
    give NULL. It never raises, whatever the ANSI setting.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    year_first = F.regexp_replace(text, DMY_PATTERN, "$3-$2-$1")
    return F.regexp_extract(year_first, YMD_PATTERN, 0).try_cast("date")


def period_start(col: Column | str, unit: str) -> Column:
    """First day of the date's month (`unit="month"`) or year (`unit="year"`), as a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, unit)


def day_of_week(col: Column | str) -> Column:
    """Weekday number with Sunday 0, Monday 1, through Saturday 6."""
    return (F.dayofweek(F.col(col) if isinstance(col, str) else col) - 1).cast("int")


def month_date(year: Column | str, month: Column | str) -> Column:
    """The first day of a year and month given as integers."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(y, m, F.lit(1))


def epoch_day(col: Column | str) -> Column:
    """Days from 1970-01-01 to the date, as a long; used for range window frames."""
    return F.unix_date(F.col(col) if isinstance(col, str) else col).cast("long")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(micros_per_day)).cast("int"))
