"""Column expressions for the time of an event.

Two readings of the time text exist and both matter:

* *Time parts* are cut out of the text as written, with no calendar check: weekday, month,
  day and hour of the first ``Www Mmm dd hh:mm:ss yyyy``-shaped run. ``Feb 30`` and hour ``99``
  are kept, which is how the histogram jobs have always counted. Never go through a timestamp
  parser here: it would drop those rows.
* *Event time* is a real timestamp, only for text that is exactly ``Www Mmm dd hh:mm:ss yyyy``
  with English abbreviations and a valid date and time. The weekday text is not checked
  against the date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday, month, day and hour of the first time-shaped run; ASCII letters and digits only.
TIME_PARTS_PATTERN = r"([A-Za-z]+) ([A-Za-z]+) (\d{2}) (\d{2}):\d{2}:\d{2} \d{4}"

# English abbreviations, in calendar order.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# The whole time text must have this shape to carry an event time.
EVENT_TIME_PATTERN = (
    r"\A(?:" + "|".join(WEEKDAYS) + ") (?:" + "|".join(MONTHS) + r") \d{2} \d{2}:\d{2}:\d{2} \d{4}\z"
)

# The four histogram categories and the time part each one counts, in report order.
TIME_CATEGORIES = (("Week Day", "weekday"), ("Month", "month"), ("Day", "day"), ("Hour", "hour"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_parts(time_text: Column | str) -> Column:
    """Struct ``(weekday, month, day, hour)`` of the first time-shaped run, or null.

    One regex pass finds the whole run; its groups are separated by single spaces and hold
    none, so splitting the run on ' ' gives the groups back without running the regex again.
    """
    run = F.regexp_extract(_col(time_text), TIME_PARTS_PATTERN, 0)
    pieces = F.split(run, " ")
    return F.when(
        run != F.lit(""),
        F.struct(
            F.try_element_at(pieces, F.lit(1)).alias("weekday"),
            F.try_element_at(pieces, F.lit(2)).alias("month"),
            F.try_element_at(pieces, F.lit(3)).alias("day"),
            F.substring(F.try_element_at(pieces, F.lit(4)), 1, 2).alias("hour"),
        ),
    )


def time_parts_of_run(run: Column) -> list[Column]:
    """``weekday, month, day, hour`` columns of a non-null time-shaped run."""
    pieces = F.split(run, " ")
    return [
        F.try_element_at(pieces, F.lit(1)).alias("weekday"),
        F.try_element_at(pieces, F.lit(2)).alias("month"),
        F.try_element_at(pieces, F.lit(3)).alias("day"),
        F.substring(F.try_element_at(pieces, F.lit(4)), 1, 2).alias("hour"),
    ]


def event_time(time_text: Column | str) -> Column:
    """``timestamp_ntz`` of a well-formed, real time text; null otherwise.

    The shape check pins every field to a fixed offset, so the fields are cut with
    ``substring``. ``try_make_timestamp_ntz`` rejects impossible dates and hours; it rolls
    second 60 over to the next minute, so seconds are checked before.
    """
    text = _col(time_text)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(text, 5, 3))
    seconds = F.substring(text, 18, 2)
    stamp = F.try_make_timestamp_ntz(
        F.substring(text, 21, 4).cast("int"),
        month.cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        seconds.cast("int"),
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN) & (seconds <= F.lit("59")), stamp)
