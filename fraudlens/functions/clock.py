"""UTC date and time helpers. They use epoch microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
FIRST_MONDAY = 4 * DAY

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

TimeRange = tuple[datetime | None, datetime | None]


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return (
        (moment if moment.tzinfo else moment.replace(tzinfo=UTC)) - EPOCH
    ) // timedelta(microseconds=1)


def to_timestamp_literal(moment: datetime) -> str:
    """Convert a datetime to a SQL timestamp literal."""
    return f"timestamp_micros({to_micros(moment)})"


def in_time_range(time: str, start: datetime | None, end: datetime | None) -> str:
    """Build the predicate ``start <= time < end``. A bound of ``None`` leaves that side unbounded."""
    conditions = [
        f"{time} {op} {to_timestamp_literal(bound)}"
        for op, bound in ((">=", start), ("<", end))
        if bound
    ]
    return " AND ".join(conditions) or "true"


def expand_to_full_periods(
    start: datetime | None, end: datetime | None, period_micros: int
) -> TimeRange:
    """Expand a time range to full hours, days or weeks so that reports never cover a partial period."""

    def distance_to_boundary(moment: datetime, direction: int) -> timedelta:
        return timedelta(
            microseconds=direction * (to_micros(moment) - FIRST_MONDAY) % period_micros
        )

    return start and start - distance_to_boundary(
        start, 1
    ), end and end + distance_to_boundary(end, -1)


def floor_div(dividend: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({dividend} - pmod({dividend}, {divisor}L)) div {divisor}L)"


def period_index(time: str, period_micros: int) -> str:
    """Return the index, counted from the epoch, of the period containing a timestamp."""
    return floor_div(f"unix_micros({time})", period_micros)


def period_start(index: str, period_micros: int) -> str:
    """Return the start timestamp of the period with the given index."""
    return f"timestamp_micros(({index}) * {period_micros}L)"


def truncate(time: str, period_micros: int) -> str:
    """Truncate a timestamp to the start of its period."""
    return period_start(period_index(time, period_micros), period_micros)


def epoch_day_to_date(epoch_day: str) -> str:
    """Convert days since the epoch to a date."""
    return f"date_from_unix_date(int({epoch_day}))"


def period_start_timestamp(period: str, data_type: str) -> str:
    """Return a period's start timestamp. Dates are converted to midnight UTC; timestamps are returned unchanged."""
    return period_start(f"unix_date({period})", DAY) if data_type == "date" else period


def utc_date(time: str) -> str:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(period_index(time, DAY))


def week_start(time: str) -> str:
    """Return the Monday that starts the UTC week containing a timestamp."""
    return f"trunc({utc_date(time)}, 'week')"


def epoch_seconds(time: str) -> str:
    """Convert a timestamp to fractional epoch seconds as a double."""
    return f"(unix_micros({time}) / 1e6)"


def exact_epoch_seconds(time: str) -> str:
    """Convert a timestamp to epoch seconds as a decimal with microsecond precision."""
    return f"(CAST(unix_micros({time}) AS decimal(19, 0)) * 0.000001BD)"


def assume_utc(timestamp_ntz: str) -> str:
    """Interpret a timestamp without a time zone as UTC."""
    return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {timestamp_ntz}))"


_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_DATE_TIME = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE})?\z"


def iso_epoch_seconds(text: str) -> str:
    """Parse ``YYYY-MM-DD[T ]HH:MM:SS[.f][Z|+HH:MM]`` to epoch seconds, or null if invalid. The default zone is UTC."""
    local_time = rf"try_cast(regexp_extract({text}, r'\A.{{19}}(?:\.[0-9]{{1,6}})?', 0) AS timestamp_ntz)"
    offset_minutes = f"(int(substr({text}, -5, 2)) * 60 + int(substr({text}, -2)))"
    offset = f"CASE substr({text}, -6, 1) WHEN '+' THEN {offset_minutes} WHEN '-' THEN -{offset_minutes} ELSE 0 END"
    micros = f"unix_micros({assume_utc(local_time)}) - {offset} * {MINUTE}L"
    return f"IF({text} RLIKE r'{_DATE_TIME}', ({micros}) / 1e6, NULL)"
