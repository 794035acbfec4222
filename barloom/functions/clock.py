"""Date and time SQL expressions. They use epoch microseconds, so they are independent of the session time zone."""

from __future__ import annotations

import re

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# A timeframe is a case-insensitive unit letter followed by a count: M5, H4, D1.
TIMEFRAME_PATTERN = "[MHDmhd]0*[1-9][0-9]*"
UNIT_MINUTES = {"M": 1, "H": 60, "D": 1440}

# Inclusive UTC hour range of each trading session. Europe and the US overlap, and no session covers the late evening.
SESSION_HOURS = {"asia": (0, 6), "europe": (7, 14), "us": (13, 20)}

_LOCAL_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"


def floor_div(value: str, divisor: str | int) -> str:
    """Build an integer division that rounds down, including for negative values."""
    return f"(({value} - pmod({value}, {divisor})) div {divisor})"


def time_bucket(minutes: int, timestamp: str = "timestamp") -> str:
    """Return the timestamp's bucket index, using epoch-aligned buckets of width ``minutes``."""
    return floor_div(f"unix_micros({timestamp})", minutes * MINUTE_US)


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date_from_unix_date(CAST({floor_div(f'unix_micros({timestamp})', DAY_US)} AS INT))"


def utc_hour(timestamp: str) -> str:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return f"CAST(pmod(unix_micros({timestamp}), {DAY_US}) div {HOUR_US} AS INT)"


def utc_minute(timestamp: str) -> str:
    """Extract the UTC minute (0 to 59) from a timestamp."""
    return f"CAST(pmod(unix_micros({timestamp}), {HOUR_US}) div {MINUTE_US} AS INT)"


def in_session(timestamp: str, session: str) -> str:
    """Check whether the timestamp falls within the given trading session from ``SESSION_HOURS``."""
    first_hour, last_hour = SESSION_HOURS[session]
    return f"({utc_hour(timestamp)} >= {first_hour} AND {utc_hour(timestamp)} <= {last_hour})"


def timestamp_from_midnight(day: str, microseconds: str) -> str:
    """Return the timestamp ``microseconds`` after UTC midnight on the given date."""
    return f"timestamp_micros(unix_date({day}) * {DAY_US} + {microseconds})"


def bar_start(timestamp: str, step_us: str) -> str:
    """Floor a timestamp to its bar's start. Bars of up to a day align to UTC midnight, longer ones to the epoch."""
    epoch_us = f"unix_micros({timestamp})"
    return f"timestamp_micros({epoch_us} - pmod({epoch_us}, greatest({step_us}, {DAY_US})) % {step_us})"


def timeframe_minutes(timeframe: str) -> int:
    """Convert a timeframe such as ``M5`` or ``H4`` to minutes."""
    if not re.fullmatch(TIMEFRAME_PATTERN, timeframe):
        raise ValueError(
            f"unsupported timeframe {timeframe!r}: expected M, H or D and a positive count"
        )
    return UNIT_MINUTES[timeframe[0].upper()] * int(timeframe[1:])


def timeframe_us(timeframe: str) -> str:
    """Convert a timeframe column to a duration in microseconds."""
    unit_cases = " ".join(
        f"WHEN '{unit}' THEN {minutes * MINUTE_US}L"
        for unit, minutes in UNIT_MINUTES.items()
    )
    return f"(CASE upper(left({timeframe}, 1)) {unit_cases} END * try_cast(substring({timeframe}, 2) AS BIGINT))"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO datetime string, assuming UTC if it has no offset. Any other input yields null."""
    well_formed = rf"{text} RLIKE r'^ *{_LOCAL_DATETIME_PATTERN}(Z|[+-]\d\d:\d\d)? *\z'"
    trimmed = f"trim({text})"
    has_zone = f"endswith({trimmed}, 'Z') OR substring({trimmed}, -6, 1) IN ('+', '-')"
    return f"try_cast(IF({well_formed}, concat({trimmed}, IF({has_zone}, '', 'Z')), NULL) AS TIMESTAMP)"


def to_local_timestamp(timestamp: str, zone: str) -> str:
    """Convert a timestamp to local time in the given time zone, as a ``TIMESTAMP_NTZ``."""
    local_us = f"unix_micros(from_utc_timestamp({timestamp}, {zone}))"
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * {local_us})"


def format_zoned_timestamp(timestamp: str, zone: str) -> str:
    """Format a timestamp as local time with its UTC offset, omitting fractional seconds when they are zero."""
    fraction = f"pmod(unix_micros({timestamp}), 1000000)"
    offset = f"(unix_seconds(from_utc_timestamp({timestamp}, {zone})) - unix_seconds({timestamp}))"
    return f"""concat(
        left(CAST({to_local_timestamp(timestamp, zone)} AS STRING), 19),
        IF({fraction} = 0, '', concat('.', {zero_pad(fraction, 6)})),
        IF({offset} < 0, '-', '+'),
        {zero_pad(f"abs({offset}) div 3600", 2)}, ':', {zero_pad(f"abs({offset}) div 60 % 60", 2)},
        IF({offset} % 60 = 0, '', concat(':', {zero_pad(f"abs({offset}) % 60", 2)})))"""


def zero_pad(number: str, digits: int) -> str:
    """Format an integer as a string with leading zeros."""
    return f"lpad(CAST({number} AS STRING), {digits}, '0')"
