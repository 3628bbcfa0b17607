"""Column expressions for the header fields of a raw game: event, date and time."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

from plymill.functions.common import first_match, is_full_match

# Accepted raw spellings of each speed class. Leading and trailing whitespace is significant.
EVENT_SPELLINGS: Mapping[str, tuple[str, ...]] = MappingProxyType(
    {
        "Classical": (
            " Classical ",
            "Classical ",
            " Classical tournament ",
            " Correspondence ",
        ),
        "Blitz": (" Blitz ", "Blitz ", " Blitz tournament ", "Blitz tournament "),
        "Bullet": (" Bullet ", "Bullet ", " Bullet tournament "),
    }
)

DATE_FORMAT = "yyyy.MM.dd"


def event_class(
    event: Column, spellings: Mapping[str, tuple[str, ...]] = EVENT_SPELLINGS
) -> Column:
    """Map a raw event to its speed class, or null for an unknown spelling."""
    return first_match(
        (event.isin(*variants), name) for name, variants in spellings.items()
    )


def is_tournament(event: Column) -> Column:
    return event.contains("tournament")


def played_on(utcdate: Column, date_format: str = DATE_FORMAT) -> Column:
    """Parse the date, returning null unless it is valid and matches ``date_format`` exactly."""
    parsed = F.try_to_date(utcdate, date_format)
    is_valid = (F.date_format(parsed, date_format) == utcdate) & F.year(parsed).between(
        1, 9999
    )
    return F.when(is_valid, parsed)


def start_hour(utctime: Column) -> Column:
    """Extract the hour, returning null unless the time matches ``HH:mm:ss`` exactly."""
    is_valid = is_full_match(utctime, "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")
    return F.when(is_valid, F.substring(utctime, 1, 2).try_cast("int"))
