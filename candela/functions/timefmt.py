"""Wall-clock time helpers.

Candle times are local wall-clock values with no offset (``timestamp_ntz``).
Conversions here never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Tehran"
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

_WALL_CLOCK_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_EPOCH_WALL = "1970-01-01 00:00:00"


def epoch_to_local(epoch_s: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch seconds (UTC) as a zone-less wall-clock timestamp in ``zone``.

    The seconds are added to a zone-less 1970-01-01 (the UTC wall clock),
    then converted from UTC to the zone by its IANA rules.
    """
    utc_wall = F.timestamp_add("SECOND", epoch_s, F.lit(_EPOCH_WALL).cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def epoch_to_local_text(epoch_s: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock text in ``zone``."""
    return F.date_format(epoch_to_local(epoch_s, zone), WALL_CLOCK_FORMAT)


def parse_wall_clock(text: Column) -> Column:
    """Text of exactly ``yyyy-MM-dd HH:mm:ss`` naming a real date and time.

    Anything else (other layouts, Feb 30, hour 24, second 60) gives NULL.
    """
    return F.when(text.rlike(_WALL_CLOCK_TEXT), text.try_cast("timestamp_ntz"))


def _offset_seconds_at(utc_wall: Column, zone: str) -> Column:
    """UTC offset (seconds) of ``zone`` at the instant given as UTC wall clock."""
    return F.timestamp_diff("SECOND", utc_wall,
                           F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))


def is_repeated_wall_clock(local: Column, zone: str = DEFAULT_ZONE) -> Column:
    """True when the wall-clock time occurs twice in ``zone`` (the clock fell back).

    Take the zone's offsets well before and well after the time (18 hours
    either side, wider than any UTC offset). Each offset gives one candidate
    instant, ``local - offset``. The time is repeated exactly when the two
    offsets differ and both candidates render back as the same wall-clock time.
    Offset changes are weeks apart, so at most one lies in that span.
    """
    off_before = _offset_seconds_at(F.timestamp_add("HOUR", F.lit(-18), local), zone)
    off_after = _offset_seconds_at(F.timestamp_add("HOUR", F.lit(18), local), zone)
    cand_before = F.timestamp_add("SECOND", -off_before, local)
    cand_after = F.timestamp_add("SECOND", -off_after, local)
    back_before = F.convert_timezone(F.lit("UTC"), F.lit(zone), cand_before)
    back_after = F.convert_timezone(F.lit("UTC"), F.lit(zone), cand_after)
    return F.coalesce((off_before != off_after) & (back_before == local) & (back_after == local),
                      F.lit(False))
