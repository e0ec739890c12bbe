"""Event-time parsing for the mixed formats found in exported documents.

Accepted forms, each read as a UTC instant:

* ``iso_z``       - ``yyyy-MM-ddTHH:mm:ss[.fraction]Z``
* ``iso_offset``  - the same with ``+hh:mm`` or ``-hh:mm``
* ``us_slash``    - ``MM/dd/yyyy HH:mm:ss`` (month first, UTC)
* ``space``       - ``yyyy-MM-dd HH:mm:ss`` (UTC)
* ``date_object`` - an exported native date ``{"$date": "<iso_z>"}``

Anything else (a bare time of day, empty or junk text, impossible dates, a
missing key) is ``invalid`` and parses to null.  Every value is rewritten to an
ISO string with an explicit zone before the cast, so the result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}$"
US_SLASH = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_OBJECT = r'^\{"\$date":'

_MAP = T.MapType(T.StringType(), T.StringType())


def _date_object_text(raw: Column) -> Column:
    inner = F.from_json(raw, _MAP)
    return F.when((F.size(inner) == 1) & inner.getItem("$date").rlike(ISO_Z), inner.getItem("$date"))


def _candidate(raw: Column) -> Column:
    """ISO text with an explicit zone for ``raw``, or null when no form matches."""
    return (
        F.when(raw.rlike(ISO_Z) | raw.rlike(ISO_OFFSET), raw)
        .when(raw.rlike(SPACE), F.concat(F.translate(raw, " ", "T"), F.lit("Z")))
        .when(
            raw.rlike(US_SLASH),
            F.concat(
                F.substring(raw, 7, 4), F.lit("-"), F.substring(raw, 1, 2), F.lit("-"),
                F.substring(raw, 4, 2), F.lit("T"), F.substring(raw, 12, 8), F.lit("Z"),
            ),
        )
        .when(raw.startswith('{"$date":'), _date_object_text(raw))
    )


def parse_event_time(raw: Column) -> Column:
    """UTC instant of ``raw`` (microsecond precision), null when unreadable."""
    return _candidate(raw).try_cast(T.TimestampType())


def event_time_format(raw: Column) -> Column:
    """Name of the form of ``raw``: one of the five accepted forms or ``invalid``."""
    parsed = parse_event_time(raw)
    kind = (
        F.when(raw.rlike(ISO_Z), "iso_z")
        .when(raw.rlike(ISO_OFFSET), "iso_offset")
        .when(raw.rlike(US_SLASH), "us_slash")
        .when(raw.rlike(SPACE), "space")
        .when(raw.startswith('{"$date":'), "date_object")
    )
    return F.when(parsed.isNotNull(), kind).otherwise(F.lit("invalid"))
