"""Column-level building blocks: local time from epoch millis, text splitting, hashing and record classes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.schemas import PHONE_LENGTH

_EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_datetime(epoch_ms: str | Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of an epoch-millisecond instant, as ``timestamp_ntz``.

    The result does not depend on the session time zone, so reports come out the same on every cluster.
    """
    utc_wall = F.timestamp_add("MILLISECOND", _col(epoch_ms), F.lit(_EPOCH).cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_date(epoch_ms: str | Column, tz: str) -> Column:
    """``yyyy-MM-dd`` of an epoch-millisecond instant in ``tz``; null for null."""
    return F.date_format(local_datetime(epoch_ms, tz), "yyyy-MM-dd")


def local_time(epoch_ms: str | Column, tz: str) -> Column:
    """``HH:mm:ss`` of an epoch-millisecond instant in ``tz``; null for null."""
    return F.date_format(local_datetime(epoch_ms, tz), "HH:mm:ss")


def local_hour(epoch_ms: str | Column, tz: str) -> Column:
    """Two-digit hour of day (``HH``) of an epoch-millisecond instant in ``tz``; null for null."""
    return F.date_format(local_datetime(epoch_ms, tz), "HH")


def split_keep(text: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping every empty field, trailing ones included."""
    return F.split(_col(text), re.escape(sep), -1)


def split_drop_trailing(text: str | Column, sep: str) -> Column:
    """Split on a literal separator the way ``java.lang.String.split`` does.

    Inner and leading empty fields stay, trailing empty fields are dropped; text without the separator is one
    field (so the empty string gives one empty field), and text made only of separators gives no fields.
    """
    c = _col(text)
    pattern = re.escape(sep)
    stripped = F.regexp_replace(c, f"(?:{pattern})+$", "")
    return (
        F.when(c.contains(sep) & (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def sha256_hex(text: str | Column, charset: str = "UTF-8") -> Column:
    """Lower-case hex SHA-256 of the text's bytes in ``charset`` (unsalted).

    Charsets other than UTF-8 need ``spark.sql.legacy.javaCharsets`` on the session.
    """
    c = _col(text)
    if charset.upper().replace("-", "") == "UTF8":
        return F.sha2(c, 256)
    return F.sha2(F.encode(c, charset), 256)


def strip_phone_prefix(phone: str | Column, length: int = PHONE_LENGTH) -> Column:
    """Drop the first two characters of a phone longer than ``length``, whatever they are (a country prefix)."""
    c = _col(phone)
    return F.when(F.length(c) > length, c.substr(F.lit(3), F.length(c))).otherwise(c)


def nonblank(c: str | Column) -> Column:
    """True when a string is non-null and not empty (a space counts as content)."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0)


def classify_record(value: str | Column) -> Column:
    """Class of a comma record: 3 fields is ``report_ab``; 4 fields starting with ``1`` is ``report_bc``.

    Anything else, a null record included, is ``report_error``. Fields are split keeping trailing empties and
    compared without trimming.
    """
    fields = split_keep(value, ",")
    n = F.size(fields)
    return (
        F.when(_col(value).isNull(), F.lit("report_error"))
        .when(n == 3, F.lit("report_ab"))
        .when((n == 4) & (F.get(fields, 0) == "1"), F.lit("report_bc"))
        .otherwise(F.lit("report_error"))
    )
