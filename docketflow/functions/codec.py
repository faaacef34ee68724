"""Decoding of stream record data: base64, then strict UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64 alphabet with optional trailing padding; any other
# character (white space included) makes the data undecodable.
BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}$"


def decode_base64(data: Column) -> Column:
    """Decoded bytes, or null when ``data`` is not valid base64."""
    body = F.regexp_replace(data, "=", "")
    valid = data.rlike(BASE64_TEXT) & (F.length(body) % 4 != 1)
    return F.when(valid, F.try_to_binary(data, F.lit("base64")))


def decode_utf8(raw: Column) -> Column:
    """Text for bytes that are valid UTF-8, else null."""
    return F.try_validate_utf8(raw.cast("string"))
