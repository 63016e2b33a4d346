"""The JSON payload of a trip message: ``{"zone_id": 117, "timestamp": "2025-01-05 10:05:00"}``.

Nearly all payloads are laid out exactly like that. They are cut apart by position, which is several
times cheaper than starting a JSON parser. All others go through Spark's parser, made strict.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.functions.wallclock import TIME_PATTERN, format_message_time, parse_time

# The literal text before the zone ID, between the two values, and after the timestamp.
_HEAD = '{"zone_id": '
_MIDDLE = ', "timestamp": "'
_TAIL = '"}'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_payload(zone_id: Column, timestamp: Column) -> Column:
    """Serialize a trip in the canonical format. ``to_json`` is avoided because it omits the spaces."""
    return F.concat(
        F.lit(_HEAD),
        zone_id.cast("string"),
        F.lit(_MIDDLE),
        format_message_time(timestamp),
        F.lit(_TAIL),
    )


def canonical_zone_width(payload: Column) -> Column:
    """Return the number of digits in the zone ID, or null if the payload is not canonical."""
    pattern = rf"\A\Q{_HEAD}\E[1-9]\d{{0,17}}+\Q{_MIDDLE}\E{TIME_PATTERN}\Q{_TAIL}\E\z"
    return F.when(payload.rlike(pattern), F.instr(payload, ",") - (len(_HEAD) + 1))


def parse_canonical_payload(
    payload: Column, zone_width: Column
) -> tuple[Column, Column]:
    """Extract the zone ID and timestamp from a canonical payload. An invalid timestamp becomes null."""
    payload_bytes = payload.cast("binary")
    zone_id = F.substring(payload_bytes, len(_HEAD) + 1, zone_width)
    timestamp_width = (
        F.octet_length(payload) - zone_width - len(_HEAD + _MIDDLE + _TAIL)
    )
    timestamp = F.substring(
        payload_bytes, zone_width + (len(_HEAD + _MIDDLE) + 1), timestamp_width
    )
    return zone_id.cast("string").try_cast("bigint"), timestamp.cast("string").try_cast(
        "timestamp_ntz"
    )


def parse_with_checksum(payload: Column) -> Column:
    """Parse the payload as the first element of a JSON array whose second element holds its checksum.

    ``from_json`` ignores content after the first value. Wrapping the payload exposes trailing content,
    which either breaks parsing or displaces the checksum element.
    """
    wrapped = F.concat(
        F.lit("["),
        payload,
        F.lit(',{"zone_id":'),
        _payload_checksum(payload),
        F.lit("}]"),
    )
    return F.from_json(
        wrapped,
        "array<struct<zone_id: string, timestamp: string>>",
        _STRICT_JSON_OPTIONS,
    )


def is_single_json_object(payload: Column, parsed: Column) -> Column:
    """Check that the checksum matches and the payload is a JSON object with no malformed strings."""
    checksum_matches = (F.size(parsed) == 2) & (
        F.get(parsed, 1)["zone_id"] == _payload_checksum(payload)
    )
    return (
        parsed.isNotNull() & checksum_matches & F.json_object_keys(payload).isNotNull()
    )


def extract_parsed_fields(parsed: Column) -> tuple[Column, Column]:
    """Return the zone ID and timestamp, each null if invalid. An ID is an optional minus and up to 18 digits."""
    fields = F.get(parsed, 0)
    zone_id = fields["zone_id"]
    return F.when(
        zone_id.rlike(r"\A-?\d{1,18}\z"), zone_id.try_cast("bigint")
    ), parse_time(fields["timestamp"])


def _payload_checksum(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")
