"""Row-by-row Python reference implementations of logic that cannot be expressed in SQL."""

import io
import json
import math
import re
import statistics
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

MONTH_NAMES = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def deduplicate_messages(messages: Iterable[dict]) -> list[dict]:
    return list(
        {(m["topic"], m["partition_no"], m["msg_offset"]): m for m in messages}.values()
    )


def parse_sensor_reading(value: bytes | None) -> tuple | None:
    """Parse a sensor message into (id, timestamp, temperature), or return None if invalid."""
    if value is None or not value.isascii() or value.count(b",") != 2:
        return None
    fields = [field.strip(" ") for field in value.decode().split(",")]
    fields = [f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]
    patterns = [r"-?\d+", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", r"-?\d{1,3}(\.\d\d?)?"]
    if not all(map(re.fullmatch, patterns, fields)):
        return None
    try:
        timestamp = datetime(*map(int, re.findall(r"\d+", fields[1])), tzinfo=UTC)
    except ValueError:
        return None
    if not (1970 <= timestamp.year <= 2105 and -(2**31) <= int(fields[0]) < 2**31):
        return None
    return int(fields[0]), timestamp, Decimal(fields[2]).quantize(Decimal("0.01")) + 0


def csv_fields(line: str) -> list[str] | None:
    """Split a CSV line into fields character by character. Return None if quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char != '"' and state != "closed":
            fields[-1] += char
            state = "bare"
        else:
            return None
    return None if state == "quoted" else fields


def encode_avro_long(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode_avro_message(schema_id: int, *values: int | str | bytes) -> bytes:
    parts = [b"\0", schema_id.to_bytes(4)]
    for value in values:
        raw = value.encode() if isinstance(value, str) else value
        parts.append(
            encode_avro_long(raw)
            if isinstance(raw, int)
            else encode_avro_long(len(raw)) + raw
        )
    return b"".join(parts)


def _read_avro(stream: io.BytesIO, avro_type: str | list) -> object:
    if avro_type == "null":
        return None
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = stream.read(1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            break
    number = (zigzag >> 1) ^ -(zigzag & 1)
    if byte >= 0x80 or zigzag >= 2 ** (32 if avro_type == "int" else 64):
        raise ValueError("the number is too long")
    if avro_type in ("long", "int"):
        return number
    if isinstance(avro_type, list):
        if number not in (0, 1):
            raise ValueError("no such branch")
        return _read_avro(stream, avro_type[number])
    if number < 0 or len(content := stream.read(number)) < number:
        raise ValueError("the length is wrong")
    return content.decode() if avro_type == "string" else content


def decode_avro_record(
    value: bytes | None, schemas: Mapping[int, Mapping]
) -> dict | None:
    """Decode an Avro message with a schema ID header, or return None if invalid."""
    if value is None or len(value) < 5 or int.from_bytes(value[:5]) not in schemas:
        return None
    stream = io.BytesIO(value[5:])
    try:
        fields = schemas[int.from_bytes(value[:5])]["fields"]
        record = {field["name"]: _read_avro(stream, field["type"]) for field in fields}
    except ValueError:
        return None
    return None if stream.read() else record


def parse_json_object(line: str) -> dict | None:
    """Parse a line as exactly one standards-compliant JSON object, or return None."""
    try:
        parsed = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _is_bigint(value: object) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def parse_document(line: str) -> tuple | None:
    """Parse a JSON document into (id, org, filter), or return None if invalid."""
    if (fields := parse_json_object(line)) is None:
        return None
    texts = (fields.get(name) for name in ("org", "filter"))
    doc_id = fields["id"] if _is_bigint(fields.get("id")) else 0
    return doc_id, *(text if isinstance(text, str) else "" for text in texts)


def parse_counters(line: str) -> dict[str, int]:
    text = line.replace("'", '"')
    pairs = json.loads(text, object_pairs_hook=list) if parse_json_object(text) else []
    return dict(pairs) if all(_is_bigint(value) for _, value in pairs) else {}


def parse_mixed_timestamp(text: str, month_first: bool) -> datetime | None:
    slash_pattern = (
        r"(?P<m>\d\d)/(?P<d>\d\d)" if month_first else r"(?P<d>\d\d)/(?P<m>\d\d)"
    )
    date_patterns = [
        r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)",
        r"(?P<y>\d{4})/(?P<m>\d\d)/(?P<d>\d\d)",
        r"(?P<d>\d\d) (?P<m>[A-Za-z]{3}) (?P<y>\d{4})",
        slash_pattern + r"/(?P<y>\d{4})",
    ]
    time_pattern = r"([ T](?P<time>\d\d:\d\d(:\d\d)?)(Z|(?P<sign>[+-])(?P<zh>\d\d):(?P<zm>[0-5]\d))?)?"
    match = next(
        filter(
            None,
            (re.fullmatch(p + time_pattern, text, re.ASCII) for p in date_patterns),
        ),
        None,
    )
    if not match or not 1970 <= int(match["y"]) <= 2105:
        return None
    offset = timedelta(hours=int(match["zh"] or 0), minutes=int(match["zm"] or 0))
    if offset > timedelta(hours=18):
        return None
    zone = timezone(-offset if match["sign"] == "-" else offset)
    time_parts = map(int, (match["time"] or "0").split(":"))
    try:
        is_month_name = not match["m"].isdigit()
        month = (
            MONTH_NAMES.index(match["m"].lower()) + 1
            if is_month_name
            else int(match["m"])
        )
        return datetime(
            int(match["y"]), month, int(match["d"]), *time_parts, tzinfo=zone
        ).astimezone(UTC)
    except ValueError:
        return None


def render_sparkbar(points: Mapping[int, int], width: int) -> str:
    start = min(points)
    span = max(points) - min(points) + 1
    buckets = [[] for _ in range(min(width, span))]
    for x, y in points.items():
        buckets[(x - start) * len(buckets) // span].append(y)
    means = [Fraction(sum(bucket), len(bucket) or 1) for bucket in buckets]
    return "".join(
        chr(0x2581 + 7 * mean // max(means)) if mean > 0 else " " for mean in means
    )


def compute_latency_trends(
    query_log: Iterable[dict], start_date: date, limit: int
) -> list[tuple]:
    """Return the sorted rows of the latency trend report, excluding the sample query text."""
    durations = defaultdict(lambda: defaultdict(list))
    for row in query_log:
        is_service_user = row["user_name"] in (
            "monitoring-internal",
            "operator-internal",
        )
        if row["event_date"] >= start_date and not is_service_user:
            bucket = int(row["event_time"].timestamp()) // 600 * 600
            durations[row["normalized_query_hash"]][bucket].append(
                row["query_duration_ms"]
            )
    trends = []
    for query_hash, buckets in durations.items():
        call_counts = {x: len(latencies) for x, latencies in buckets.items()}
        p90 = {
            x: sorted(buckets[x])[math.ceil(Fraction(9, 10) * n) - 1]
            for x, n in call_counts.items()
        }
        if (median := float(statistics.median(p90.values()))) > 5:
            sparkbars = render_sparkbar(p90, 100), render_sparkbar(call_counts, 100)
            trends.append((query_hash, sum(call_counts.values()), median, *sparkbars))
    return sorted(trends, key=lambda trend: (-trend[1], trend[0]))[:limit]
