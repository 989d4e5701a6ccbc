"""Typed ingest of raw topic messages: JSON objects and delimited lines.

Each reader applies a fixed schema (never inferred), keeps the message
offset, and separates rows it cannot read into a quarantine with a reason,
so a bad message never fails the job and is never silently lost.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StructType, TimestampType

from streamkit.functions.text import INT_TEXT, NUMBER_TEXT, is_int_text, is_number_text, parse_long

# Field names of a traffic reading in the two producer styles: snake_case
# (action_time in seconds) and camelCase (actionTime in milliseconds).
# car and speed are spelled the same in both.
SNAKE_FIELDS = ["action_time", "monitor_id", "camera_id", "car", "speed", "road_id", "area_id"]
CAMEL_FIELDS = {"action_time": "actionTime", "monitor_id": "monitorId",
                "camera_id": "cameraId", "road_id": "roadId", "area_id": "areaId"}

# A field name and the bare number after it.  The match starts where the last one
# ended and passes over whole strings, so text inside a string is left alone.
JSON_NUMBER_FIELD = (
    r'\G((?:[^"]++|"(?:[^"\\]++|\\.)*+"(?!\s*:\s*-?[0-9]))*+"(?:[^"\\]++|\\.)*+"\s*:\s*)'
    r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])')


def json_object(value: Column) -> Column:
    """Parse a JSON object into a map from its top-level keys to their text.

    One parse gives everything ingest needs: the map is null for anything
    that is not a complete object (null, empty or truncated text, plain
    text, arrays, numbers, the literal ``null``); a key present with a JSON
    null maps to null; a string gives its unescaped content, a number its
    digits, a nested value its JSON text.  Numbers are read as text first
    because a typed read would turn a quoted number such as ``"65"`` into
    null, and are quoted first, which keeps 67.40 as it is written.  The
    message is parsed as the only element of an array, so text after the
    object, or a second object, makes it unreadable.
    """
    quoted = F.regexp_replace(value, JSON_NUMBER_FIELD, '$1"$2"')
    found = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<map<string,string>>",
                        {"allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def with_json_object(df: DataFrame, value: str = "value", name: str = "_j") -> DataFrame:
    """Add ``name``: the message parsed once by :func:`json_object`.

    The map comes out of a generator (exactly one row per message, a null
    map included) so that filters on fields read from it are not pushed
    below it, where each reference would parse the text again.
    """
    return df.select("*", F.explode(F.array(json_object(F.col(value)))).alias(name))


def has_key(obj: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(obj, F.lit(key)), F.lit(False))


def field(obj: Column, key: str) -> Column:
    return obj.getItem(key)


def number(text: Column) -> Column:
    """Number text as DOUBLE; anything else, "NaN" and "80d" included, is null."""
    return F.when(is_number_text(text), text.try_cast("double"))


def reading_field(obj: Column, name: str) -> Column:
    """Text of a reading's field in either field style; the snake_case key wins."""
    if name not in CAMEL_FIELDS:
        return field(obj, name)
    return F.when(has_key(obj, name), field(obj, name)).otherwise(field(obj, CAMEL_FIELDS[name]))


def message_format(value: Column) -> Column:
    """Classify a raw traffic message.

    ``null``; ``not_object`` (empty, truncated, plain text, JSON null, ...);
    ``snake`` when the object has ``action_time``; ``camel`` when it has
    ``actionTime`` only; ``no_time`` otherwise.
    """
    obj = json_object(value)
    return (F.when(value.isNull(), "null")
            .when(obj.isNull(), "not_object")
            .when(has_key(obj, "action_time"), "snake")
            .when(has_key(obj, "actionTime"), "camel")
            .otherwise("no_time"))


def parse_reading_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Decode JSON traffic messages in either field style, with a verdict per row.

    Adds the typed reading columns and ``_reason`` (null when the message
    is a valid reading).  Where both styles name a field, the snake_case
    key wins; ``actionTime`` milliseconds are floored to seconds.  Numbers
    may be JSON numbers or numeric text; a non-numeric speed becomes null.
    A message is valid when it is an object with a whole-number time and a
    non-null monitor id.
    """
    v = F.col(value)
    parsed = with_json_object(messages, value)
    obj = F.col("_j")

    time_text = reading_field(obj, "action_time")
    time_long = parse_long(time_text)
    seconds = F.when(has_key(obj, "action_time"), time_long).otherwise(
        (time_long - F.pmod(time_long, F.lit(1000))) / F.lit(1000)).cast("bigint")
    reason = (F.when(v.isNull(), "null_value")
              .when(obj.isNull(), "not_object")
              .when(time_text.isNull(), "no_time")
              .when(time_long.isNull(), "bad_time")
              .when(reading_field(obj, "monitor_id").isNull(), "no_monitor"))
    return parsed.select(
        *messages.columns,
        seconds.alias("action_time"),
        reading_field(obj, "monitor_id").alias("monitor_id"),
        reading_field(obj, "camera_id").alias("camera_id"),
        field(obj, "car").alias("car"),
        number(field(obj, "speed")).alias("speed"),
        reading_field(obj, "road_id").alias("road_id"),
        reading_field(obj, "area_id").alias("area_id"),
        reason.alias("_reason"))


def ingest_json_readings(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw traffic messages into (typed readings, quarantine).

    The readings keep ``msg_offset`` and the seven reading columns; the
    quarantine keeps ``msg_offset``, the raw ``value`` and ``reason``.
    """
    parsed = parse_reading_messages(messages)
    good = parsed.where(F.col("_reason").isNull()).select(
        "msg_offset", *SNAKE_FIELDS)
    bad = parsed.where(F.col("_reason").isNotNull()).select(
        "msg_offset", "value", F.col("_reason").alias("reason"))
    return good, bad


# --- generic typed ingest ----------------------------------------------------------


def _fields(schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


# A date, or a date and time, with nothing left out.
TIME_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
             r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z")


def _typed(text: Column, data_type: DataType) -> Column:
    """Text as a value of the type; null unless the whole text has the type's form.

    A plain cast would also take surrounding spaces, "NaN", "80d" or a bare year.
    """
    if isinstance(data_type, IntegralType):
        form = INT_TEXT
    elif isinstance(data_type, NumericType):
        form = NUMBER_TEXT
    elif isinstance(data_type, (DateType, TimestampType)):
        form = TIME_TEXT
    else:
        return text.try_cast(data_type)
    return F.when(text.rlike(form), text.try_cast(data_type))


def _apply_errors(df: DataFrame, bad: Column, on_error: str, what: str) -> DataFrame:
    if on_error == "keep":
        return df
    if on_error == "drop":
        return df.where(~bad)
    if on_error == "fail":
        # A filter is always evaluated, so every bad row stops the job.
        return df.where(F.coalesce(F.when(bad, F.raise_error(F.lit(f"unreadable {what}"))),
                                   F.lit(True)))
    raise ValueError(f"on_error must be fail, drop or keep, not {on_error!r}")


def ingest_json(df: DataFrame, schema: str | StructType, aliases: dict[str, str] | None = None,
                value: str = "value", on_error: str = "fail") -> DataFrame:
    """JSON object messages to a typed table with a fixed schema.

    Each field is read as text and cast to its type, so numbers given as
    text (``"65"``) still type.  ``aliases`` maps a field to a second name
    read when the first is absent (say ``{"monitor_id": "monitorId"}``).
    Absent and null fields are null.  A message that is not an object, or
    whose present field does not cast, is an error: ``on_error`` is
    ``"fail"`` (stop the job), ``"drop"`` (skip the message) or ``"keep"``
    (keep it with nulls).  Other columns of ``df`` pass through.
    """
    aliases = aliases or {}
    struct = _fields(schema)
    parsed = with_json_object(df, value)
    obj = F.col("_j")
    cols, bad = [], F.col("_j").isNull()
    for f in struct.fields:
        text = field(obj, f.name)
        if f.name in aliases:
            text = F.when(has_key(obj, f.name), text).otherwise(field(obj, aliases[f.name]))
        typed = _typed(text, f.dataType)
        bad = bad | (text.isNotNull() & typed.isNull())
        cols.append(typed.alias(f.name))
    out = parsed.select(*[c for c in df.columns if c != value], *cols, bad.alias("_bad"))
    return _apply_errors(out, F.col("_bad"), on_error, "JSON message").drop("_bad")


def ingest_delimited(df: DataFrame, schema: str | StructType, sep: str = ",",
                     value: str = "value", on_error: str = "fail") -> DataFrame:
    """Delimited lines to a typed table, fields taken by position.

    No quoting and no trimming; fields past the schema are ignored.  A line
    with too few fields, or a field that does not cast to its type, is an
    error handled by ``on_error`` as in :func:`ingest_json`.
    """
    struct = _fields(schema)
    parts = split_line(F.col(value), sep)
    cols, bad = [], F.col(value).isNull() | (F.size(parts) < len(struct.fields))
    for i, f in enumerate(struct.fields):
        text = F.get(parts, i)
        typed = _typed(text, f.dataType)
        bad = bad | (text.isNotNull() & typed.isNull())
        cols.append(typed.alias(f.name))
    out = df.select(*[c for c in df.columns if c != value], *cols, bad.alias("_bad"))
    return _apply_errors(out, F.col("_bad"), on_error, "delimited line").drop("_bad")


def json_table(raw: DataFrame, name: str, schema: str | StructType,
               event_time: str | None = None, delay: str | None = None,
               value: str = "value") -> DataFrame:
    """Declare a typed SQL table over a JSON topic and register it as a view.

    The view ``name`` can then be queried with ``spark.sql``; with
    ``event_time`` and ``delay`` it carries a watermark, so windowed SQL
    over a stream emits each window once it closes.
    """
    typed = ingest_json(raw, schema, value=value, on_error="drop")
    if event_time is not None and delay is not None:
        typed = typed.withWatermark(event_time, delay)
    typed.createOrReplaceTempView(name)
    return typed


# --- delimited lines ------------------------------------------------------------

VIOLATION_FIELDS = ["id", "car", "violation", "create_time"]


def split_line(value: Column, sep: str = ",") -> Column:
    """All fields of a delimited line, empty ones included; no quoting, no trimming."""
    return F.split(value, sep, -1)


def parse_violation_lines(messages: DataFrame, value: str = "value",
                          require_64_bit: bool = True) -> DataFrame:
    """Split ``id,car,violation,create_time`` lines by position, with a verdict.

    Adds ``id`` and ``create_time`` (BIGINT), ``car`` and ``violation`` (text
    exactly as written), ``_fields`` (the field count) and ``_reason``
    (null for a valid line).  A line is valid when it is not null, has at
    least four fields and its id and create_time are an optional minus and
    digits (fitting 64 bits when ``require_64_bit``).  Fields after the
    fourth are ignored; create_time is kept as written, never converted
    between seconds and milliseconds.
    """
    parts = split_line(F.col(value))
    d = messages.withColumn("_p", parts).withColumn("_fields", F.size("_p"))
    parts_at = [F.get(F.col("_p"), i) for i in range(4)]
    id_long, time_long = parse_long(parts_at[0]), parse_long(parts_at[3])
    reason = (F.when(F.col(value).isNull(), "null_value")
              .when(F.col("_fields") < 4, "too_few_fields")
              .when(~is_int_text(parts_at[0]), "bad_id")
              .when(~is_int_text(parts_at[3]), "bad_time"))
    if require_64_bit:
        reason = (reason.when(id_long.isNull(), "id_overflow")
                  .when(time_long.isNull(), "time_overflow"))
    return d.select(*messages.columns, id_long.alias("id"), parts_at[1].alias("car"),
                    parts_at[2].alias("violation"), time_long.alias("create_time"),
                    "_fields", reason.alias("_reason"))


def ingest_violation_lines(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw violation lines into (typed violations, quarantine)."""
    parsed = parse_violation_lines(messages)
    good = parsed.where(F.col("_reason").isNull()).select("msg_offset", *VIOLATION_FIELDS)
    bad = parsed.where(F.col("_reason").isNotNull()).select(
        "msg_offset", "value", F.col("_reason").alias("reason"))
    return good, bad


def violation_line_outcome(value: Column) -> Column:
    """One parse outcome per line, first match wins.

    ``null``, ``empty``, ``too_few_fields``, ``bad_id``, ``bad_time``,
    ``ms_time`` (create_time at least 100000000000, so likely milliseconds),
    ``extra_fields`` (more than four), else ``ok``.
    """
    p = split_line(value)
    first, fourth = F.get(p, 0), F.get(p, 3)
    return (F.when(value.isNull(), "null")
            .when(value == "", "empty")
            .when(F.size(p) < 4, "too_few_fields")
            .when(~first.rlike(INT_TEXT), "bad_id")
            .when(~fourth.rlike(INT_TEXT), "bad_time")
            .when(fourth.try_cast("double") >= F.lit(1e11), "ms_time")
            .when(F.size(p) > 4, "extra_fields")
            .otherwise("ok"))
