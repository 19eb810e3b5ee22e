"""Scalar column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prefix of every learner's tenant schema name.
TENANT_PREFIX = "learner_"
# Log phrases that mark a model run as successful when no exit code was recorded.
SUCCESS_MARKERS = ("Completed successfully", "SUCCESS")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenant_schema(username: Column | str) -> Column:
    """Tenant schema name: the prefix plus the first 8 hex digits of SHA-256.

    The hash is over the username's exact UTF-8 bytes; spaces and case are kept, so
    ``' ada'`` and ``'ada'`` get different schemas. 32 bits of hash can collide.
    """
    return F.concat(F.lit(TENANT_PREFIX), F.substring(F.sha2(_col(username), 256), 1, 8))


def tenant_schema_name(username: str) -> str:
    """The same naming rule for one username, for callers outside a DataFrame."""
    return TENANT_PREFIX + hashlib.sha256(username.encode("utf-8")).hexdigest()[:8]


def decode_string_list(text: Column | str) -> Column:
    """Parse JSON array text into ``array<string>``; NULL and empty text are ``[]``.

    Order and repeats are kept, whatever the spacing of the text. Text that is not a JSON
    array stops the job, since reading it as an empty list would lose what it held.
    """
    filled = F.when(F.trim(_col(text)) != "", _col(text))
    parsed = F.from_json(filled, T.ArrayType(T.StringType()), {"mode": "FAILFAST"})
    return F.coalesce(parsed, F.array().cast(T.ArrayType(T.StringType())))


def display_label(step: Column | str) -> Column:
    """Readable label of a step name: underscores become spaces, then title case.

    A letter is upper-cased when it starts the text or follows a non-letter and
    lower-cased otherwise, so ``model_saved_stg_orders.sql`` reads
    ``Model Saved Stg Orders.Sql``. The text is cut after every non-letter; each
    piece then starts at a word boundary and ``initcap`` cases it correctly.
    """
    spaced = F.regexp_replace(_col(step), "_", " ")
    pieces = F.split(spaced, r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def _title_words(title: Column | str) -> Column:
    return F.regexp_extract_all(_col(title), F.lit(r"(?U)\S+"), 0)


def lesson_icon(title: Column | str) -> Column:
    """First whitespace-separated word of a lesson title (its icon)."""
    return F.try_element_at(_title_words(title), F.lit(1))


def lesson_short_label(title: Column | str) -> Column:
    """Second whitespace-separated word of a lesson title, NULL when there is none."""
    return F.try_element_at(_title_words(title), F.lit(2))


def lesson_display_name(title: Column | str) -> Column:
    """Everything after the first space character, or the whole title without one.

    The rest is kept as it is, so a double space leaves a leading space.
    """
    t = _col(title)
    pos = F.instr(t, " ")
    return F.when(pos > 0, F.substring(t, pos + 1, 1 << 30)).otherwise(t)


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` value, zone-free.

    Built from the value's own date and time fields: Spark's ``timestampdiff`` and
    casts to ``timestamp`` pass ``timestamp_ntz`` columns through the session time
    zone, which bends differences around daylight-saving changes.
    """
    t = _col(ts)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long")
    fraction = (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return days * F.lit(86_400_000_000) + seconds * F.lit(1_000_000) + fraction


def ntz_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds (double) for ``timestamp_ntz`` values, zone-free."""
    return (ntz_micros(end) - ntz_micros(start)).cast("double") / F.lit(1e6)


def account_date_text(created_at: Column | str) -> Column:
    """Creation date as ``yyyy-MM-dd`` text with no time zone shift, or ``N/A``."""
    return F.coalesce(F.date_format(_col(created_at), "yyyy-MM-dd"), F.lit("N/A"))


def run_succeeded(exit_code: Column | str, log: Column | str) -> Column:
    """Whether a recorded model run succeeded.

    A recorded exit code decides (0 is success). Without one, the log decides: it
    succeeded when it contains one of the success phrases, case-sensitively and
    anywhere; a missing log means failure.
    """
    code, text = _col(exit_code), _col(log)
    by_log = F.lit(False)
    for marker in SUCCESS_MARKERS:
        by_log = by_log | F.coalesce(text.contains(marker), F.lit(False))
    return F.when(code.isNotNull(), code == 0).otherwise(by_log)


# Bytes counted for one non-null value of each fixed-width type.
FIXED_WIDTH_BYTES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8,
    T.TimestampNTZType: 8, T.DecimalType: 16,
}


def payload_bytes(col: Column, data_type: T.DataType) -> Column:
    """Payload size of one value in bytes; NULL counts 0.

    Strings count their UTF-8 bytes, fixed-width values their width, arrays and maps
    the sum of their non-null elements and structs the sum of their non-null fields.
    """
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        size = F.octet_length(col)
    elif isinstance(data_type, T.BinaryType):
        size = F.length(col)
    elif isinstance(data_type, T.ArrayType):
        elem = data_type.elementType
        size = F.aggregate(F.transform(col, lambda x: payload_bytes(x, elem)),
                           F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    elif isinstance(data_type, T.MapType):
        kt, vt = data_type.keyType, data_type.valueType
        size = (payload_bytes(F.map_keys(col), T.ArrayType(kt))
                + payload_bytes(F.map_values(col), T.ArrayType(vt)))
    elif isinstance(data_type, T.StructType):
        size = F.lit(0).cast("bigint")
        for field in data_type.fields:
            size = size + payload_bytes(col.getField(field.name), field.dataType)
    else:
        width = next((w for t, w in FIXED_WIDTH_BYTES.items() if isinstance(data_type, t)),
                     8)
        size = F.when(col.isNotNull(), F.lit(width))
    return F.coalesce(size.cast("bigint"), F.lit(0).cast("bigint"))
