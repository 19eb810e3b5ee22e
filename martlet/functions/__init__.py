"""Column expressions shared by the operators: naming, decoding, labels and checks."""

from martlet.functions.columns import (
    account_date_text, decode_string_list, display_label, lesson_display_name,
    lesson_icon, lesson_short_label, ntz_micros, ntz_seconds_between, payload_bytes,
    run_succeeded, tenant_schema, tenant_schema_name,
)

__all__ = [
    "account_date_text", "decode_string_list", "display_label", "lesson_display_name",
    "lesson_icon", "lesson_short_label", "ntz_micros", "ntz_seconds_between",
    "payload_bytes", "run_succeeded",
    "tenant_schema", "tenant_schema_name",
]
