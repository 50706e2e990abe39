"""Column expressions used across the pipelines."""

from dimsmith.functions.columns import (
    decode_values,
    flag,
    null_if_text,
    parse_run_ts,
    row_digest,
    timestamp_ntz,
    typed_null,
)

__all__ = ["decode_values", "flag", "null_if_text", "parse_run_ts", "row_digest", "timestamp_ntz", "typed_null"]
