"""Column expressions shared by the jobs. All are built-in Spark expressions, evaluated inside whole-stage codegen."""

from funnelkit.functions.columns import (
    classify_record,
    local_date,
    local_datetime,
    local_hour,
    local_time,
    nonblank,
    sha256_hex,
    split_drop_trailing,
    split_keep,
    strip_phone_prefix,
)

__all__ = [
    "classify_record", "local_date", "local_datetime", "local_hour", "local_time", "nonblank", "sha256_hex",
    "split_drop_trailing", "split_keep", "strip_phone_prefix",
]
