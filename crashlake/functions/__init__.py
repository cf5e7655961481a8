"""Reusable Column expressions built from Spark's built-in functions."""

from crashlake.functions.columns import (
    bucket, coalesce_present, decode, delivery_year, grid_snap, padded_key, parse_decimal,
    plain_file_name, to_flag,
)
