"""Column expressions shared by the pipelines (all JVM-side built-ins)."""

from laborlens.functions.columns import (
    clean_text,
    county_key,
    header_key,
    major_group,
    pad_code,
    period_quarter,
    period_year,
    rate,
    real_growth,
    strip,
    to_int,
    to_number,
    year_from_name,
)
