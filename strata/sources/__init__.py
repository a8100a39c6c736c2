"""Where data comes from and goes to: raw extracts, CSV files and the layered warehouse."""

from strata.sources.extracts import (
    BRONZE_SCHEMAS,
    EXTRACT_LOAD_ORDER,
    GOLD_SCHEMAS,
    SILVER_SCHEMAS,
    read_extract,
    read_extracts,
)

__all__ = [
    "BRONZE_SCHEMAS",
    "EXTRACT_LOAD_ORDER",
    "GOLD_SCHEMAS",
    "SILVER_SCHEMAS",
    "read_extract",
    "read_extracts",
]
