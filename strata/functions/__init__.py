"""Column-level rules (``Column -> Column``), all native Spark expressions."""

from strata.functions.cleanse import (
    decode,
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    default_cost,
    extract_category_id,
    extract_product_number,
    null_future_date,
    parse_int_date,
    remove_id_separators,
    repair_price,
    repair_sales,
    resolve_gender,
    standardize_country,
    strip_id_prefix,
    trim_name,
    truncate_to_date,
)
from strata.functions.keys import match_key

__all__ = [
    "decode",
    "decode_crm_gender",
    "decode_erp_gender",
    "decode_marital_status",
    "decode_product_line",
    "default_cost",
    "extract_category_id",
    "extract_product_number",
    "match_key",
    "null_future_date",
    "parse_int_date",
    "remove_id_separators",
    "repair_price",
    "repair_sales",
    "resolve_gender",
    "standardize_country",
    "strip_id_prefix",
    "trim_name",
    "truncate_to_date",
]
