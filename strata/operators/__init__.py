"""Table operators (``DataFrame -> DataFrame``) shared by the silver and gold builders."""

from strata.operators.lookup import left_lookup
from strata.operators.numbering import assign_sequence
from strata.operators.ranking import Order, latest_per_key, top_one_per_key
from strata.operators.relational import drop_null_keys, open_versions, project_columns
from strata.operators.versions import derive_end_date

__all__ = [
    "Order",
    "assign_sequence",
    "derive_end_date",
    "drop_null_keys",
    "open_versions",
    "project_columns",
    "latest_per_key",
    "left_lookup",
    "top_one_per_key",
]
