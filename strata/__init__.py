"""strata: a layered (bronze / silver / gold) sales warehouse built on Spark DataFrames.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleaned into silver
tables and published as a star schema (two dimensions and a sales fact) that the
reporting, data-quality and streaming jobs read.
"""

from strata.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
