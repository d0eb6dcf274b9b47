"""Column expressions shared by the normalizers and cleaning jobs.

Every function here takes and returns :class:`pyspark.sql.Column` objects built from native
Spark SQL functions, so they run inside whole-stage code generation with no Python in the
data path.
"""

from litspark.functions.clean import (
    clean_doi, clean_names, date_from_parts, first_nonempty, index_entries, nonempty_array,
    pack_json, parse_date, parse_year, preprint_id, rebuild_abstract, written_year,
    year_from_parts,
)
from litspark.functions.text import (
    TOKEN_PATTERN, WHITESPACE_CLASS, blank_to_null, collapse_whitespace, strip_markup,
    tokens, trim_whitespace,
)

__all__ = [
    "TOKEN_PATTERN", "WHITESPACE_CLASS", "blank_to_null", "clean_doi", "clean_names",
    "collapse_whitespace", "date_from_parts", "first_nonempty", "index_entries", "nonempty_array", "pack_json", "parse_date",
    "parse_year", "preprint_id", "rebuild_abstract", "strip_markup", "tokens",
    "trim_whitespace", "written_year", "year_from_parts",
]
