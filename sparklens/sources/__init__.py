"""Readers for the project's tables and for raw delimited or text files."""

from sparklens.sources.files import (
    inline_table,
    parse_fields,
    range_table,
    scan_csv,
    scan_csv_inferred,
    scan_text,
)
from sparklens.sources.tables import SCHEMAS, read_table

__all__ = [
    "SCHEMAS",
    "inline_table",
    "parse_fields",
    "range_table",
    "read_table",
    "scan_csv",
    "scan_csv_inferred",
    "scan_text",
]
