"""Inputs: typed raw tables, delivered extract lines and CSV files."""

from strata.sources.schemas import EXTRACTS, RAW_SCHEMAS, ExtractSpec, FieldSpec
from strata.sources.tables import read_raw_table, read_raw_tables, read_table
from strata.sources.extracts import (
    accepted_rows,
    chosen_delivery_lines,
    delivered_files,
    delivery_manifest,
    parse_extract,
    parse_lines,
    rejected_lines,
    split_rejects,
)

__all__ = [
    "EXTRACTS",
    "RAW_SCHEMAS",
    "ExtractSpec",
    "FieldSpec",
    "read_raw_table",
    "read_raw_tables",
    "read_table",
    "accepted_rows",
    "chosen_delivery_lines",
    "delivered_files",
    "delivery_manifest",
    "parse_extract",
    "parse_lines",
    "rejected_lines",
    "split_rejects",
]
