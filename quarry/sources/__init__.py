"""Readers and writers: named tables, CSV, JSON documents, JDBC and bulk-index files."""

from quarry.sources.csv import read_csv_by_header, write_csv
from quarry.sources.documents import read_json_document, write_json_document
from quarry.sources.jdbc import append_jdbc, read_jdbc
from quarry.sources.search import bulk_documents, write_bulk
from quarry.sources.tables import read_table, table_path

__all__ = [
    "append_jdbc",
    "bulk_documents",
    "read_csv_by_header",
    "read_jdbc",
    "read_json_document",
    "read_table",
    "table_path",
    "write_bulk",
    "write_csv",
    "write_json_document",
]
