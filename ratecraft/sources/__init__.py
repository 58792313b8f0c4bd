"""Readers for rating logs and catalogues: typed tables, export lines, zip archives."""
from ratecraft.sources.tables import read_table, table_path

__all__ = [
    "read_table",
    "table_path",
]
