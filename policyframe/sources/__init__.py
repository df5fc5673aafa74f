"""Raw table schemas, readers and writers."""

from policyframe.sources.book import Book, read_book, read_raw, table_path
from policyframe.sources.schemas import RAW_SCHEMAS, RAW_TABLES

__all__ = ["Book", "read_book", "read_raw", "table_path", "RAW_SCHEMAS", "RAW_TABLES"]
