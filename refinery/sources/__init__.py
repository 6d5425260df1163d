"""Reads and writes at the edges of every job: files, documents and tables."""

from refinery.sources.documents import (
    feed_documents,
    infer_schema,
    parse_records,
    read_documents,
    read_landing_texts,
    settled_type,
)
from refinery.sources.files import file_manifest, file_name, manifest_of_texts
from refinery.sources.tables import (
    TableStore,
    load_table,
    read_path,
    read_records,
    read_table,
    register_table,
    write_table,
)

__all__ = [
    "TableStore",
    "feed_documents",
    "file_manifest",
    "file_name",
    "infer_schema",
    "load_table",
    "manifest_of_texts",
    "parse_records",
    "read_documents",
    "read_landing_texts",
    "read_path",
    "read_records",
    "read_table",
    "register_table",
    "settled_type",
    "write_table",
]
