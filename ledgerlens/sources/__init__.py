"""Reading the four raw tables and publishing models as views or tables."""

from ledgerlens.sources.raw import CATALOG_PREFIX, RAW_TABLES, RawSources, location_tag, read_sources, read_table
from ledgerlens.sources.sinks import publish_view, resolve_schema, write_table

__all__ = [
    "CATALOG_PREFIX",
    "RAW_TABLES",
    "RawSources",
    "location_tag",
    "publish_view",
    "read_sources",
    "read_table",
    "resolve_schema",
    "write_table",
]
