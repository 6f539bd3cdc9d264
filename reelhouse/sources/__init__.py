"""Schemas, readers and writers for catalogue feeds and warehouse tables."""

from reelhouse.sources.schemas import CODE_LIST_SCHEMAS, FEED_COLUMNS, FEEDS, LINEAGE, feed_schema
from reelhouse.sources.feeds import parse_tsv_lines, read_code_list, read_feed, read_raw, read_table
from reelhouse.sources.sinks import (
    drop_table,
    export_extract,
    materialize,
    read_clean_csv,
    write_clean_csv,
)
from reelhouse.sources.workspace import shared_dir

__all__ = [
    "CODE_LIST_SCHEMAS",
    "FEED_COLUMNS",
    "FEEDS",
    "LINEAGE",
    "drop_table",
    "export_extract",
    "feed_schema",
    "materialize",
    "parse_tsv_lines",
    "read_clean_csv",
    "read_code_list",
    "read_feed",
    "read_raw",
    "read_table",
    "shared_dir",
    "write_clean_csv",
]
