"""Incremental, exactly-once ingestion of landed feed files."""

from reelhouse.streaming.ingest import finish_ingest, ingest_files, start_ingest, with_lineage

__all__ = ["finish_ingest", "ingest_files", "start_ingest", "with_lineage"]
