"""Writers: NDJSON batch files, routed folders, compacted tables, merged tables."""
