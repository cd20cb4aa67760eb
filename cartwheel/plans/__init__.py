"""Multi-step jobs (load, upsert, refresh, incremental refresh, bootstrap) and table-level entry points."""
