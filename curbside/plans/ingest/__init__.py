"""Jobs that ingest messages and operational tables into the warehouse."""
