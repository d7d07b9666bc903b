"""Jobs that ingest raw source data into datasets."""
