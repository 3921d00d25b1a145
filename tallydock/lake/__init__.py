"""Storage layer for job output: partitioned tables, the run log, storage formats and extracts."""
