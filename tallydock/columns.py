"""Column names shared across tables."""

RUN_ID = "proc_instance_id"

# Metadata on a compacted row that identifies the run that originally loaded it.
LOADED_BY = "_loaded_by"

SITE_DATE = ("site_id", "biz_dt")
SITE_DATE_RUN = (*SITE_DATE, RUN_ID)
FEED_SITE_DATE = ("feed_id", *SITE_DATE)

# Lineage keys that trace a row back to its load and its source line.
LOAD_KEY = (*FEED_SITE_DATE, RUN_ID)
ROW_LINEAGE_COLUMNS = ("file_id", "line_no", *SITE_DATE)
