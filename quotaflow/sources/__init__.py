"""Reading raw extracts and reading and writing stored marts."""

from quotaflow.sources.csv import read_extract_csv, write_extract_csv
from quotaflow.sources.marts import MartStore, default_work_root
from quotaflow.sources.raw import RawTables, load_raw_tables, read_raw_table
from quotaflow.sources.views import publish_views

__all__ = [
    "MartStore",
    "RawTables",
    "default_work_root",
    "load_raw_tables",
    "publish_views",
    "read_extract_csv",
    "read_raw_table",
    "write_extract_csv",
]
