"""Reading raw inputs and writing results."""

from voltlens.sources.tables import (
    read_csv_strings,
    read_csv_typed,
    read_table,
    read_yearly_files,
    stream_table,
    table_path,
)
from voltlens.sources.delivered import ev_from_csv, grid_from_csv, rates_from_csv
from voltlens.sources.sinks import checkpoint_root, write_many, write_report, write_table

__all__ = [
    "checkpoint_root",
    "ev_from_csv",
    "grid_from_csv",
    "rates_from_csv",
    "read_csv_strings",
    "read_csv_typed",
    "read_table",
    "read_yearly_files",
    "stream_table",
    "table_path",
    "write_many",
    "write_report",
    "write_table",
]
