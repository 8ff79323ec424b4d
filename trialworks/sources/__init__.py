"""Sources and sinks: input tables, the CSV loan file and committed layers."""

from trialworks.sources.storage import (
    is_committed,
    layer_path,
    new_run_folder,
    publish_view,
    read_layer,
    register_table,
    storage_root,
    write_layer,
    write_table,
)
from trialworks.sources.tables import convert_csv_to_parquet, read_csv_columns, read_table

__all__ = [
    "convert_csv_to_parquet",
    "is_committed",
    "layer_path",
    "new_run_folder",
    "publish_view",
    "read_csv_columns",
    "read_layer",
    "read_table",
    "register_table",
    "storage_root",
    "write_layer",
    "write_table",
]
