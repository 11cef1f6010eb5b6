"""Writers: full-refresh tables, appends, clustered tables and landing zones."""

from playlog.sinks.tables import append_rows, replace_table, write_clustered
from playlog.sinks.landing import land_objects, merge_landed_objects, read_landed_objects

__all__ = ["append_rows", "land_objects", "merge_landed_objects", "read_landed_objects", "replace_table",
           "write_clustered"]
