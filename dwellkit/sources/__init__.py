"""Reading and writing the tables dwellkit works on."""

from dwellkit.sources.tables import read_table, table_path
from dwellkit.sources.versioned import VersionedTable, work_root

__all__ = ["VersionedTable", "read_table", "table_path", "work_root"]
