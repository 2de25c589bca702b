"""Reading the source tables and publishing derived tables and reports."""

from pretrial_analytics.sources.jdbc import read_jdbc
from pretrial_analytics.sources.sinks import materialize, table_root, write_report
from pretrial_analytics.sources.tables import Sources, read_source

__all__ = ["Sources", "materialize", "read_jdbc", "read_source", "table_root", "write_report"]
