"""Table catalog, report CSV sources and sinks, and the run manifest."""

from reliefspark.sources.tables import SCHEMAS, Tables

__all__ = ["SCHEMAS", "Tables"]
