"""Input sources: a folder of Parquet tables, a catalog or a database."""

from blocktally.sources.base import Catalog, MissingColumns, Source
from blocktally.sources.folder import Folder
from blocktally.sources.inline import alias_table

__all__ = ["Catalog", "Folder", "MissingColumns", "Source", "alias_table"]
