"""Reading the raw sources and seeds, publishing views and storing tables."""

from strata.sources.store import TableStore, store_root
from strata.sources.tables import Sources, load_lookup, publish_view, read_source

__all__ = ["Sources", "TableStore", "load_lookup", "publish_view", "read_source", "store_root"]
