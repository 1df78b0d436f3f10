"""Sinks: the versioned table store and the batched document writer."""
from etoile.sinks.store import TableStore

__all__ = ["TableStore"]
