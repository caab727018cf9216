"""Output sinks: the message outbox and versioned tables with atomic commits."""

from blocktally.sinks.outbox import Outbox
from blocktally.sinks.versioned import VersionedTable

__all__ = ["Outbox", "VersionedTable"]
