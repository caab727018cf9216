"""Fault injection for testing job failures between write and commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from blocktally.sinks import VersionedTable


@contextmanager
def stopped_before_commit(table: VersionedTable) -> Iterator[None]:
    """Inject a failure after rows are written to `table` but before commit; assert it is raised."""
    with patch.object(
        table, "_commit", side_effect=RuntimeError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
