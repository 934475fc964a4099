"""Fault injection for simulating a job failure between writing and publishing a load."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from cuverie.folders import Folder


@contextmanager
def stopping_before_publishing(table_path):
    """Make the enclosed job fail after it writes a load for ``table_path`` but before it publishes it."""
    original_rename = Folder.rename

    def rename_or_fail(folder, target):
        if f"{target}/".startswith(f"{table_path}/"):
            raise RuntimeError("stopped for the test")
        original_rename(folder, target)

    with patch.object(Folder, "rename", rename_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
