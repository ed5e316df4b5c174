"""Fault injection helpers that fail a job after it writes its data but before it commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from plenaria.sources.files import Folder

_pending_failures: set[str] = set()
_original_publish = Folder.publish


def publish_unless_doomed(folder: Folder, draft: str, name: str) -> None:
    """Test replacement for :meth:`Folder.publish` that raises if a failure is registered for the target path."""
    if f"{folder.path}/{name}" in _pending_failures:
        raise InterruptedError("stopped by the test")
    _original_publish(folder, draft, name)


@contextmanager
def stop_at_commit(output: Path, version: int) -> Iterator[None]:
    """Inject and expect a failure just before the job commits ``version`` to the warehouse at ``output``."""
    manifest_path = f"{output}/_commits/{version:010d}.json"
    _pending_failures.add(manifest_path)
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        _pending_failures.remove(manifest_path)
