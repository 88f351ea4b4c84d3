"""Versioned output that a rerun replaces atomically, without overwriting existing files.

Each run writes a new ``edition-<time>`` folder and adds a completion marker last. The current edition is
the latest one with a marker, so a failed run leaves the previous edition current.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from wardhouse.sources.folder import Folder

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"


@contextmanager
def new_edition(output: Folder) -> Iterator[Folder]:
    """Yield a new folder under ``output`` and publish it as the current edition if the block succeeds."""
    edition = output / f"edition-{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"
    yield edition
    edition.publish_text(COMPLETE_MARKER, "")
    log.info("published %s", edition.path)


def get_latest_edition(output: Folder) -> Folder:
    """Return the latest complete edition under ``output``, or ``output`` itself if it has none (e.g. a download)."""
    marker = output.last_match(f"edition-*/{COMPLETE_MARKER}")
    return output / marker.split("/")[0] if marker else output


def superseded_editions(output: Folder) -> list[str]:
    """List editions in ``output`` or its direct subfolders that are older than their folder's current edition."""
    editions = [
        output / name
        for pattern in ("edition-*", "*/edition-*")
        for name in output.matches(pattern)
    ]
    parents = {edition.path: edition.path.rpartition("/")[0] for edition in editions}
    latest = {
        parent: get_latest_edition(Folder(output.spark, parent)).path
        for parent in set(parents.values())
    }
    return [edition for edition, parent in parents.items() if edition < latest[parent]]
