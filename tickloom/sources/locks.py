"""A file-based distributed lock that serializes writers across threads, processes and machines."""

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from tickloom.sources.files import Location, passing_file

PATIENCE = timedelta(minutes=30)
# A lock file that has not been renewed for this long is stale; its owner is assumed to have crashed.
LEASE_DURATION = timedelta(minutes=2)


@contextmanager
def exclusive(folder: Location) -> Iterator[None]:
    """Acquire an exclusive lock on ``folder`` for the block. Raises TimeoutError after waiting for ``PATIENCE``.

    Each writer creates a lock file and then checks for others, so when two race, at least one detects the
    conflict and backs off. This needs no atomic rename, so it also works on object stores.
    """
    deadline = time.monotonic() + PATIENCE.total_seconds()
    backoff = 0.1
    while True:
        with passing_file(folder) as lock_file:
            mtimes = folder.modification_times()
            expiry_cutoff = mtimes.pop(lock_file.name) - LEASE_DURATION
            if all(mtime <= expiry_cutoff for mtime in mtimes.values()):
                with _auto_renew_lease(lock_file):
                    yield
                return
        if time.monotonic() >= deadline:
            raise TimeoutError(
                f"another writer has held {folder.path} for over {PATIENCE}"
            )
        time.sleep(random.uniform(0, backoff := min(2 * backoff, 5)))


@contextmanager
def _auto_renew_lease(ticket: Location) -> Iterator[None]:
    released = threading.Event()

    def renew() -> None:
        while not released.wait(LEASE_DURATION.total_seconds() / 4):
            ticket.touch()

    heartbeat_thread = threading.Thread(target=renew, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
