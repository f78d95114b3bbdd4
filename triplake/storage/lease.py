"""File-based leases that serialize writes to non-transactional tables."""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from triplake.storage import files
from triplake.storage.tables import Table

# A lease that is not renewed within this time expires, and its writer is presumed dead.
LEASE_SECONDS = 60


@contextmanager
def sole_writer(table: Table, wait_seconds: float = 3600) -> Iterator[None]:
    """Wait for an exclusive write lease on ``table`` and hold it for the duration of the block.

    A merge reads the target before writing to it, so concurrent merges would insert duplicates.
    Each writer creates a lease file and proceeds only if it then sees no other active lease.
    If two writers collide, both back off and retry.
    """
    spark = table.spark
    lease_dir = table.side_folder("writers")
    deadline = time.monotonic() + wait_seconds
    with files.TempPath(spark, lease_dir, "claim") as lease:
        while not _try_acquire_lease(spark, lease_dir, lease):
            lease.discard()
            if time.monotonic() >= deadline:
                raise TimeoutError(f"another writer is still loading {table.name}")
            time.sleep(random.uniform(0.2, 2.0))

        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(LEASE_SECONDS / 6):
                files.touch(spark, lease.path)

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()


def _try_acquire_lease(
    spark: SparkSession, lease_dir: str, lease: files.TempPath
) -> bool:
    """Write the lease file and return whether all others have expired, using file system time."""
    files.touch(spark, lease.path)
    mtimes = {
        entry.name: entry.modified_ms
        for entry in files.entries(spark, lease_dir, "claim-*")
    }
    now_ms = mtimes.pop(lease.name)
    return all(now_ms - mtime > LEASE_SECONDS * 1000 for mtime in mtimes.values())
