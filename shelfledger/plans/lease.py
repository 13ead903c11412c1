"""Lease-based locking that allows one run at a time per target.

A run creates the next numbered lease file under ``_leases``, and the highest number holds the
lock. A heartbeat thread renews the lease, so a run can take any length of time. If the run is
killed, the lock expires one lease duration after its last heartbeat.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from shelfledger.sources.target import ConcurrentWriteError, Target

log = logging.getLogger(__name__)

DEFAULT_LEASE = timedelta(minutes=2)

_HEARTBEATS_PER_LEASE = 6
_MIN_HEARTBEAT_SECONDS = 0.1
_RUNNING, _RELEASED = "running", "released"


@contextmanager
def exclusive_run(target: Target, lease: timedelta = DEFAULT_LEASE) -> Iterator[None]:
    """Hold an exclusive lease on the target for the duration of the ``with`` block.

    If the lease expires during a long stall and another run takes over, this run can no longer
    commit.
    """
    lease_number = _acquire_lease(target, lease)
    stop_event = threading.Event()

    def send_heartbeats() -> None:
        interval = max(
            lease.total_seconds() / _HEARTBEATS_PER_LEASE, _MIN_HEARTBEAT_SECONDS
        )
        while not stop_event.wait(interval):
            try:
                target.files.write_text(_lease_path(target, lease_number), _RUNNING)
            except Exception:
                log.warning(
                    "could not renew the lease on %s", target.root, exc_info=True
                )

    def require_ownership() -> None:
        if target.files.exists(_lease_path(target, lease_number + 1)):
            raise ConcurrentWriteError(f"another run has taken over {target.root}")

    heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    target.guards.append(require_ownership)
    try:
        yield
    finally:
        target.guards.remove(require_ownership)
        stop_event.set()
        heartbeat_thread.join()
        target.files.write_text(_lease_path(target, lease_number), _RELEASED)


def _acquire_lease(target: Target, lease: timedelta) -> int:
    files = target.files
    conflict_error = ConcurrentWriteError(f"another run is working on {target.root}")
    latest = max(
        (int(n) for n in files.names(f"{target.root}/_leases") if n.isdigit()),
        default=0,
    )
    if latest and files.read_text(_lease_path(target, latest)) != _RELEASED:
        if (
            time.time() - files.modified_at(_lease_path(target, latest))
            < lease.total_seconds()
        ):
            raise conflict_error
    try:
        files.create_text(_lease_path(target, latest + 1), _RUNNING)
    except FileExistsError as error:
        raise conflict_error from error
    return latest + 1


def _lease_path(target: Target, lease_number: int) -> str:
    return f"{target.root}/_leases/{lease_number}"
