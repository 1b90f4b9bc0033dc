"""Writer fencing: only the latest run can write, even across applications, with no stale locks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from clickstar.sources.files import Folder


class Superseded(RuntimeError):
    """Raised when a newer run has fenced this one. Restarting it will not create duplicates."""


class FencingToken:
    """A run's permission to write to a folder in a given `role`. Only the latest token is valid.

    A run writes files to a staging path, verifies its token, and publishes them by renaming.
    A new token first revokes all older staging paths by renaming them. An older run that has just
    passed verification therefore has nothing to publish and cannot change what the new run reads.
    """

    def __init__(self, folder: Folder, role: str):
        self._folder, self._place = folder, f"_{role}"
        self._staged: set[str] = set()
        claim_files = folder.glob(f"{self._place}/*.claim")
        self._number = (
            int(claim_files[-1].partition("/")[2].partition("-")[0]) + 1
            if claim_files
            else 1
        )
        # Runs that start simultaneously get the same sequence number; the UUID breaks the tie.
        self._name = f"{self._place}/{self._number:010}-{uuid.uuid4().hex}"
        folder.write_text(f"{self._name}.claim", "")
        for staging_path in folder.glob(f"{self._place}/*.staged"):
            if staging_path < self._name:
                self._revoke(staging_path)

    def staging_place(self) -> str:
        """Allocate a unique staging path, relative to the folder."""
        self._staged.add(staging_path := f"{self._name}-{uuid.uuid4().hex[:12]}.staged")
        return staging_path

    def clear(self, staging_path: str) -> None:
        """Delete a staging path and any remaining files. It must have come from this token."""
        self._staged.remove(staging_path)
        self._folder.remove(staging_path)

    def verify(self) -> None:
        """Raise `Superseded` if a newer token has been issued."""
        sequence_glob = f"{{{self._number:010},{self._number + 1:010}}}"
        if (
            self._folder.glob(f"{self._place}/{sequence_glob}-*.claim")[-1]
            != f"{self._name}.claim"
        ):
            raise Superseded(f"A later run has taken over {self._folder.path}")

    @contextmanager
    def held(self) -> Iterator[None]:
        """Verify the token on entry, and again on failure in case fencing was the root cause."""
        self.verify()
        try:
            yield
        except Exception:
            self.verify()
            raise

    def _revoke(self, staging_path: str) -> None:
        try:
            self._folder.rename(
                staging_path, f"{self._place}/{uuid.uuid4().hex}.revoked"
            )
        except OSError:
            if self._folder.has(staging_path):
                raise


def revoked(folder: Folder) -> list[str]:
    """List the revoked staging paths left in a folder by crashed or fenced runs."""
    return folder.glob("_*/*.revoked")
