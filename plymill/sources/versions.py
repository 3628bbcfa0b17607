"""Versioned outputs: each full overwrite goes to a new numbered directory that becomes visible on commit."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from plymill.sources.files import Folder

# Commit markers. Parquet readers skip names that start with an underscore.
_COMPLETE = "_COMPLETE"
_AWAITS = "_awaits"
_JOINT_COMMITS = "_commits"


@dataclass(frozen=True)
class VersionStore:
    """The versions in ``folder``. Older versions stay readable; cleanup is left to the owner's retention policy."""

    folder: Folder

    def current(self) -> Folder | None:
        """Return the directory of the latest committed version, or None if there is none."""
        return next(
            filter(
                is_committed, (self.folder / name for name in reversed(self._names()))
            ),
            None,
        )

    def require_current(self) -> Folder:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been loaded into {self.folder.path}")
        return version

    def exists(self) -> bool:
        return self.current() is not None

    def superseded(self) -> list[Folder]:
        """Return the versions and uncommitted drafts older than the current version. Jobs no longer read them."""
        current = self.current()
        return [
            self.folder / name
            for name in self._names()
            if current and name < current.name
        ]

    def next_draft(self) -> Folder:
        """Return the directory for the next version, which is invisible to readers until committed."""
        return (
            self.folder
            / f"v{max((int(name[1:]) for name in self._names()), default=0) + 1:08d}"
        )

    def _names(self) -> list[str]:
        return [
            name
            for name in self.folder.names()
            if name[0] == "v" and name[1:].isdigit()
        ]


def commit(draft: Folder) -> None:
    draft.mark(_COMPLETE)


def commit_atomically(drafts: Sequence[Folder]) -> None:
    """Atomically commit drafts of sibling tables. All depend on one shared commit marker, which is written last."""
    [marker_folder] = {_commit_marker_folder(draft) for draft in drafts}
    commit_id = uuid.uuid4().hex
    for draft in drafts:
        (draft / _AWAITS).mark(commit_id)
    marker_folder.mark(commit_id)


def is_committed(draft: Folder) -> bool:
    shared_markers = (
        _commit_marker_folder(draft) / commit_id
        for commit_id in (draft / _AWAITS).names()
    )
    return (draft / _COMPLETE).exists() or any(
        marker.exists() for marker in shared_markers
    )


def _commit_marker_folder(draft: Folder) -> Folder:
    return draft.parent.parent / _JOINT_COMMITS
