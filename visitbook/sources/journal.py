"""Transactional replacement of multiple folders. A crash at any point loses neither the old files nor the new.

Each transaction is staged under ``work/staging/<transaction>`` and committed by creating an empty marker file there.
Before the commit, nothing else has changed and the old folders are authoritative. After it, the new folders are
authoritative regardless of their current location, and any later writer can finish moving them into place. The old
folders are archived under ``work/superseded``.

Object stores move a folder by copying and deleting its files, so a crash can leave it partially moved. Each transaction
therefore writes a manifest of the old and new files before committing, which recovery uses to complete partial moves.
The only guarantee required of the file system is that copying a single file is atomic.
"""

import datetime
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from visitbook.sources.folders import Folder, TemporaryFolder

_DECIDED = "_DECIDED"
_FILES = "_FILES"
# Jobs write from multiple threads. The lock stops one from mistaking another's in-progress moves for interrupted ones.
_move_lock = threading.RLock()


@dataclass(frozen=True)
class _FolderSwap:
    """Replaces ``target`` with the ``staged`` folder, archiving the old files in ``kept``.

    Duplicate files left behind by a partial move are moved under ``aside``.
    """

    staged: Folder
    target: Folder
    kept: Folder
    aside: Folder
    old_files: Collection[str] = ()
    new_files: Collection[str] = ()

    def is_torn(self) -> bool:
        """Return whether a partial move left some new files only in the target, so both folders may be incomplete."""
        return not set(self.new_files) <= set(self.staged.files())

    def carry_out(self) -> None:
        """Apply the swap, resuming it if it was interrupted."""
        if self.is_torn():
            self._gather(self.new_files, self.staged, self.target)
            return
        if self.target.exists():
            if self.old_files and not self.kept.exists():
                self.target.move_to(self.kept)
            else:
                self._gather(self.old_files, self.target, self.kept)
        try:
            self.staged.move_to(self.target)
        except BaseException:
            # Restore the old files so that direct readers of the folder can use them until the move succeeds.
            if self.kept.exists() and not self.target.exists():
                self.kept.move_to(self.target)
            raise

    def _gather(
        self, files: Collection[str], source: Folder, destination: Folder
    ) -> None:
        for name in sorted(set(files) - set(destination.files())):
            (source / name).move_to(destination / name)
        source.move_to(self.aside / uuid.uuid4().hex)


class Journal:
    """Manages folder replacement transactions under one root."""

    def __init__(self, root: Folder):
        self._root, self._work = root, root / "work"

    @contextmanager
    def replacing(
        self, *targets: Folder, last_check: Callable[[], None] = lambda: None
    ) -> Iterator[list[Folder]]:
        """Yield a staging path for each target, and commit them together if the block exits without an error.

        ``last_check`` runs just before the commit, while no other thread can commit, and can abort it by raising.
        """
        txn_folder = self._new_attempt()
        staged_folders = [
            txn_folder / quote(self._place(target.parent), safe="") / target.name
            for target in targets
        ]
        with ExitStack() as lock_stack:
            try:
                yield staged_folders
                lock_stack.enter_context(_move_lock)
                self.recover(*targets)
                manifest = {
                    self._place(target): {
                        "old_files": target.files(),
                        "new_files": staged.files(),
                    }
                    for target, staged in zip(targets, staged_folders)
                }
                (txn_folder / _FILES).write_json(manifest)
                last_check()
            except BaseException:
                with _move_lock:
                    txn_folder.remove()
                raise
            txn_folder.keep()
            (txn_folder / _DECIDED).touch()
            for swap in self._swaps(txn_folder):
                swap.carry_out()
            txn_folder.remove()

    def add_files(self, contents: Mapping[Folder, str]) -> None:
        """Create small files under the root, writing each one atomically."""
        txn_folder = self._new_attempt()
        for index, (file, content) in enumerate(contents.items()):
            (txn_folder / str(index)).write_text(content)
            (txn_folder / str(index)).move_to(file)
        with _move_lock:
            txn_folder.remove()

    def waiting(self) -> dict[str, Folder]:
        """Return the staged folders that are committed but not yet moved into place, keyed by target path.

        This is read-only unless a folder was partially moved, in which case its transaction is recovered first.
        """
        with _move_lock:
            swaps = [
                swap
                for txn_folder in self._undone()
                for swap in self._swaps(txn_folder)
            ]
            partial_targets = [swap.target for swap in swaps if swap.is_torn()]
            recovered_paths = (
                {target.path for target in self.recover(*partial_targets)}
                if partial_targets
                else set()
            )
            return {
                swap.target.path: swap.staged
                for swap in swaps
                if swap.target.path not in recovered_paths
            }

    def recover(self, *folders: Folder) -> list[Folder]:
        """Roll forward committed but interrupted transactions affecting these folders, and return the replaced targets."""
        recovered_targets = []
        with _move_lock:
            for txn_folder in self._undone():
                swaps = self._swaps(txn_folder)
                if not swaps or any(
                    _paths_overlap(swap.target, folder)
                    for swap in swaps
                    for folder in folders
                ):
                    for swap in swaps:
                        swap.carry_out()
                    txn_folder.move_to(self._aside(txn_folder) / uuid.uuid4().hex)
                    recovered_targets += [swap.target for swap in swaps]
        return recovered_targets

    def superseded(self, target: Folder) -> Folder:
        """Return the folder where previous versions of ``target`` are archived."""
        return self._work / "superseded" / self._place(target)

    def _new_attempt(self) -> TemporaryFolder:
        name = f"{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        return TemporaryFolder(self._work / "staging", name)

    def _aside(self, txn_folder: Folder) -> Folder:
        return self._work / "recovered" / txn_folder.name

    def _place(self, folder: Folder) -> str:
        return folder.path.removeprefix(f"{self._root.path}/")

    def _undone(self) -> list[Folder]:
        return [
            marker.parent for marker in (self._work / "staging").glob(f"*/{_DECIDED}")
        ]

    def _swaps(self, txn_folder: Folder) -> list[_FolderSwap]:
        manifest = (txn_folder / _FILES).read_json(default={})
        swaps = []
        for staged in txn_folder.glob("*/*"):
            target = self._root / unquote(staged.parent.name) / staged.name
            archive_folder = self.superseded(target) / txn_folder.name
            file_lists = manifest.get(self._place(target), {})
            swaps.append(
                _FolderSwap(
                    staged,
                    target,
                    archive_folder,
                    self._aside(txn_folder),
                    **file_lists,
                )
            )
        return swaps


def _paths_overlap(left: Folder, right: Folder) -> bool:
    shorter, longer = sorted([f"{left.path}/", f"{right.path}/"], key=len)
    return longer.startswith(shorter)
