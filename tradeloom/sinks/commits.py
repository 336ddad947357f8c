"""Commit log for a table. Each numbered commit is a small JSON file holding the full table state.

Commit files are written atomically, so the highest-numbered file is always the current state,
even after a failure. If two writers start from the same commit, the second one fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from tradeloom.paths import ClusterPath

# Partition path that refers to the whole table.
ROOT_PARTITION = ""
# Version assigned to files that an external tool wrote directly into the table folder.
ADOPTED_VERSION = "."


@dataclass(frozen=True)
class Commit:
    """Snapshot of a table's state. Partition ``name`` is stored in ``<table>/<slices[name]>/<name>``.

    ``columns`` maps each active version to its schema. ``backups`` holds retained entries from
    earlier ``slices``, keyed by the time they were replaced.
    """

    number: int = 0
    slices: dict[str, str] = field(default_factory=dict)
    columns: dict[str, str] = field(default_factory=dict)
    backups: dict[str, dict[str, str]] = field(default_factory=dict)

    def followed_by(
        self,
        version: str,
        schema_json: str,
        added: Iterable[str],
        removed: Iterable[str],
        backup_id: str | None,
    ) -> Commit:
        """Return the next commit, dropping the ``removed`` partitions and pointing ``added`` ones at ``version``."""
        replaced = {
            name: self.slices[name] for name in filter_partitions(self.slices, removed)
        }
        partitions = {
            name: v for name, v in self.slices.items() if name not in replaced
        }
        partitions.update(dict.fromkeys(added, version))
        active_versions = set(partitions.values())
        schemas = {
            v: schema for v, schema in self.columns.items() if v in active_versions
        } | {version: schema_json}
        backups = self.backups | (
            {backup_id: replaced} if backup_id and replaced else {}
        )
        return Commit(
            self.number + 1, dict(sorted(partitions.items())), schemas, backups
        )


def filter_partitions(partitions: Iterable[str], parents: Iterable[str]) -> list[str]:
    """Return the partitions that equal, or are nested under, one of ``parents``."""
    parents = set(parents)

    def iter_path_prefixes(name: str) -> Iterable[str]:
        levels = name.split("/")
        return ("/".join(levels[:depth]) for depth in range(len(levels) + 1))

    return [
        name for name in partitions if not parents.isdisjoint(iter_path_prefixes(name))
    ]


def read_latest_commit(table_path: ClusterPath) -> Commit | None:
    latest_path = (table_path / "_commits").last("[0-9]*.json")
    return (
        None if latest_path is None else Commit(**json.loads(latest_path.read_text()))
    )


def write_commit(table_path: ClusterPath, commit: Commit) -> None:
    write_json_atomically(
        table_path / "_commits", f"{commit.number:010d}.json", asdict(commit)
    )


def write_json_atomically(folder: ClusterPath, name: str, content: dict) -> None:
    """Write JSON to a temporary file and rename it into place. The target must not already exist."""
    temp_path = folder / f"_{uuid.uuid4().hex}"
    temp_path.write_text(json.dumps(content))
    temp_path.move_to(folder / name)
