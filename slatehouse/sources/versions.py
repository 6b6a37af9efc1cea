"""Version manifests, which list the folders that make up a table snapshot.

A folder is named ``write=<id>``, followed by ``/<column>=<partition>`` in a partitioned table, and
by ``/event_day=<day>`` if the table is also partitioned by the date of a time column.
"""

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from slatehouse.sources import folder_names

# The partition values to select; None selects the whole table.
Partitions = Collection[str | None] | None

EVENT_DAY = "event_day"


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch of a stream, so that a table commits each batch only once."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents a table that has not been created yet.

    ``columns`` maps the name of each column written so far to its data type.
    """

    number: int = 0
    previous: int = 0
    folders: list[str] = field(default_factory=list)
    columns: dict[str, str] = field(default_factory=dict)
    increments: dict[str, int] = field(default_factory=dict)
    made_at: str | None = None

    def partitions(self) -> set[str | None]:
        return set(map(partition_of, self.folders))

    def folders_of(self, partitions: Partitions) -> set[str]:
        if partitions is None:
            return set(self.folders)
        selected_partitions = set(partitions)
        return {
            folder
            for folder in self.folders
            if partition_of(folder) in selected_partitions
        }

    def only(self, folders: Collection[str]) -> "Version":
        return replace(self, folders=sorted(folders))

    def on_days(self, first_day: date, last_day: date) -> "Version":
        """Return a copy pruned to the inclusive date range, keeping folders with no event day."""
        day_by_folder = {folder: event_day_of(folder) for folder in self.folders}
        min_day = first_day.isoformat()
        max_day = last_day.isoformat()
        return self.only(
            [
                folder
                for folder, day in day_by_folder.items()
                if not day or min_day <= day <= max_day
            ]
        )

    def differing_partitions(self, other: "Version") -> set[str | None]:
        return set(map(partition_of, set(self.folders) ^ set(other.folders)))

    def includes(self, batch_id: MicroBatchId | None) -> bool:
        return (
            bool(batch_id)
            and self.increments.get(batch_id.stream, -1) >= batch_id.number
        )


def partition_of(folder: str) -> str | None:
    _, *partition_segments = folder.split("/")
    return (
        folder_names.decode(partition_segments[0].partition("=")[2])
        if partition_segments
        else None
    )


def event_day_of(folder: str) -> str | None:
    return folder.partition(f"/{EVENT_DAY}=")[2] or None
