"""Small decisions that the tasks of one barrier stage take together.

The tasks leave their parts as files in a folder that all of them can reach;
the first task decides and leaves the outcome for the others.  That takes a few
milliseconds on a local disk, where a Spark job for each decision takes about a
hundred and a ``BarrierTaskContext.allGather`` at least a second.
"""

from __future__ import annotations

import pickle
import time
import uuid
from collections.abc import Callable
from typing import Any

from pyarrow.fs import FileSystem, FileType
from pyspark import BarrierTaskContext

LONGEST_PAUSE = 0.1  # seconds between two looks for a file


class Agreement:
    """One task's side of the decisions; every task must ask for the same ones in the same order."""

    def __init__(self, folder: str):
        context = BarrierTaskContext.get()
        self.task, self.tasks, self.number = context.partitionId(), len(context.getTaskInfos()), 0
        self.last = None
        if self.tasks > 1:
            self.files, root = FileSystem.from_uri(folder)
            self.root = f"{root}/{context.allGather(uuid.uuid4().hex)[0]}"  # a repeated stage begins anew
            self.files.create_dir(self.root)

    def _put(self, name: str, content: Any) -> None:
        """Store ``content`` whole or not at all, and remove what this task stored before, which all have read."""
        path = f"{self.root}/{name}"
        with self.files.open_output_stream(f"{path}.part") as out:
            out.write(pickle.dumps(content))
        self.files.move(f"{path}.part", path)
        if self.last:
            self.files.delete_file(self.last)
        self.last = path

    def _get(self, name: str) -> Any:
        path, start = f"{self.root}/{name}", time.monotonic()
        while self.files.get_file_info(path).type == FileType.NotFound:
            time.sleep(min(0.0005 + (time.monotonic() - start) / 10, LONGEST_PAUSE))
        with self.files.open_input_stream(path) as stored:
            return pickle.loads(stored.read())

    def reach(self, part: Any, decide: Callable[[list], Any]) -> Any:
        """What ``decide`` makes of the parts of all tasks; it runs in the first task only."""
        self.number += 1
        if self.task:
            self._put(f"{self.number}-{self.task}", part)
            return self._get(f"{self.number}")
        outcome = decide([part, *[self._get(f"{self.number}-{task}") for task in range(1, self.tasks)]])
        if self.tasks > 1:
            self._put(f"{self.number}", outcome)
        return outcome
