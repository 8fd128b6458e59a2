"""Files that tasks write and read themselves, in any store that Arrow can open.

Formats that Spark has no writer for (web archives, token id files) are written
by the tasks below the shared folder, one set of files per task attempt. A repeated
or speculative attempt writes files of other names, and only the files that the
successful attempts report are ever read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark import TaskContext


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file named as Hadoop does, and its path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def attempt_name() -> str:
    """A file name prefix that no other task attempt uses."""
    task = TaskContext.get()
    return f"{task.partitionId() if task else 0:06d}-{uuid.uuid4().hex[:12]}"
