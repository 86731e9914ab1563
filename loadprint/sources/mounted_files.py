"""Writer for large numbers of small text files on a local or mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every local file and folder it creates,
which takes far longer than writing a small file. To avoid this, each task writes its files directly.
"""

import shutil
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

_ATTEMPT_SCHEMA = "attempt string, group string"


def write_mounted_files(lines: DataFrame, root: str, header: str) -> None:
    """Write consecutive rows sharing a ``folder`` to a CSV file in ``root/group=<task>/<folder>``, one ``line`` per row.

    Only the first row of each file needs to set ``folder``; nulls are forward-filled.

    ``root`` must be an empty folder. Each task commits its group atomically, and the group is kept if the job
    fails later. Only one attempt per task commits, so every attempt must receive the same rows.
    """
    staging_dir = Path(root, "_temporary")

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        folder = None
        for batch in filter(len, batches):
            folders, rows = batch.columns
            offsets = np.union1d(0, np.flatnonzero(folders.is_valid())).tolist()
            chunks = pc.binary_join(
                pa.ListArray.from_arrays([*offsets, len(rows)], rows),
                pa.scalar(b"\n", rows.type),
            )
            for name, chunk in zip(
                folders.take(offsets).to_pylist(), chunks.to_pylist()
            ):
                folder = name or folder
                yield folder, chunk

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        attempt_dir = staging_dir / str(task.taskAttemptId())
        parent = None
        for folder, chunks in groupby(iter_chunks(batches), itemgetter(0)):
            # Create one level at a time, so a task that outlives a failed job cannot recreate ``staging_dir``.
            if parent != (path := Path(folder)).parent:
                for parent in reversed(path.parents):
                    (attempt_dir / parent).mkdir(exist_ok=True)
            (attempt_dir / path).mkdir()
            with open(
                attempt_dir / path / f"part-{task.partitionId():05d}.csv", "wb"
            ) as file:
                file.write(f"{header}\n".encode())
                file.writelines(chunk + b"\n" for _, chunk in chunks)
        if parent is not None:
            yield pa.record_batch(
                {
                    "attempt": [attempt_dir.name],
                    "group": [f"group={task.partitionId()}"],
                }
            )

    # ``write_partition`` cannot distinguish task failure from end of input. Only a live task's row reaches this step.
    def commit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (task_output,) = batch.to_pylist()
            group_dir = Path(root, task_output["group"])
            try:
                (staging_dir / task_output["attempt"]).rename(group_dir)
            except OSError:
                if not group_dir.is_dir():
                    raise
            yield batch

    staging_dir.mkdir()
    try:
        attempts = lines.selectExpr("folder", "binary(line) AS line").mapInArrow(
            write_partition, _ATTEMPT_SCHEMA
        )
        attempts.mapInArrow(commit_task, _ATTEMPT_SCHEMA).write.format("noop").mode(
            "append"
        ).save()
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)
    Path(root, "_SUCCESS").touch()
