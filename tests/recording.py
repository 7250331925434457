"""Test helpers for recording executor calls and injecting failures."""

import uuid
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

from lullwatch.streaming.runtime import RunOptions


class Recorder:
    """A callable that records each call's text in a file, so that it works across processes."""

    def __init__(self, folder: Path):
        self._folder = folder
        folder.mkdir()

    def __call__(self, text: str) -> None:
        (self._folder / uuid.uuid4().hex).write_bytes(text.encode())

    def seen(self) -> list[str]:
        return sorted(file.read_bytes().decode() for file in self._folder.iterdir())


def crash(*arguments: object) -> None:
    """Raise an OSError to simulate a failing job step."""
    raise OSError("made-up crash")


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after its last row to force a retry."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            crash()

    return df.mapInArrow(fail_after_last_batch, df.schema)


def remove_last_commit(options: RunOptions) -> None:
    """Delete the latest checkpoint commit to simulate a crash between processing a batch and committing it."""
    commits_dir = Path(options.checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
