"""Helpers for injecting a failure at a given job step and detecting which files a job changed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

INTERRUPTION_MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(
    owner: object, step: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[pytest.ExceptionInfo[Exception]]:
    """Patch `owner.step` to raise when its arguments satisfy `when`, and assert that the block raises that error."""
    original = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError(INTERRUPTION_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INTERRUPTION_MESSAGE
    ) as exc_info:
        patch.setattr(owner, step, inject_failure)
        yield exc_info


def list_data_files(data_dir: str | Path) -> set[Path]:
    """List Parquet part files recursively. File names are unique per write, so equal sets mean nothing was written."""
    return set(Path(data_dir).rglob("part-*.parquet"))


def find_rewritten_folders(data_dir: str | Path, files_before: set[Path]) -> set[Path]:
    """Return the directories with files added or removed since `list_data_files` returned `files_before`."""
    return {file.parent for file in files_before ^ list_data_files(data_dir)}
