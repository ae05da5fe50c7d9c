"""Fault injection for crashing a job at a chosen point during a write."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tillflow.sources.files import HadoopFileSystem

_CRASH_MESSAGE = "crash staged by a test"


@contextmanager
def crash_after_move(target_pattern: str, occurrence: int = 1) -> Iterator[None]:
    """Inject a crash right after a file is moved to a path matching ``target_pattern``, and expect the block to raise.

    Use ``_writes/pending`` to fail after staging, ``.parquet`` during publishing, or ``_writes/done`` on completion.
    """
    original_move = HadoopFileSystem.move
    match_counter = count(1)

    def move_then_crash(fs: HadoopFileSystem, source: str, target: str) -> None:
        original_move(fs, source, target)
        if re.search(target_pattern, target) and next(match_counter) >= occurrence:
            raise RuntimeError(_CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_CRASH_MESSAGE
    ):
        patch.setattr(HadoopFileSystem, "move", move_then_crash)
        yield
