"""Fault injection helpers that simulate a cluster failure at a chosen job step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(
    owner: object, step: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure on call number ``call`` of ``owner.step`` and expect the block to raise it.

    The failure occurs before the step runs, or right after it if ``after`` is true.
    """
    original = getattr(owner, step)
    call_counter = count(1)

    def failing_step(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, step, failing_step)
        yield


def list_parquet_files(directory) -> set:
    """List Parquet files recursively. File names are unique per write, so a rewrite changes the returned set."""
    return set(directory.rglob("part-*.parquet"))
