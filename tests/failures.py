"""Fault injection helpers that simulate a job crashing at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from watchstats.sources import filesystem


class Stopped(Exception):
    pass


@contextmanager
def stop_at_commit(commit_number: int, *, after: bool = False) -> Iterator[None]:
    """Raise `Stopped` at the nth table commit, once its data is written: before committing, or after if `after` is set."""
    create_text = filesystem.create_text
    call_counter = count(1)

    def create_text_or_fail(*args) -> None:
        should_fail = next(call_counter) == commit_number
        if after or not should_fail:
            create_text(*args)
        if should_fail:
            raise Stopped

    with patch.object(filesystem, "create_text", create_text_or_fail):
        yield
