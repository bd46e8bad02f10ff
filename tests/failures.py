"""Fault injection for failing a job at a chosen point."""

from __future__ import annotations

import contextlib
import itertools
from collections.abc import Iterator

import pytest


@contextlib.contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch ``owner.name`` to raise on call number ``call``, and assert that the block fails."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
