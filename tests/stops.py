"""Fault injection that simulates a crash immediately before or after a commit."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from pitwall.sources.files import Folder


class Stopped(Exception):
    pass


@contextmanager
def stopping(after_commit: bool = False, commits_before: int = 0):
    original_publish = Folder.publish
    commit_counter = count()

    def publish_with_failure(*args):
        if next(commit_counter) < commits_before:
            return original_publish(*args)
        if after_commit:
            original_publish(*args)
        raise Stopped

    with mock.patch.object(Folder, "publish", publish_with_failure):
        yield
