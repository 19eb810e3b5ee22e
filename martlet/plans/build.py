"""Write relations level by level: parents before children, siblings together.

Spark runs jobs submitted from several driver threads at the same time, so the
writes of one level (which do not depend on each other) share the cluster instead
of queueing. A level starts only after every write of the previous one finished.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor


def run_together(steps: Sequence[Callable[[], object]]) -> list:
    """Run independent steps concurrently and return their results in order."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def build_in_levels(levels: Sequence[Sequence[Callable[[], object]]]) -> None:
    """Run each level's steps together, one level after another."""
    for level in levels:
        run_together(level)
