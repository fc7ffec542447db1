"""Submitting independent Spark jobs side by side from driver threads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait


def run_together(*steps):
    """Run independent steps as concurrent Spark jobs; return their results in order.

    Small stages leave most cores idle, so independent tables finish sooner
    side by side.  Every step is waited for, and the first failure is raised,
    so a caller never reports figures from a partial run.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    return [f.result() for f in futures]
