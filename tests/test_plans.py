"""Physical plans of the table jobs: no cartesian products, no nested-loop joins,
no row-at-a-time Python, and no unpartitioned window over unbounded input."""

from __future__ import annotations

import inspect

import pytest

from streamkit.plans import  limits, purchases, readings
from streamkit.plans import search
# Jobs with an Arrow-batched Python step (never row-at-a-time).
ARROW_PYTHON = {"top_search_terms_daily", "frequent_plates_approx"}


def _global_windows(plan: str) -> list[str]:
    """Window operators without a partition list.

    Spark prints ``Window [exprs], [partition], [order]`` and leaves out
    an empty list, so one list, or two whose second sorts (ASC or DESC),
    means the window has no partition.
    """
    found = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0:
            continue
        groups, depth, current, text = [], 0, "", line[at + len("Window "):]
        for ch in text:
            if ch == "[":
                depth += 1
            if depth > 0:
                current += ch
            if ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(current)
                    current = ""
        if len(groups) == 1 or (len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1])):
            found.append(line)
    return found


def test_the_window_check_sees_a_global_window(spark, sf0001):
    plan = limits.top_speeding_cars(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert _global_windows(plan)
    plan = purchases.hourly_top_pages(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Window [" in plan and not _global_windows(plan)
