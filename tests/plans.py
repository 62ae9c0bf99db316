"""Helpers for inspecting shuffles in a DataFrame's physical plan."""

import re


def shuffled_types(df, column: str) -> list[str]:
    """Return the column's data type in each shuffle exchange that includes it."""
    data_types = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        plan = stack.pop()
        stack += [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName() == "Exchange":
            data_types += re.findall(
                rf"[<,]{column}:(\w+)", plan.schema().catalogString()
            )
    return data_types
