"""What the plan of a query that has run says about it."""

from __future__ import annotations


def shuffled_rows(df) -> int:
    """Rows that the exchanges of ``df`` have written; ``df`` must have been collected."""
    rows, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            plans.append(plan.plan())
        else:
            if name == "ShuffleExchangeExec":
                rows += plan.metrics().apply("shuffleRecordsWritten").value()
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return rows
