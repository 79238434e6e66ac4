"""Optimizer barrier that prevents an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that downstream filters and projections reuse its result instead of recomputing it.

    When pushing a predicate below a projection, Spark inlines the column's expression at every reference.
    Predicates on a generator's output cannot be pushed down, so the value is exploded from a single-element array.
    """
    return explode(array(expr))
