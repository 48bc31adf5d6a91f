"""Array expressions that avoid quadratic cost in the array length."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, split, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark re-evaluates an expression inside a lambda for every element. Without this binding, a
    lambda that indexes into a text's word array would split the text once per word.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def constant_array(values: Iterable[int]) -> Column:
    """Build an array of longs from a single string literal, which the optimizer constant-folds."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def value_counts(array_expr: str) -> str:
    """Return SQL that pairs each distinct element of a null-free array with its count."""
    run_starts = (
        "filter(transform(a, (x, i) -> if(x <=> get(a, i - 1), -1, i)), i -> i >= 0)"
    )
    runs = "transform(s, (start, i) -> struct(a[start], coalesce(get(s, i + 1), size(a)) - start))"
    counts = f"transform(array({run_starts}), s -> {runs})[0]"
    return f"transform(array(sort_array({array_expr})), a -> {counts})[0]"
