"""Helpers that avoid re-evaluating or rebuilding expensive expressions."""

from collections.abc import Callable, Hashable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into every predicate it pushes down, but cannot push
    a predicate below the generator that produces its column.
    """
    return explode(array(expr))


def built_once(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a large expression that takes hundreds of JVM calls to build.

    The expression is bound to that JVM, so it is cached per SparkContext.
    """

    @cache
    def build_cached(_: SparkContext, *args: Hashable) -> Column:
        return builder(*args)

    @wraps(builder)
    def wrapper(*args: Hashable) -> Column:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
