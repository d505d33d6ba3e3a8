"""Memoise Column expressions. Every Column operation is a JVM call, and the overhead adds up to seconds."""

from collections.abc import Callable, Hashable
from functools import cache, wraps

from pyspark import SparkContext


def built_once[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """Cache the result of ``build`` for hashable arguments such as column names. Calls with a Column bypass the cache.

    An expression is bound to the JVM that built it, so the cache key includes the active SparkContext.
    """

    @cache
    def cached_build(_context: SparkContext, *args: P.args, **kwargs: P.kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        if all(isinstance(value, Hashable) for value in (*args, *kwargs.values())):
            return cached_build(SparkContext._active_spark_context, *args, **kwargs)
        return build(*args, **kwargs)

    return wrapper
