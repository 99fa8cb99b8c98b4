"""Helpers for column expressions that use higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(body: Callable[..., Column], **bindings: Column) -> Column:
    """Apply `body` to `bindings`, evaluating each once per row instead of once per iteration."""
    bindings_array = F.array(
        F.struct(*(value.alias(name) for name, value in bindings.items()))
    )
    return F.transform(
        bindings_array, lambda x: body(**{name: x[name] for name in bindings})
    )[0]
