"""Let bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not apply common subexpression elimination inside conditional branches or
    generators, which is costly when the subexpression parses a document.
    """
    return F.transform(F.array(value), body)[0]
