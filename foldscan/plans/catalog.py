"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldscan.plans import learning, migrations, reports, stages, store, streams, terms

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: member
        for module in (terms, migrations, stages, store, reports, streams, learning)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
