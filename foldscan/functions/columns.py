"""General-purpose helpers for building column expressions."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    inline,
    lit,
    min_by,
    negate,
    pmod,
    struct,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def select_case(selector: Column, cases: Mapping[str, Column]) -> Column:
    """Return the case matching ``selector``, or null if none matches. Other cases are not evaluated."""
    (name, value), *remaining_cases = cases.items()
    case_expr = when(selector == name, value)
    for name, value in remaining_cases:
        case_expr = case_expr.when(selector == name, value)
    return case_expr


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def most_frequent(value: str, count_col: str) -> Column:
    """Return the value with the highest count in each group, breaking ties by the smallest value."""
    return min_by(value, struct(negate(count_col), value))


def sum_if(condition: Column, amount_col: str) -> Column:
    """Sum ``amount_col`` over the rows matching ``condition``; return 0 if none match."""
    return F.sum(when(condition, col(amount_col)).otherwise(0))


def explode_symmetric_pair(
    left_col: str, right_col: str, first_alias: str, second_alias: str
) -> Column:
    """Explode a pair into two rows, one per ordering, with columns ``first_alias`` and ``second_alias``."""
    orderings = [(left_col, right_col), (right_col, left_col)]
    return inline(
        array(
            *[
                struct(col(a).alias(first_alias), col(b).alias(second_alias))
                for a, b in orderings
            ]
        )
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, avoiding the cast to double that ``/`` applies."""
    divisor_lit = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_lit), divisor_lit)
