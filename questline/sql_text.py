"""Small helpers for writing the reference SQL (DuckDB dialect) kept beside each job.

The reference SQL states what a job returns, independently of the Spark
plan, and the tests compare the two. Raw tables are views under their names.
"""

from __future__ import annotations


def with_ctes(*ctes: str, select: str) -> str:
    """``WITH`` the given named subqueries, then ``select``."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + select.strip()


def exact_ratio(num: str, den: str, scale: int) -> str:
    """Rounded ``num / den`` (both integer-valued expressions) without floating point.

    Half away from zero at ``scale`` places, as a decimal; NULL when ``den`` is
    0 or NULL.
    """
    p = 10 ** scale
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"((sign({num}) * sign({den}) * ((2 * abs(({num})::HUGEINT) * {p} + abs(({den})::HUGEINT)) "
            f"// nullif(2 * abs(({den})::HUGEINT), 0)))::DECIMAL(38,0) * {unit})")


def new_york_to_utc(col: str) -> str:
    """New York wall time to UTC wall time; the repeated autumn hour takes the earlier instant."""
    later = f"timezone('America/New_York', {col})"
    earlier = f"to_timestamp(epoch({later}) - 3600)"
    return (f"(CASE WHEN timezone('America/New_York', {earlier}) = {col} "
            f"THEN timezone('UTC', {earlier}) ELSE timezone('UTC', {later}) END)")
