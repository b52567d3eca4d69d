"""Wildcard rule tables applied to facts.

A rule row lists criteria; a null criterion is a wildcard. A fact matches a
rule when every non-null criterion equals the fact's value in the same column
(case-sensitive; a null fact value only matches a wildcard). Rules are small,
fixed configuration tables. They reach the facts as one ordered array
computed by an uncorrelated scalar subquery: Spark evaluates it once, ships
the value with the plan, and every fact is matched with higher-order array
functions inside its own task. The facts are never shuffled or joined, and
the rule count is checked before use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on the number of rules carried inside the plan.
MAX_RULES = 10_000


def active_rules(rules: DataFrame, state_col: str = "state_rule", active: str = "active") -> DataFrame:
    """Rules whose state is exactly ``active`` (a null state is not active)."""
    return rules.where(F.col(state_col).eqNullSafe(F.lit(active)))


def rules_array(rules: DataFrame, order_col: str | None, fields: list[str],
                max_rules: int = MAX_RULES) -> Column:
    """Scalar-subquery column holding all rules as an array of structs.

    With ``order_col`` the structs start with it and the array is sorted by
    it, so the greatest matching element is the last rule in order. Fails the
    query when there are more than ``max_rules`` rules.
    """
    names = ([order_col] if order_col else []) + [f for f in fields if f != order_col]
    struct = F.struct(*[F.col(n) for n in names])
    too_many = F.count(F.lit(1)) > F.lit(max_rules)
    arr = F.sort_array(F.collect_list(struct)) if order_col else F.collect_list(struct)
    value = F.when(too_many, F.raise_error(F.lit(f"rule table exceeds {max_rules} rows"))
                   ).otherwise(arr)
    return rules.select(value.alias("rules")).scalar()


def _matches(rule: Column, criteria: dict[str, Column], any_value: bool) -> Column:
    cond = F.lit(True)
    if any_value:
        values = F.array(*criteria.values())
        for name in criteria:
            cond = cond & (rule[name].isNull() | F.array_contains(values, rule[name]))
    else:
        for name, value in criteria.items():
            cond = cond & (rule[name].isNull() | rule[name].eqNullSafe(value))
    return cond


def matches_any_rule(rules: Column, criteria: dict[str, Column], any_value: bool = False) -> Column:
    """True when some rule matches (an all-wildcard rule matches every fact).

    ``criteria`` maps each rule column to the fact column compared with it.
    ``any_value`` compares each rule value against all the fact's criteria
    values instead of its own column, which also matches values swapped
    between columns.
    """
    return F.exists(rules, lambda r: _matches(r, criteria, any_value))


def last_matching_rule(rules: Column, criteria: dict[str, Column], any_value: bool = False) -> Column:
    """Struct of the matching rule with the greatest order value, or null."""
    return F.array_max(F.filter(rules, lambda r: _matches(r, criteria, any_value)))


def matching_rules(rules: Column, criteria: dict[str, Column], any_value: bool = False) -> Column:
    """Array of every rule the fact matches, in the rules' order."""
    return F.filter(rules, lambda r: _matches(r, criteria, any_value))
