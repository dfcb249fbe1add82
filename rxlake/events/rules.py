"""Declarative validation: compile a list of rules into one expression that lists each row's violations."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxlake.functions.text import sql_list


@dataclass(frozen=True)
class ValidationRule:
    """A violation code and the SQL condition that triggers it.

    A null condition is treated as false. If ``event_types`` is set, the rule applies only to those types.
    """

    code: str
    broken_when: str
    event_types: tuple[str, ...] = ()

    def as_sql(self) -> str:
        """Return a SQL expression that evaluates to the code if the rule is violated, and null otherwise."""
        type_filter = (
            f"event_type IN {sql_list(self.event_types)} AND "
            if self.event_types
            else ""
        )
        return f"CASE WHEN {type_filter}({self.broken_when}) THEN '{self.code}' END"


def violation_codes(rules: Iterable[ValidationRule]) -> Column:
    """Return the comma-separated codes of all violated rules in rule order, or an empty string if there are none."""
    return F.expr(f"concat_ws(',', {', '.join(rule.as_sql() for rule in rules)})")
