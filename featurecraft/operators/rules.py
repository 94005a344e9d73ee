"""Readable rules from a fitted decision tree."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONDITION = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


@dataclass(frozen=True)
class Rule:
    """The conditions (column, ``<=`` or ``>``, number) that lead to one leaf."""

    conditions: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " and ".join(f"{column} {sign} {number!r}" for column, sign, number in self.conditions) or "true"

    def holds(self) -> Column:
        """Whether a row meets all conditions. Its columns must not be NULL."""
        met = F.lit(True)
        for column, sign, number in self.conditions:
            met = met & (F.col(column) <= number if sign == "<=" else F.col(column) > number)
        return met


def tree_rules(model, columns: Sequence[str]) -> list[Rule]:
    """One rule per leaf of a fitted tree over numeric ``columns``; every row meets exactly one of them."""
    rules, path = [], []
    for line in model.toDebugString.splitlines()[1:]:
        if found := _CONDITION.match(line):
            indent, feature, sign, number = found.groups()
            path = [step for step in path if step[0] < len(indent)] + [(len(indent), (columns[int(feature)], sign, float(number)))]
        elif "Predict" in line:
            depth = len(line) - len(line.lstrip())
            rules.append(Rule(tuple(condition for indent, condition in path if indent < depth)))
    return rules
