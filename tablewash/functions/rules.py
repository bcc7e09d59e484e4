"""The cleansing rule vocabulary and its extension point.

A rule is named in configuration as ``name`` or ``name: argument`` (split at
the first colon, both parts stripped of whitespace).  A *transform* rewrites a
column value; a *filter* rejects the whole row.  Each rule takes either no
argument or exactly one text argument.  Rules are turned into Spark ``Column``
expressions once per job, so cleansing runs inside the JVM with no Python on
the executors unless a user registers a Python-backed rule.

Built-in vocabulary (kept so that existing rule lists keep working):

* ``trim_whitespaces``: strip leading and trailing whitespace; NULL -> ''.
* ``remove_extra_whitespaces``: collapse whitespace runs to one space and
  strip the ends; NULL -> ''.
* ``skip_row_with_value: X``: reject the row when the value is non-NULL and
  contains the literal X (case-sensitive).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import WS_CHARS, collapse_ws, contains_literal, trim_ws

TRANSFORM = "transform"
FILTER = "filter"


class RuleError(ValueError):
    """A rule list or rule table that cannot be applied."""


@dataclass(frozen=True)
class Rule:
    name: str
    kind: str
    takes_arg: bool
    fn: Callable[..., Column]
    # True when a filter's predicate can never be NULL; it is then used as
    # is, which keeps it simple enough to push down into the file scan.
    never_null: bool = False

    def apply(self, value: Column, arg: str | None) -> Column:
        out = self.fn(value, arg) if self.takes_arg else self.fn(value)
        if self.kind == FILTER and not self.never_null:
            # A reject predicate must never be NULL, or a row would vanish
            # from both the accepted and the quarantined side.
            return F.coalesce(out, F.lit(False))
        return out


@dataclass(frozen=True)
class RuleStep:
    """One resolved rule of a column chain."""

    column: str
    order: int
    func_name: str
    rule: Rule
    arg: str | None


def split_rule_text(text: str) -> tuple[str, str | None]:
    """``'name: arg'`` -> ``('name', 'arg')``; ``'name'`` -> ``('name', None)``."""
    if ":" in text:
        name, arg = text.split(":", 1)
        return name.strip(WS_CHARS), arg.strip(WS_CHARS)
    return text.strip(WS_CHARS), None


class RuleRegistry:
    """Named rules available to rule lists and rule tables."""

    def __init__(self, rules: Iterable[Rule] = ()):
        self._rules: dict[str, Rule] = {}
        for r in rules:
            self._rules[r.name] = r

    def copy(self) -> RuleRegistry:
        return RuleRegistry(self._rules.values())

    def register_transform(self, name: str, fn: Callable[..., Column], takes_arg: bool = False) -> RuleRegistry:
        """Add a value rewrite ``fn(value[, arg]) -> Column``."""
        self._rules[name] = Rule(name, TRANSFORM, takes_arg, fn)
        return self

    def register_filter(self, name: str, fn: Callable[..., Column], takes_arg: bool = False) -> RuleRegistry:
        """Add a row filter ``fn(value[, arg]) -> boolean Column``; True rejects the row."""
        self._rules[name] = Rule(name, FILTER, takes_arg, fn)
        return self

    def names(self) -> list[str]:
        return sorted(self._rules)

    def get(self, name: str) -> Rule | None:
        return self._rules.get(name)

    def names_taking_arg(self) -> list[str]:
        return sorted(n for n, r in self._rules.items() if r.takes_arg)

    def names_without_arg(self) -> list[str]:
        return sorted(n for n, r in self._rules.items() if not r.takes_arg)

    def problem(self, name: str, arg: str | None) -> str | None:
        """Why ``name``/``arg`` is not a usable rule, or None."""
        rule = self.get(name)
        if rule is None:
            return "unknown_rule"
        if rule.takes_arg and (arg is None or arg == ""):
            return "bad_argument"
        if not rule.takes_arg and arg not in (None, ""):
            return "bad_argument"
        return None

    def step(self, column: str, order: int, func_name: str) -> RuleStep:
        name, arg = split_rule_text(func_name)
        problem = self.problem(name, arg)
        if problem:
            raise RuleError(f"{problem}: rule {func_name!r} for column {column!r}")
        rule = self._rules[name]
        return RuleStep(column, order, func_name, rule, arg if rule.takes_arg else None)


DEFAULT_RULES = RuleRegistry(
    [
        Rule("trim_whitespaces", TRANSFORM, False, trim_ws),
        Rule("remove_extra_whitespaces", TRANSFORM, False, collapse_ws),
        Rule("skip_row_with_value", FILTER, True, contains_literal, never_null=True),
    ]
)
