"""SPDX licence expressions, such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from typing import NamedTuple

# Scores for how much a license restricts reuse, from public domain to all rights reserved.
FREE = 0.05
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
UNKNOWN = 0.5
COPYLEFT = 0.7
LIMITED_USE = 0.9
RESERVED = 1.0

# License families, keyed by the common prefix of their SPDX identifiers.
RESTRICTION_SCORES = {
    "cc0": FREE,
    "unlicense": FREE,
    "public-domain": FREE,
    "mit": PERMISSIVE,
    "apache": PERMISSIVE,
    "bsd": PERMISSIVE,
    "isc": PERMISSIVE,
    "zlib": PERMISSIVE,
    "cc-by": PERMISSIVE,
    "lgpl": WEAK_COPYLEFT,
    "mpl": WEAK_COPYLEFT,
    "epl": WEAK_COPYLEFT,
    "other": UNKNOWN,
    "gpl": COPYLEFT,
    "agpl": COPYLEFT,
    "gfdl": COPYLEFT,
    "cc-by-sa": COPYLEFT,
    "cc-by-nc": LIMITED_USE,
    "cc-by-nd": LIMITED_USE,
    "proprietary": RESERVED,
}

# Exceptions that let other works link to copyleft code without inheriting its license.
LINKING_EXCEPTIONS = (
    "classpath-",
    "gcc-",
    "llvm-",
    "linux-syscall-",
    "bison-",
    "autoconf-",
)

_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_FAMILY = re.compile(
    f"({'|'.join(sorted(RESTRICTION_SCORES, key=len, reverse=True))})(?![a-z0-9])"
)


class LicenseTerms(NamedTuple):
    """The license families in an expression and its overall restriction score."""

    labels: frozenset[str]
    restriction: float


def to_postfix(line: str) -> list[str]:
    """Convert the expression at the start of a line to postfix using the shunting-yard algorithm.

    Precedence is WITH, then AND, then OR; parsing is case-insensitive. Parsing stops at the first
    token that cannot continue the expression, such as a comment terminator. Raises ``ValueError``
    if an operand or closing parenthesis is missing at that point.
    """
    output = []
    operators = []
    depth = 0
    expects_operand = True
    line, position = line.lower(), 0
    while match := _TOKEN.match(line, position):
        token, position = match[1], match.end()
        if expects_operand:
            if token == "(":
                operators.append(token)
                depth += 1
            elif token == ")" or token in _PRECEDENCE:
                break
            else:
                output.append(token)
                expects_operand = False
        elif token == ")" and depth:
            while (operator := operators.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif _PRECEDENCE.get(token):
            while operators and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            expects_operand = True
        else:
            break
    if expects_operand or depth:
        raise ValueError("incomplete licence expression")
    return output + operators[::-1]


def evaluate_expression(line: str) -> LicenseTerms:
    """Evaluate the expression at the start of a line, raising ``ValueError`` if it is malformed.

    OR offers a choice, so it takes the less restrictive score; AND takes the more restrictive one.
    A linking exception reduces copyleft to weak copyleft, and other exceptions have no effect.
    """
    stack: list[str | LicenseTerms] = []
    for token in to_postfix(line):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            if not (isinstance(left, str) and isinstance(right, str)):
                raise ValueError("WITH takes one licence and one exception")
            labels, restriction = _resolve_terms(left)
            is_relaxed = restriction == COPYLEFT and right.startswith(
                LINKING_EXCEPTIONS
            )
            stack.append(
                LicenseTerms(labels, WEAK_COPYLEFT if is_relaxed else restriction)
            )
        else:
            left = _resolve_terms(left)
            right = _resolve_terms(right)
            combine = min if token == "or" else max
            restriction = combine(left.restriction, right.restriction)
            stack.append(LicenseTerms(left.labels | right.labels, restriction))
    return _resolve_terms(stack.pop())


def _resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    if not isinstance(operand, str):
        return operand
    family = match[1] if (match := _FAMILY.match(operand)) else "other"
    return LicenseTerms(frozenset([family]), RESTRICTION_SCORES[family])
