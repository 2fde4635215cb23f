"""Licence expressions such as `(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND Zlib`, and what they allow."""

import re
from collections.abc import Iterator, Sequence
from enum import IntEnum
from typing import NamedTuple


class LicenseCategory(IntEnum):
    """Licence categories from least to most restrictive. Unrecognized licences are treated as the most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


# Lowercase SPDX licence identifier prefixes, without version or variant suffixes.
LICENSE_FAMILIES = {
    LicenseCategory.PUBLIC_DOMAIN: "0bsd cc0 mit-0 pddl public-domain unlicense wtfpl",
    LicenseCategory.PERMISSIVE: "afl apache artistic bsd bsl cc-by isc mit ms-pl ncsa odc-by postgresql psf python x11 zlib",
    LicenseCategory.WEAK_COPYLEFT: "cddl cpl epl lgpl mpl ms-rl ofl",
    LicenseCategory.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl osl",
    LicenseCategory.RESTRICTED: "busl cc-by-nc cc-by-nd elastic proprietary reserved sspl",
}

# SPDX exceptions that let other works link to a copyleft work without inheriting its licence.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in LICENSE_FAMILIES.items()
    for family in families.split()
}
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(_CATEGORY_BY_FAMILY, key=len, reverse=True))})(?:[-+]|$)"
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[-.:][a-z0-9]+)*\+?)")


class _Operand(NamedTuple):
    terms: LicenseCategory
    name: str | None = None


def terms_of(identifier: str) -> LicenseCategory:
    """Return the category of the longest licence family prefix that matches the identifier."""
    match = _FAMILY_PATTERN.match(identifier)
    return _CATEGORY_BY_FAMILY[match[1]] if match else LicenseCategory.UNKNOWN


def tokenize_expression(text: str, start: int = 0) -> list[str]:
    """Tokenize the expression at offset `start` in lowercase text, stopping at the end of the line or trailing prose."""
    tokens: list[str] = []
    while match := _TOKEN_PATTERN.match(text, start):
        is_complete = tokens and (tokens[-1] == ")" or _is_identifier(tokens[-1]))
        if is_complete and (match[1] == "(" or _is_identifier(match[1])):
            break
        tokens.append(match[1])
        start = match.end()
    return tokens


def licenses_in(tokens: Sequence[str]) -> list[str]:
    """Return the licence identifiers in an expression, excluding exceptions."""
    return [
        token
        for previous, token in zip(["", *tokens], tokens)
        if _is_identifier(token) and previous != "with"
    ]


def evaluate_expression(tokens: Sequence[str]) -> LicenseCategory:
    """Return the least restrictive category allowed: OR offers a choice, AND requires both, WITH adds an exception.

    Raises `ValueError` if the expression is malformed.
    """
    stack: list[_Operand] = []
    for token in _to_postfix(tokens):
        if _is_identifier(token):
            stack.append(_Operand(terms_of(token), token))
        else:
            right, left = stack.pop(), stack.pop()
            stack.append(_Operand(_apply_operator(token, left, right)))
    return stack[0].terms


def _to_postfix(tokens: Sequence[str]) -> Iterator[str]:
    """Convert to postfix with Dijkstra's shunting-yard algorithm. It is iterative, so nesting depth is unlimited."""
    operator_stack: list[str] = []
    expects_operand = True
    for token in tokens:
        if expects_operand != (token == "(" or _is_identifier(token)):
            raise ValueError(f"unexpected {token!r}")
        expects_operand = token == "(" or token in _PRECEDENCE
        if _is_identifier(token):
            yield token
            continue
        while (
            token != "("
            and operator_stack
            and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE.get(token, 1)
        ):
            yield operator_stack.pop()
        if token != ")":
            operator_stack.append(token)
        elif operator_stack:
            operator_stack.pop()
        else:
            raise ValueError("a bracket is closed but was not opened")
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    yield from reversed(operator_stack)


def _apply_operator(operator: str, left: _Operand, right: _Operand) -> LicenseCategory:
    if operator == "or":
        return min(left.terms, right.terms)
    if operator == "and":
        return max(left.terms, right.terms)
    if left.name is None or right.name is None:
        raise ValueError("WITH joins one licence and one exception")
    has_linking_exception = (
        left.terms == LicenseCategory.COPYLEFT
        and right.name.startswith(LINKING_EXCEPTIONS)
    )
    return LicenseCategory.WEAK_COPYLEFT if has_linking_exception else left.terms


def _is_identifier(token: str) -> bool:
    return token not in _PRECEDENCE and token not in ("(", ")")
