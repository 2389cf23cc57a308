"""Binding of analysis roles to the columns of an arbitrary sales table by header text.

Each role takes the first column, in header order, whose name contains one of the role's
keywords. Matching is case-sensitive and the order of keywords has no effect. One column
may take two roles. Any role can instead be given explicitly.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

# Header keywords of each analysis role.
ROLE_KEYWORDS = {
    "date": ("Date", "Time"),
    "customer": ("Customer", "Name"),
    "amount": ("Total", "Amount", "Price", "Value"),
    "product": ("Product", "Item", "Description", "SKU"),
}
REQUIRED_ROLES = ("date", "customer", "amount")


class MissingRoleError(ValueError):
    """A table lacks a column for a required role."""


@dataclass(frozen=True)
class Roles:
    date: str
    customer: str
    amount: str
    product: str | None = None


def match_roles(columns: list[str]) -> dict[str, str | None]:
    """For each role, the first column whose name contains one of its keywords, or None."""
    found: dict[str, str | None] = {}
    for role, words in ROLE_KEYWORDS.items():
        found[role] = next((c for c in columns if any(w in c for w in words)), None)
    return found


def candidates(columns: list[str], role: str) -> list[str]:
    return [c for c in columns if any(w in c for w in ROLE_KEYWORDS[role])]


def bind_roles(columns: list[str], **explicit: str | None) -> Roles:
    """Bind roles by header text, with explicit column names taking precedence.

    Raises MissingRoleError naming the first required role without a column. Warns when
    a role has several candidate columns, so that a user can see which one was taken.
    """
    found = match_roles(columns)
    for role, column in explicit.items():
        if role not in ROLE_KEYWORDS:
            raise ValueError(f"unknown role {role!r}")
        if column is not None:
            if column not in columns:
                raise MissingRoleError(f"column {column!r} given for role {role!r} is not in the table")
            found[role] = column
    for role in REQUIRED_ROLES:
        if found[role] is None:
            raise MissingRoleError(
                f"no {role} column: the header needs a column whose name contains one of "
                f"{', '.join(ROLE_KEYWORDS[role])}"
            )
    for role, column in found.items():
        if role not in explicit and column is not None and len(candidates(columns, role)) > 1:
            warnings.warn(
                f"role {role!r} bound to {column!r}; other candidates: "
                f"{', '.join(c for c in candidates(columns, role) if c != column)}",
                stacklevel=2,
            )
    return Roles(found["date"], found["customer"], found["amount"], found["product"])


def role_rows(table_name: str, columns: list[str]) -> list[tuple[str, str, str, bool]]:
    """(table, role, column, usable) for each role found in a header."""
    found = match_roles(columns)
    usable = all(found[r] is not None for r in REQUIRED_ROLES)
    return [(table_name, role, col, usable) for role, col in found.items() if col is not None]
