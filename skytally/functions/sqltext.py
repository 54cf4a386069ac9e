"""Helpers for composing equivalent SQL text from common table expressions."""

from __future__ import annotations


def with_ctes(*parts: str) -> str:
    """``WITH`` the given CTE blocks, then the final query (the last part)."""
    *ctes, body = parts
    if not ctes:
        return body.strip()
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip()
