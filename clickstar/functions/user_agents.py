"""Default device dimension labels, from substring matching on common user agent families."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
OTHER = "Other"

# Each rule is a label and the substrings that must all occur. The first match wins, so
# browsers come before the ones whose tokens they also include.
_BROWSERS = (
    ("Edge", "Edg/"),
    ("Opera", "OPR/"),
    ("Samsung Internet", "SamsungBrowser/"),
    ("Chrome Mobile iOS", "CriOS/"),
    ("Firefox Mobile", "Firefox/", "Mobile"),
    ("Firefox", "Firefox/"),
    ("Chrome Mobile", "Chrome/", "Mobile"),
    ("Chrome", "Chrome/"),
    ("Mobile Safari", "Safari/", "Mobile"),
    ("Safari", "Safari/"),
)
_OPERATING_SYSTEMS = (
    ("Windows", "Windows"),
    ("iOS", "iPhone"),
    ("iOS", "iPad"),
    ("Android", "Android"),
    ("Chrome OS", "CrOS"),
    ("Mac OS X", "Mac OS X"),
    ("Linux", "Linux"),
)


def common_labels(user_agent: Column) -> dict[str, Column]:
    """Derive `browser`, `os` and `device_type`; all three are `Unknown` for a null user agent."""
    is_mobile = user_agent.contains("Mobile")
    device_type = (
        F.when(user_agent.isNull(), UNKNOWN)
        .when(
            user_agent.contains("iPad") | (user_agent.contains("Android") & ~is_mobile),
            "Tablet",
        )
        .when(user_agent.contains("iPhone") | is_mobile, "Mobile")
        .otherwise("Desktop")
    )
    return {
        "browser": _first_match(user_agent, _BROWSERS),
        "os": _first_match(user_agent, _OPERATING_SYSTEMS),
        "device_type": device_type,
    }


def _first_match(user_agent: Column, rules: Sequence[tuple[str, ...]]) -> Column:
    case_expr = F.when(user_agent.isNull(), UNKNOWN)
    for label, *substrings in rules:
        case_expr = case_expr.when(
            reduce(operator.and_, map(user_agent.contains, substrings)), label
        )
    return case_expr.otherwise(OTHER)
