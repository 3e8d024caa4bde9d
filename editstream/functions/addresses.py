"""Tests for user names that are network addresses (unregistered editors)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One IPv4 number, 0 to 255, without leading zeros beyond a lone 0.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_V4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEX = r"[0-9A-Fa-f]{1,4}"


def _groups(n: int) -> str:
    """n colon-joined hex groups."""
    return "" if n == 0 else rf"{_HEX}(?::{_HEX}){{{n - 1}}}"


def _ipv6_pattern() -> str:
    # Eight groups, or at most seven around one '::'. A dotted IPv4 tail
    # stands for the last two groups.
    forms = [rf"(?:{_HEX}:){{7}}{_HEX}", rf"(?:{_HEX}:){{6}}{_V4}"]
    for left in range(8):
        right_max = 7 - left
        right = rf"(?:{_HEX}(?::{_HEX}){{0,{right_max - 1}}})?" if right_max else ""
        forms.append(f"{_groups(left)}::{right}")
    for left in range(6):
        forms.append(rf"{_groups(left)}::(?:{_HEX}:){{0,{5 - left}}}{_V4}")
    return "^(?:" + "|".join(forms) + r")\z"


IPV4_PATTERN = rf"^{_V4}\z"
IPV6_PATTERN = _ipv6_pattern()


def is_ip_address(name: Column) -> Column:
    """True when the text, untrimmed, is an IPv4 or IPv6 address; never null."""
    return F.coalesce(name.rlike(IPV4_PATTERN) | name.rlike(IPV6_PATTERN), F.lit(False))
