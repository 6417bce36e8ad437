"""Sentences of the plain-text reports. Spacing is part of the format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _s(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def timeline_line(idx, t, n) -> Column:
    """``<idx> : at time <t> <n> item(s) recorded.``"""
    return F.concat(_s(idx), F.lit(" : at time "), _s(t), F.lit(" "), _s(n), F.lit(" item(s) recorded."))


def cumulative_line(cum, t) -> Column:
    """``<cum> :<t>`` (no space after the colon)."""
    return F.concat(_s(cum), F.lit(" :"), _s(t))


def group_line(group_id, t) -> Column:
    """``group <group_id> : at time <t> one log item recorded.``"""
    return F.concat(F.lit("group "), _s(group_id), F.lit(" : at time "), _s(t), F.lit(" one log item recorded."))
