"""Rules for the parameters of a top-products request.

``limit`` is 1 to 100, ``period`` is ``<hours>h`` with 1 to 24 hours and
``metric`` is ``views``. Numbers are an optional ``+`` followed by decimal
digits; case and white space matter. The same rules exist as Python checks
(for job arguments) and as column expressions (for a table of raw requests).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LIMIT, MAX_LIMIT = 1, 100
MIN_HOURS, MAX_HOURS = 1, 24
# Metric name -> (rollup table, summed column).
METRICS = {"views": ("views_per_minute", "views")}

_NUMBER = r"^\+?[0-9]+\z"
_PY_NUMBER = re.compile(r"\+?[0-9]+")


class InvalidPeriod(ValueError):
    """Period text that is not ``<digits>h`` (``invalid_format``) or outside 1-24 h (``out_of_range``)."""

    def __init__(self, code: str, period):
        super().__init__(f"{code}: {period!r}")
        self.code = code


def check_period(period: str) -> int:
    """Hours of a valid period, else :class:`InvalidPeriod` with its code."""
    if not isinstance(period, str) or not period.endswith("h"):
        raise InvalidPeriod("invalid_format", period)
    digits = period[:-1]
    if not _PY_NUMBER.fullmatch(digits):
        raise InvalidPeriod("invalid_format", period)
    hours = int(digits)
    if not MIN_HOURS <= hours <= MAX_HOURS:
        raise InvalidPeriod("out_of_range", period)
    return hours


def check_limit(limit) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or not MIN_LIMIT <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer from {MIN_LIMIT} to {MAX_LIMIT}: {limit!r}")
    return limit


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(METRICS)}")
    return metric


def _number_value(text: Column) -> Column:
    """Value of an optional ``+`` and decimal digits, capped so huge numbers stay huge."""
    digits = F.regexp_replace(text, r"^\+?0*", "")
    return F.when(F.length(digits) > 12, F.lit(10**12)).otherwise(
        F.coalesce(F.nullif(digits, F.lit("")).try_cast("long"), F.lit(0))
    )


def limit_value(limit_param: Column) -> Column:
    """The limit as an integer when valid, else NULL."""
    value = _number_value(limit_param)
    ok = F.coalesce(limit_param.rlike(_NUMBER), F.lit(False)) & value.between(MIN_LIMIT, MAX_LIMIT)
    return F.when(ok, value.cast("int"))


def period_error(period: Column) -> Column:
    """NULL for a valid period, else ``invalid_format`` or ``out_of_range``."""
    prefix = F.substring(period, F.lit(1), F.length(period) - 1)
    well_formed = F.coalesce(period.endswith("h"), F.lit(False)) & F.coalesce(prefix.rlike(_NUMBER), F.lit(False))
    in_range = _number_value(prefix).between(MIN_HOURS, MAX_HOURS)
    return (
        F.when(~well_formed, F.lit("invalid_format"))
        .when(~in_range, F.lit("out_of_range"))
        .otherwise(F.lit(None).cast("string"))
    )


def period_hours(period: Column) -> Column:
    prefix = F.substring(period, F.lit(1), F.length(period) - 1)
    return F.when(period_error(period).isNull(), _number_value(prefix).cast("int"))


def metric_error(metric: Column) -> Column:
    return F.when(~F.coalesce(metric.isin(*METRICS), F.lit(False)), F.lit("unknown_metric"))
