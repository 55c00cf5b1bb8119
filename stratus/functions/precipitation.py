"""Precipitation arithmetic of the daily counter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def precip_tenths(one_hour_precip: Column | str) -> Column:
    """Whole tenths of a millimetre of one reading, as the daily counter adds them.

    Negative values count 0; otherwise the value times 10 is truncated toward zero in
    double precision, per reading (0.29 mm gives 2, so 0.29 + 0.29 totals 4 tenths).
    Null stays null. Sum them with ``total_tenths``, which absurd values cannot make fail.
    """
    p = F.col(one_hour_precip) if isinstance(one_hour_precip, str) else one_hour_precip
    return (
        F.when(p.isNull(), F.lit(None).cast("long"))
        .when(p < 0, F.lit(0).cast("long"))
        .otherwise(F.floor(p * F.lit(10.0)).cast("long"))
    )


def total_tenths(tenths: Column | str) -> Column:
    """Sum of tenths, null without any value. A sum beyond the range of a long stays at its
    end, so that totals built on it never come out smaller for it."""
    return F.coalesce(F.try_sum(tenths), F.when(F.count(tenths) > 0, F.lit(2**63 - 1)))
