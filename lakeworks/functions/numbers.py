"""Exact arithmetic with numbers cut off after some decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_off(value: Column | str, places: int = 2) -> Column:
    """A number cut off after ``places`` decimals, towards zero, as a decimal: 1.999 gives 1.99 and -1.999 gives -1.99."""
    exact = (F.col(value) if isinstance(value, str) else value).cast("decimal(38,10)")
    size = F.floor(F.abs(exact) * F.lit(10 ** places)).cast("decimal(27,0)")
    return (F.signum(exact).cast("int") * size / F.lit(10 ** places).cast("decimal(11,0)")).cast(f"decimal(38,{places})")


def percent_cut(part: str, whole: str) -> Column:
    """``part`` of ``whole`` in percent, from integer arithmetic, cut off after two decimals: 2 of 3 gives 66.66."""
    return (F.expr(f"({part} * 10000) div {whole}").cast("decimal(10,0)") / 100).cast("decimal(5,2)")
