"""Vector arithmetic on ``array<float>`` columns, computed in double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    """Sum of element products in double; null when either side is null."""
    products = F.zip_with(_col(a), _col(b),
                          lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def squared_norm(a: Column | str) -> Column:
    return F.aggregate(_col(a), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def cosine(a: Column | str, b: Column | str) -> Column:
    """``dot / sqrt(|a|^2 |b|^2)``; 0 when either vector is all zero."""
    na, nb = squared_norm(a), squared_norm(b)
    return (F.when((na == 0) | (nb == 0), F.lit(0.0))
            .otherwise(dot(a, b) / F.sqrt(na * nb)))


def euclidean(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance between two vectors of equal width."""
    diffs = F.zip_with(_col(a), _col(b),
                       lambda x, y: (x.cast("double") - y.cast("double"))
                       * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x))


def has_width(a: Column | str, width: int) -> Column:
    """True for a non-null vector of exactly ``width`` values."""
    c = _col(a)
    return c.isNotNull() & (F.size(c) == width)
