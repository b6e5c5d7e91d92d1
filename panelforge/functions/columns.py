"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTIZE_EPSILON = 1e-6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark treats NaN as a value that sorts above all."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def null_or_nan(c) -> Column:
    x = _col(c)
    return x.isNull() | F.isnan(x)


def quantize(c, step: float | None = None, offset: float = 0.0, scale: float | None = None,
             missing: int | None = -1) -> Column:
    """Recover the integer code under a noisy float.

    ``floor((x + offset) / step + 1e-6)``, or with ``scale`` given,
    ``floor((x + offset) * scale + 1e-6)``.  The small epsilon keeps values
    that land just below an integer (0.3 / 0.1) in the right bin.  A missing
    input gives ``missing`` (-1 by default, None keeps it missing).
    """
    x = nan_to_null(c)
    if scale is not None:
        raw = (x + F.lit(float(offset))) * F.lit(float(scale))
    else:
        raw = (x + F.lit(float(offset))) / F.lit(float(step))
    code = F.floor(raw + F.lit(QUANTIZE_EPSILON)).cast("int")
    return code if missing is None else F.coalesce(code, F.lit(int(missing)))


def code_map(c, mapping: dict, missing_code: int | None = None, strict: bool = True,
             name: str | None = None) -> Column:
    """Map exact string values to integer codes.

    A missing value gives ``missing_code`` when given; otherwise it is an
    unmapped value.  With ``strict`` an unmapped value fails the job with a
    message naming the column and the value.
    """
    x = _col(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(int(v))]
    looked = F.try_element_at(F.create_map(*pairs), x)
    if missing_code is not None:
        looked = F.when(x.isNull(), F.lit(int(missing_code))).otherwise(looked)
    if not strict:
        return looked.cast("int")
    label = name or (c if isinstance(c, str) else "column")
    msg = F.concat(F.lit(f"unmapped value in {label}: "),
                   F.coalesce(F.concat(F.lit("'"), x, F.lit("'")), F.lit("NULL")))
    return F.when(looked.isNull(), F.raise_error(msg).cast("int")).otherwise(looked).cast("int")


def safe_divide(a, b) -> Column:
    """a / b, NULL when either is NULL or b is 0 (never inf or NaN)."""
    a, b = _col(a), _col(b)
    return F.when(b == 0, F.lit(None).cast("double")).otherwise(F.try_divide(a, b))


def name_token(c, index: int, strict: bool = False) -> Column:
    """Token ``index`` (0-based, negative from the end) of a name split on '_'.

    A name with too few tokens gives NULL, or fails the job when ``strict``.
    """
    parts = F.split(_col(c), "_")
    pos = index + 1 if index >= 0 else index
    token = F.try_element_at(parts, F.lit(pos))
    if not strict:
        return token
    need = index + 1 if index >= 0 else -index
    msg = F.concat(F.lit(f"name has fewer than {need} tokens: "), _col(c))
    return F.when(F.size(parts) < need, F.raise_error(msg).cast("string")).otherwise(token)
