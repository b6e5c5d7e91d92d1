"""Column-level helpers built from Spark's built-in functions (no Python UDFs)."""

from panelforge.functions.columns import (  # noqa: F401
    code_map,
    nan_to_null,
    null_or_nan,
    quantize,
    safe_divide,
    name_token,
)
