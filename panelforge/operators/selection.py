"""Feature selection: constant columns, null rates, L1 fits and tree gains.

Decisions are made once when fitting (on training data) and applied
unchanged to later data, so a transformed table always has the same schema.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.columns import null_or_nan


class ConstantColumnFilter:
    """Drops columns whose maximum equals their minimum over the fitting data.

    ``prefix`` limits the candidates; ``keep`` columns are never dropped.  The
    fit is one aggregation of ``min``/``max`` over all candidate columns.
    """

    def __init__(self, prefix: str = "", keep=(), columns=None):
        self.prefix, self.keep, self.columns = prefix, list(keep), columns

    def fit(self, df: DataFrame) -> "ConstantColumnModel":
        cands = self.columns or [c for c in df.columns if c.startswith(self.prefix) and c not in self.keep]
        if not cands:
            return ConstantColumnModel({}, self.keep)
        row = df.agg(*[F.min(c).alias(f"mn{i}") for i, c in enumerate(cands)],
                     *[F.max(c).alias(f"mx{i}") for i, c in enumerate(cands)]).first()
        kept = {c: not (row[f"mn{i}"] == row[f"mx{i}"]) for i, c in enumerate(cands)}
        return ConstantColumnModel(kept, self.keep)


class ConstantColumnModel:
    def __init__(self, kept: dict, keep=()):
        self.kept, self.keep = dict(kept), list(keep)

    def dropped(self) -> list[str]:
        return [c for c, k in self.kept.items() if not k]

    def transform(self, df: DataFrame) -> DataFrame:
        drop = [c for c in self.dropped() if c in df.columns and c not in self.keep]
        return df.drop(*drop)

    def decisions(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("column_name", T.StringType()),
                               T.StructField("kept", T.BooleanType())])
        return spark.createDataFrame([(c, bool(k)) for c, k in self.kept.items()], schema)

    def to_json(self) -> str:
        return json.dumps({"kept": self.kept, "keep": self.keep})

    @classmethod
    def from_json(cls, s: str) -> "ConstantColumnModel":
        d = json.loads(s)
        return cls(d["kept"], d["keep"])


def _q(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def null_shares(df: DataFrame, columns) -> DataFrame:
    """``(feature, null_share)`` for each column; NaN counts as null.

    One aggregation over all columns, declared as SQL text, then an unpivot
    of the single result row.
    """
    cols = list(columns)
    if not cols:
        return df.sparkSession.createDataFrame([], "feature string, null_share double")

    def missing(c):
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            return f"({_q(c)} IS NULL OR isnan({_q(c)}))"
        return f"({_q(c)} IS NULL)"
    shares = df.agg(*[F.expr(f"avg(CAST({missing(c)} AS DOUBLE)) AS `s{i}`") for i, c in enumerate(cols)])
    items = ", ".join("named_struct('feature', '" + c.replace("'", "\\'") + f"', 'null_share', `s{i}`)"
                      for i, c in enumerate(cols))
    return shares.selectExpr(f"inline(array({items}))")


def select_by_null_rate(df: DataFrame, columns=None, threshold: float = 0.5, prefix: str = "fe_") -> DataFrame:
    """Columns whose share of nulls is strictly below ``threshold``."""
    cols = columns or [c for c in df.columns if c.startswith(prefix)]
    return null_shares(df, cols).where(F.col("null_share") < threshold)
