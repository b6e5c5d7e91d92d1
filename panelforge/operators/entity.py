"""Per-entity summaries of a panel: one wide feature row per entity.

The feature blocks of the statement recipe (statistics, latest values, recent
changes, day gaps, rolling gap means, statement counts, null counts) are
declared on a :class:`FeatureRecipe` and compiled into three skew-safe Spark
branches that are joined on the entity key:

* **statistics** - one ``groupBy(entity).agg`` of declarative aggregates
  (``max``, ``min``, ``stddev_samp``, ``avg``, ``max_by``/``min_by`` for the
  latest/first non-null value, null counts).  All are partially aggregated on
  the map side, so an entity holding a third of all rows costs no more than
  any other.
* **latest rows** - ``row_number`` over the entity's rows from the latest,
  filtered to the few rows the positional blocks need.  Catalyst turns the
  filter into a partial ``WindowGroupLimit`` below the shuffle, so at most
  ``k`` rows per entity and map partition cross the network.
* **date runs** - rows are first counted per ``(entity, date)``; day gaps and
  rolling gap means are then computed on the short run-length sequence of
  distinct dates, with repeated dates contributing their zero gaps in closed
  form.  A window never sees more rows than an entity has distinct dates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.spec import PanelSpec


def _a(stat: str, col: str) -> str:
    return f"__a_{stat}__{col}"


def _b(back: int, col: str) -> str:
    return f"__b{back}__{col}"


def q(name: str) -> str:
    """A back-quoted column name for SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def _order_sql(spec: PanelSpec) -> str:
    return "struct(" + ", ".join(q(c) for c in (spec.time, *spec.tiebreak)) + ")"


def aggregate_sql(stat: str, col: str, spec: PanelSpec) -> str:
    """The Spark SQL aggregate for one named per-entity statistic of ``col``.

    Nulls are skipped; ``std``/``var`` are sample statistics (NULL for one
    value); ``last``/``first`` are the values on the latest/earliest row where
    the column is not null, so different columns may come from different rows.
    Expressions are built as SQL text so that a recipe of thousands of
    features is declared with one call per expression.
    """
    x = q(col)
    nn_order = f"CASE WHEN {x} IS NOT NULL THEN {_order_sql(spec)} END"
    simple = {"max": f"max({x})", "min": f"min({x})", "std": f"stddev_samp({x})", "var": f"var_samp({x})",
              "mean": f"avg({x})", "sum": f"sum({x})", "count": f"count({x})",
              "nunique": f"count(DISTINCT {x})", "last": f"max_by({x}, {nn_order})",
              "first": f"min_by({x}, {nn_order})", "median": f"percentile({x}, 0.5)",
              "nulls": f"count(1) - count({x})"}
    if stat in simple:
        return simple[stat]
    if stat.startswith("q") and stat[1:].isdigit():
        return f"percentile({x}, {int(stat[1:]) / 100.0})"
    raise ValueError(f"unknown aggregate: {stat}")


def aggregate_expr(stat: str, col: str, spec: PanelSpec) -> Column:
    return F.expr(aggregate_sql(stat, col, spec))


def _safe_div_sql(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN CAST(NULL AS DOUBLE) ELSE try_divide({a}, {b}) END"


# Statistics that the last-minus / last-over blocks compare the latest value to,
# in output order.
LAST_COMPARE_ORDER = ("first", "mean", "std", "max", "min")


@dataclass
class FeatureRecipe:
    """A declarative list of per-entity feature blocks.

    Each ``add_*`` method appends one block and names its output columns the
    way the statement recipe names them.  :meth:`transform` compiles all blocks into
    one plan; blocks never recompute what another block already aggregates.
    """

    spec: PanelSpec = field(default_factory=PanelSpec)
    outputs: list = field(default_factory=list)          # (name, Column over internals)
    _aggs: dict = field(default_factory=dict)            # internal name -> aggregate Column
    _stats: dict = field(default_factory=dict)           # internal name -> (statistic, column)
    _back_cols: set = field(default_factory=set)
    _back_depth: int = 0
    _gap_windows: set = field(default_factory=set)
    _recent_gaps: set = field(default_factory=set)
    _runs_needed: bool = False
    _rows_needed: bool = False

    # -- internals ---------------------------------------------------------
    def _need(self, stat: str, col: str) -> str:
        name = _a(stat, col)
        if name not in self._aggs:
            self._aggs[name] = f"{aggregate_sql(stat, col, self.spec)} AS {q(name)}"
            self._stats[name] = (stat, col)
        return q(name)

    def _need_back(self, col: str, depth: int) -> None:
        self._back_cols.add(col)
        self._back_depth = max(self._back_depth, depth)

    def _out(self, name: str, expr: Column) -> None:
        self.outputs.append((name, expr))

    # -- blocks ------------------------------------------------------------
    def add_stats(self, cols, aggs=("max", "min", "std", "mean", "last")) -> "FeatureRecipe":
        """fe_group_{agg}_key_ID_{col}: named statistics per entity."""
        for c in cols:
            for a in aggs:
                self._out(f"fe_group_{a}_key_ID_{c}", self._need(a, c))
        return self

    def add_custom(self, cols, funcs: dict) -> "FeatureRecipe":
        """fe_group_{name}_key_ID_{col} for user aggregates.

        ``funcs`` maps a name to a function ``Column -> aggregate Column``
        (e.g. ``lambda x: F.max(x) - F.min(x)``, or an order-aware one built
        on ``max_by``/``min_by`` over ``spec.order_key()``) or to a statistic
        name known to :func:`aggregate_sql`.  Such functions stay inside the
        JVM and are partially aggregated, so an entity with a third of all
        rows never has to fit in one task.
        """
        for name, fn in funcs.items():
            for c in cols:
                if isinstance(fn, str):
                    expr = self._need(fn, c)
                else:
                    internal = f"__u_{name}__{c}"
                    self._aggs[internal] = fn(F.col(c)).alias(internal)
                    expr = q(internal)
                self._out(f"fe_group_{name}_key_ID_{c}", expr)
        return self

    def add_last_minus(self, cols, aggs=LAST_COMPARE_ORDER) -> "FeatureRecipe":
        """fe_group_key_ID_last{s}_sub_{col} = last - s."""
        wanted = set(aggs)
        for c in cols:
            last = self._need("last", c)
            for s in LAST_COMPARE_ORDER:
                if s in wanted:
                    self._out(f"fe_group_key_ID_last{s}_sub_{c}", f"{last} - {self._need(s, c)}")
        return self

    def add_last_over(self, cols, aggs=LAST_COMPARE_ORDER) -> "FeatureRecipe":
        """fe_group_key_ID_last{s}_div_{col} = last / s; NULL for x/0 or NULL."""
        wanted = set(aggs)
        for c in cols:
            last = self._need("last", c)
            for s in LAST_COMPARE_ORDER:
                if s in wanted:
                    self._out(f"fe_group_key_ID_last{s}_div_{c}", _safe_div_sql(last, self._need(s, c)))
        return self

    def add_filled_ratio(self, cols, last_fill: float, first_fill: float, label: str) -> "FeatureRecipe":
        """fe_lastfirst_ratio_{label}_{col} = coalesce(last, a) / coalesce(first, b)."""
        for c in cols:
            num = f"coalesce({self._need('last', c)}, CAST({float(last_fill)!r} AS DOUBLE))"
            den = f"coalesce({self._need('first', c)}, CAST({float(first_fill)!r} AS DOUBLE))"
            self._out(f"fe_lastfirst_ratio_{label}_{c}", _safe_div_sql(num, den))
        return self

    def add_null_counts(self, cols) -> "FeatureRecipe":
        """fe_nullCount_{col}: rows minus non-null values."""
        for c in cols:
            self._out(f"fe_nullCount_{c}", self._need("nulls", c))
        return self

    def add_statement_count(self, full_length: int = 13) -> "FeatureRecipe":
        """fe_transaction_num (distinct dates) and its equals-``full_length`` flag."""
        self._runs_needed = True
        self._out("fe_transaction_num", "`__dates`")
        self._out(f"fe_is_transaction_num_over_{full_length}",
                  f"CAST(CASE WHEN `__dates` = {int(full_length)} THEN 1 ELSE 0 END AS INT)")
        return self

    def add_gap_stats(self, aggs=("max", "min", "mean", "std")) -> "FeatureRecipe":
        """fe_transaction_days_{agg}: statistics of the day gaps."""
        self._gap_windows.add(1)
        self._runs_needed = True
        for a in aggs:
            self._out(f"fe_transaction_days_{a}", q(f"__g1_{a}"))
        return self

    def add_rolling_gap_stats(self, window: int, aggs=("max", "min", "mean", "std")) -> "FeatureRecipe":
        """fe_transaction_days_rolling_{w}_{agg}: statistics of moving gap means."""
        self._gap_windows.add(window)
        self._runs_needed = True
        for a in aggs:
            self._out(f"fe_transaction_days_rolling_{window}_{a}", q(f"__g{window}_{a}"))
        return self

    def add_recent_gap(self, n: int) -> "FeatureRecipe":
        """fe_recentPayDiffBeforePay_recent_{n}: gap of the n-th latest row."""
        self._recent_gaps.add(n)
        self._runs_needed = True
        self._out(f"fe_recentPayDiffBeforePay_recent_{n}", q(f"__rg{n}"))
        return self

    def add_recent_diff(self, cols, interval: int = 1) -> "FeatureRecipe":
        """fe_recentDiff_interval_{n}_{col}: latest row minus the row n before it."""
        for c in cols:
            self._need_back(c, interval + 1)
            self._out(f"fe_recentDiff_interval_{interval}_{c}", f"{q(_b(1, c))} - {q(_b(1 + interval, c))}")
        return self

    def add_recent_mean(self, cols, window: int = 2) -> "FeatureRecipe":
        """fe_rollingMean_window_{n}_{col}: mean of the n latest rows, none skipped."""
        for c in cols:
            self._need_back(c, window)
            total = " + ".join(q(_b(i, c)) for i in range(1, window + 1))
            self._out(f"fe_rollingMean_window_{window}_{c}", f"({total}) / {float(window)!r}")
        return self

    def add_columns(self, name_exprs) -> "FeatureRecipe":
        """Extra outputs computed from already-declared internals."""
        for name, expr in name_exprs:
            self._out(name, expr)
        return self

    # -- compilation -------------------------------------------------------
    def feature_names(self) -> list[str]:
        return [n for n, _ in self.outputs]

    def _stats_branch(self, df: DataFrame) -> DataFrame:
        k = self.spec.entity
        aggs = [F.expr(a) if isinstance(a, str) else a for a in self._aggs.values()]
        return df.groupBy(k).agg(*(aggs or [F.count(F.lit(1)).alias("__rows")]))

    def _latest_branch(self, df: DataFrame) -> DataFrame | None:
        if not self._back_cols:
            return None
        sp = self.spec
        k, depth = sp.entity, self._back_depth
        cols = sorted(self._back_cols)
        order = [F.col(sp.time).desc(), *[F.col(c).desc() for c in sp.tiebreak]]
        w = Window.partitionBy(k).orderBy(*order)
        top = (df.select(k, sp.time, *sp.tiebreak, *cols)
                 .withColumn("__back", F.row_number().over(w))
                 .where(F.col("__back") <= depth))
        aggs = [F.expr(f"max(CASE WHEN `__back` = {b} THEN {q(c)} END) AS {q(_b(b, c))}")
                for c in cols for b in range(1, depth + 1)]
        return top.groupBy(k).agg(*aggs)

    def _runs_branch(self, df: DataFrame) -> DataFrame | None:
        if not self._runs_needed:
            return None
        return gap_summary(df, self.spec, sorted(self._gap_windows), sorted(self._recent_gaps))

    def transform(self, df: DataFrame) -> DataFrame:
        """One row per entity with every declared feature, in declaration order."""
        k = self.spec.entity
        out = self._stats_branch(df)
        for extra in (self._latest_branch(df), self._runs_branch(df)):
            if extra is not None:
                out = out.join(extra, k, "left")
        return self.finish(out)

    def finish(self, out: DataFrame) -> DataFrame:
        """The declared features from a table that holds what the blocks aggregate."""
        k = self.spec.entity
        if all(isinstance(e, str) for _, e in self.outputs):
            return out.selectExpr(q(k), *[f"{e} AS {q(n)}" for n, e in self.outputs])
        return out.select(k, *[(F.expr(e) if isinstance(e, str) else e).alias(n) for n, e in self.outputs])


def gap_summary(df: DataFrame, spec: PanelSpec, windows=(1,), recent=()) -> DataFrame:
    """Day-gap statistics per entity from the run-length sequence of dates.

    Rows are ordered by date, ties by the tie-break; the gap of a row is the
    whole days since the previous row (0 for a repeated date).  Per entity the
    result carries ``__dates`` (distinct dates), ``__g{w}_{max,min,mean,std}``
    for each window ``w`` (statistics over the means of ``w`` consecutive
    gaps; ``w = 1`` are the gaps themselves) and ``__rg{n}``, the gap of the
    ``n``-th latest row.

    The rows are first counted per ``(entity, date)``.  A date holding ``c``
    rows contributes its gap from the previous date followed by ``c - 1``
    zeros; only as many zeros as the windows and recent gaps reach over are
    materialised, the windows that lie wholly inside a longer zero run are added in closed form (mean 0).
    """
    runs = df.groupBy(spec.entity, spec.time).agg(F.count(F.lit(1)).alias("__c"))
    return run_gap_summary(runs, spec, windows, recent)


def run_gap_summary(runs: DataFrame, spec: PanelSpec, windows=(1,), recent=()) -> DataFrame:
    """:func:`gap_summary` of rows already counted per entity and date, as ``__c``."""
    k, t = spec.entity, spec.time
    if not windows:
        windows = (1,)
    reach = max([1, *[w - 1 for w in windows], *recent])
    by_date = Window.partitionBy(k).orderBy(t)
    head = F.datediff(F.col(t), F.lag(t).over(by_date))
    zeros = F.col("__c") - 1
    runs = runs.select(
        k, t, "__c",
        F.concat(
            F.when(head.isNotNull(), F.array(head)).otherwise(F.array().cast("array<int>")),
            F.array_repeat(F.lit(0), F.least(zeros, F.lit(reach)).cast("int")),
        ).alias("__elems"),
        *[(F.greatest(zeros - w + 1, F.lit(0)) - F.greatest(F.least(zeros, F.lit(reach)) - w + 1, F.lit(0)))
          .cast("long").alias(f"__k{w}") for w in windows],
    )
    elems = runs.select(k, t, *[f"__k{w}" for w in windows],
                        F.posexplode_outer("__elems").alias("__pos", "__g"))
    seq = Window.partitionBy(k).orderBy(F.col(t), F.col("__pos").asc_nulls_first())
    cols = [k, t, "__pos", "__g", *[f"__k{w}" for w in windows]]
    exprs = []
    for w in windows:
        frame = seq.rowsBetween(-(w - 1), 0)
        exprs.append(F.when(F.count("__g").over(frame) == w, F.avg("__g").over(frame)).alias(f"__m{w}"))
    if recent:
        back_w = Window.partitionBy(k).orderBy(F.col(t).desc(), F.col("__pos").desc_nulls_last())
        exprs.append(F.row_number().over(back_w).alias("__back"))
    seqdf = elems.select(*cols, *exprs)

    first_elem = F.coalesce(F.col("__pos"), F.lit(0)) == 0
    aggs = [F.sum(F.when(first_elem, 1).otherwise(0)).cast("long").alias("__dates")]
    for w in windows:
        m = F.col(f"__m{w}")
        aggs += [
            F.count(m).alias(f"__n{w}"), F.sum(m).alias(f"__s{w}"), F.sum(m * m).alias(f"__q{w}"),
            F.max(m).alias(f"__x{w}"), F.min(m).alias(f"__i{w}"),
            F.sum(F.when(first_elem, F.col(f"__k{w}")).otherwise(0)).cast("long").alias(f"__z{w}"),
            F.avg(m).alias(f"__avg{w}"), F.stddev_samp(m).alias(f"__sd{w}"),
        ]
    for n in recent:
        aggs.append(F.max(F.when(F.col("__back") == n, F.col("__g"))).cast("int").alias(f"__rg{n}"))
    per = seqdf.groupBy(k).agg(*aggs)

    outs = [k, "__dates", *[f"__rg{n}" for n in recent]]
    for w in windows:
        n_t, s, q = F.col(f"__n{w}"), F.col(f"__s{w}"), F.col(f"__q{w}")
        z = F.col(f"__z{w}")
        n = n_t + z
        closed = z > 0
        mean = F.when(n > 0, s / n.cast("double"))
        var = F.greatest((q - s * s / n.cast("double")) / (n - 1).cast("double"), F.lit(0.0))
        std = F.when(n > 1, F.sqrt(var))
        outs += [
            F.when(closed, F.greatest(F.col(f"__x{w}"), F.lit(0.0))).otherwise(F.col(f"__x{w}")).cast("double").alias(f"__g{w}_max"),
            F.when(closed, F.least(F.col(f"__i{w}"), F.lit(0.0))).otherwise(F.col(f"__i{w}")).cast("double").alias(f"__g{w}_min"),
            F.when(closed, mean).otherwise(F.col(f"__avg{w}")).cast("double").alias(f"__g{w}_mean"),
            F.when(closed, std).otherwise(F.col(f"__sd{w}")).cast("double").alias(f"__g{w}_std"),
        ]
    return per.select(*outs)


def statement_recipe(spec: PanelSpec, continuous, categorical) -> FeatureRecipe:
    """The fifteen-block statement recipe over continuous and categorical columns."""
    r = FeatureRecipe(spec)
    r.add_stats(continuous, ("max", "min", "std", "mean", "last"))
    r.add_last_minus(continuous)
    r.add_last_over(continuous)
    r.add_stats(categorical, ("last",))
    r.add_gap_stats()
    for w in (2, 3, 4):
        r.add_rolling_gap_stats(w)
    r.add_recent_diff(continuous, 1)
    r.add_recent_mean(continuous, 2)
    for n in (1, 2, 3):
        r.add_recent_gap(n)
    r.add_statement_count(13)
    r.add_null_counts(list(continuous) + list(categorical))
    return r


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def wide_to_long(df: DataFrame, key, value_cols, text_cols=(), name_col="feature") -> DataFrame:
    """Unpivot feature columns to ``(key..., feature, value, text_value)`` rows.

    A narrow projection: each input row emits one row per feature.
    """
    keys = [key] if isinstance(key, str) else list(key)
    text = set(text_cols)
    items = []
    for c in value_cols:
        if c in text:
            items.append(f"named_struct({_sql_str(name_col)}, {_sql_str(c)}, 'value', CAST(NULL AS DOUBLE), "
                         f"'text_value', CAST({q(c)} AS STRING))")
        else:
            items.append(f"named_struct({_sql_str(name_col)}, {_sql_str(c)}, 'value', CAST({q(c)} AS DOUBLE), "
                         f"'text_value', CAST(NULL AS STRING))")
    return df.selectExpr(*[q(k) for k in keys], f"inline(array({', '.join(items)}))")


def stats_long(df: DataFrame, key: str, measures, stat_cols: dict, name_col="measure") -> DataFrame:
    """Unpivot ``{output: template}`` column groups to one row per measure.

    ``stat_cols`` maps an output column to a template such as
    ``"fe_group_max_key_ID_{m}"``; each measure gives one row.
    """
    items = []
    for m in measures:
        fields = ", ".join(f"{_sql_str(out)}, CAST({q(tpl.format(m=m))} AS DOUBLE)" for out, tpl in stat_cols.items())
        items.append(f"named_struct({_sql_str(name_col)}, {_sql_str(m)}, {fields})")
    return df.selectExpr(q(key), f"inline(array({', '.join(items)}))")
