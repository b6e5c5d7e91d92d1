"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import glob
import os

import duckdb
import pytest

from panelforge.plans import blending, cleaning, features, importance, modeling, profiling, scoring

CASES = {
    features: ["null_counts", "drop_constant_columns", "statement_count", "gap_stats", "rolling_gap_stats", "recent_gaps",
               "customer_quantile", "custom_entity_aggregate", "gap_days"],
    cleaning: ["statement_scan", "range_filter_statements", "restrict_to_labelled", "attach_labels",
               "union_train_test_panel", "quantize_measure", "map_category_codes", "denoise_statements",
               "join_families", "prepare_statement_stores", "distinct_test_customers", "statement_validation",
               "validate_statement_keys"],
    scoring: ["ranked_running_sum", "top_capture_rate", "weighted_gini", "rank_score", "rank_score_closed_form",
              "roc_auc", "fold_scores"],
    importance: ["mean_fold_importance", "top_features", "importance_by_kind", "importance_by_source",
                 "importance_by_group_stat", "importance_by_group_column", "importance_by_rolling_window",
                 "importance_by_diff_interval"],
    profiling: ["value_histogram", "bucket_profile", "null_profile", "null_drift", "measure_drift", "nulls_by_month",
                "describe_columns", "target_rate_by_code"],
    blending: ["blend_submissions"],
    modeling: ["frequency_encode"],
}
PARAMS = [(m, n) for m, names in CASES.items() for n in names]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return round(float(v), 6)
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=lambda t: tuple(str(x) for x in t))


@pytest.fixture(scope="module")
def duck(mid_dir):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(mid_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("module,name", PARAMS, ids=[n for _, n in PARAMS])
def test_job_matches_sql(spark, mid_dir, duck, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    got_df = getattr(module, name)(spark, mid_dir)
    cols = got_df.columns
    exp = duck.sql(sql)
    assert sorted(exp.columns) == sorted(cols)
    exp_rows = duck.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    got_rows = [tuple(r) for r in got_df.collect()]
    assert len(got_rows) == len(exp_rows)
    g, e = _rows(got_rows), _rows(exp_rows)
    mismatches = [(a, b) for a, b in zip(g, e) if a != b]
    # float sums in a different order may land on the other side of a rounding tie
    close = all(all((x == y) or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 2e-6)
                    for x, y in zip(a, b)) for a, b in mismatches)
    assert close, mismatches[:3]
