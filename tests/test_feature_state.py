"""Features kept current from mergeable states equal those computed from all rows."""

import datetime as dt
import random

import pytest
from panelforge.plans import features
from panelforge.spec import PanelSpec
from panelforge.streaming.keyed_table import KeyedTable

SPEC = PanelSpec(entity="id", time="day", tiebreak=("n",))


def same(a, b) -> bool:
    return a == b or (isinstance(a, float) and isinstance(b, float) and a == pytest.approx(b, rel=1e-9, abs=1e-9))


def assert_same_rows(got, want, key):
    got, want = ({tuple(r[k] for k in key): r.asDict() for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys()
    wrong = [(k, c, got[k][c], v) for k, row in want.items() for c, v in row.items() if not same(got[k][c], v)]
    assert not wrong, wrong[:5]


def test_keyed_table_compacts_and_restarts(spark, tmp_path):
    want = {}
    for batch in range(11):
        if batch % 4 == 0:  # as after a restart
            table = KeyedTable(spark, str(tmp_path), "k", buckets=3)
        rows = [(f"k{i}", batch) for i in range(batch % 3, 9, 3)] if batch != 5 else []
        for _ in range(2):  # a replay changes nothing
            table.upsert(spark.createDataFrame(rows, "k string, v int"), batch)
        want |= dict(rows)
        assert dict(table.read().collect()) == want
        assert len(table.runs) <= 6
    asked = spark.createDataFrame([("k1",), ("k1",), ("none",)], "k string")
    assert table.lookup(asked).collect() == [("k1", want["k1"])]


@pytest.fixture(scope="module")
def in_parts(spark, small_dir, tmp_path_factory):
    """The statement tables as five part files each, dates and customers mixed, so that later files hold late rows."""
    folder = tmp_path_factory.mktemp("parts")
    for table in ("train_statements", "test_statements"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        rows.repartition(5).write.parquet(f"{folder}/{table}.parquet")
    spark.read.parquet(f"{small_dir}/statement_labels.parquet").write.parquet(f"{folder}/statement_labels.parquet")
    return str(folder)
