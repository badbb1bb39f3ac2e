import math
import os

import numpy as np
import pandas as pd
import pytest

from civicframe.operators.odds import adjusted_odds
from civicframe.plans.stores import projected_sales, store_sales_export
from civicframe.plans.trees import stewardship_effect
from civicframe.sources.readers import read_table


def fitted_odds(trees: pd.DataFrame) -> dict[str, float]:
    """Newton's method on single trees, with a full design matrix."""
    flags = [pd.get_dummies(trees[c], prefix=c, dtype=float) for c in ("steward", "boroname", "species")]
    x = pd.concat([*flags, trees[["tree_dbh"]].astype(float)], axis=1)
    design, y = np.column_stack([np.ones(len(x)), x.to_numpy()]), (trees.health == "Good").to_numpy(float)
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    w = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + penalty, design.T @ (p - y) + penalty @ w)
        w -= step
        if abs(step).max() < 1e-12:
            break
    effects = dict(zip(x.columns, w[1:]))
    return {s: math.exp(effects[f"steward_{s}"] - effects["steward_None"]) for s in trees.steward.unique()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_stewardship_effect_equals_a_fit_on_single_trees(spark, data_root, folder):
    trees = read_table(spark, os.path.join(data_root, folder), "trees")
    rows = trees.toPandas().drop_duplicates("tree_id")
    rows = rows[(rows.status == "Alive") & rows.health.notna() & rows.steward.notna() & rows.spc_common.notna()]
    rows["species"] = rows.spc_common.map(lambda s: " ".join(s.split()).lower())
    expected = fitted_odds(rows)
    found = {r.steward: r for r in stewardship_effect(trees).collect()}
    assert set(found) == set(expected)
    for steward, group in rows.groupby("steward"):
        r = found[steward]
        assert (r.n_trees, r.good_share) == (len(group), pytest.approx((group.health == "Good").mean()))
        assert r.odds_ratio == pytest.approx(expected[steward], rel=1e-6)


def test_odds_need_a_baseline_and_both_outcomes(spark):
    schema = "s string, kind string, size int, good boolean"
    odds = lambda rows: adjusted_odds(spark.createDataFrame(rows, schema), "good", "s", "None", ["kind"], ["size"]).collect()
    assert [tuple(r) for r in odds([("1or2", "a", 3, True), ("1or2", None, 4, False)])] == [("1or2", 2, 0.5, None)]
    assert {r.odds_ratio for r in odds([("1or2", "a", 3, True), ("None", "a", 4, True)])} == {None}
    assert odds([]) == []
    found = {r.s: r.odds_ratio for r in odds([("1or2", None, 3, True), ("None", "a", 3, True), ("None", None, 3, False)])}
    assert found["None"] == 1 and found["1or2"] > 1


def test_no_store_is_lost_and_unknown_changes_stay_unknown(spark, tmp_path):
    # Made-up stores: one repeated row, one in a district without a change, one in no known district, one without any.
    stores = spark.createDataFrame([(1, "M01", 200.0), (1, "M01", 200.0), (2, "M02", 50.0), (3, "X99", 7.5), (4, None, 1.0)],
                                   "store_id long, cd string, sales double")
    changes = spark.createDataFrame([("M01", -12.5), ("M02", None)], "cd string, pct_change_2020 double")
    expected = {(1, "M01", 200.0, -12.5, 175.0), (2, "M02", 50.0, None, None), (3, "X99", 7.5, None, None), (4, None, 1.0, None, None)}
    rows = [tuple(r) for r in projected_sales(stores, changes).collect()]
    assert len(rows) == 4 and set(rows) == expected
    path = str(tmp_path / "sales")
    assert {tuple(r) for r in store_sales_export(spark, stores, changes, path).collect()} == expected
    lines = {line for part in (tmp_path / "sales").glob("*.csv") for line in part.read_text().splitlines()}
    assert "store_id,cd,sales,pct_change,projected_sales" in lines and "1,M01,200.0,-12.5,175.0" in lines
