"""The churn reports against a brute-force rebuild in pandas and numpy.

The model table, the long indicator rows, the split and the reported
coefficients are collected from the 0.01 scale tables; every score, the
per-segment calibration table, the held-out counts and the AUC are recomputed
outside Spark and compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortlens.plans import churn


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def model(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("churn"))
    features = churn.churn_feature_rows(spark, folder).toPandas().set_index("user_id")
    one_hot = churn.churn_one_hot_rows(spark, folder).toPandas()
    split = churn.churn_split_rows(spark, folder).toPandas().set_index("user_id")["split"]
    coefs = churn.churn_coefficient_rows(spark, folder).toPandas()
    head = churn.churn_model_row(spark, folder).first()
    wide = one_hot.pivot(index="user_id", columns="indicator", values="value")
    x = features[["activated", "early_activity_rate"]].join(wide).astype(float)
    weights = coefs.set_index("feature")["coefficient"].reindex(x.columns)
    prob = 1 / (1 + np.exp(-(head.intercept + x.to_numpy() @ weights.to_numpy())))
    scored = features.assign(split=split, expected=prob)
    return {"scored": scored, "head": head, "coefs": coefs, "out": out, "n_features": x.shape[1]}


def test_feature_count_and_train_size(model):
    scored, head = model["scored"], model["head"]
    assert head.n_features == model["n_features"] == len(model["coefs"])
    assert head.n_train == int(((scored.split == "train") & scored.churned.notna()).sum())


def test_score_all_users_matches_numpy(spark, folder, model):
    table = churn.churn_score_all_users(spark, folder, model["out"]).toPandas().set_index("user_id")
    scored = model["scored"]
    assert set(table.index) == set(scored.index)
    joined = table.join(scored[["split", "churned", "expected"]], rsuffix="_expected")
    assert (joined.split == joined.split_expected).all()
    assert joined.churned.equals(joined.churned_expected)
    assert np.allclose(joined.churn_probability, joined.expected, rtol=1e-9, atol=0)


def test_scores_are_the_labelled_test_users(spark, folder, model):
    scores = churn.churn_score_rows(spark, folder).toPandas().set_index("user_id")
    scored = model["scored"]
    expected = scored[(scored.split == "test") & scored.churned.notna()]
    assert set(scores.index) == set(expected.index)
    assert np.allclose(scores.churn_probability, expected.loc[scores.index, "expected"], rtol=1e-9, atol=0)


def test_risk_by_segment_matches_pandas(spark, folder, model):
    scored = model["scored"]
    test = scored[(scored.split == "test") & scored.churned.notna()]
    expected = test.groupby("user_segment", dropna=False).agg(
        users=("expected", "size"), mean_churn_probability=("expected", "mean"), churn_rate=("churned", "mean")
    )
    got = churn.churn_risk_by_segment(spark, folder).toPandas()
    assert len(got) == len(expected)
    for row in got.itertuples():
        key = row.user_segment if row.user_segment is not None else np.nan
        ref = expected.loc[[k for k in expected.index if (k == key) or (pd.isna(k) and pd.isna(key))][0]]
        assert row.users == ref.users
        assert row.mean_churn_probability == pytest.approx(ref.mean_churn_probability, rel=1e-9)
        assert row.churn_rate == pytest.approx(ref.churn_rate, rel=1e-12)


def test_refresh_auc_matches_pairwise_definition(spark, folder, model):
    scored = model["scored"]
    test = scored[(scored.split == "test") & scored.churned.notna()]
    pos = test.loc[test.churned == 1, "expected"].to_numpy()
    neg = test.loc[test.churned == 0, "expected"].to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    row = churn.churn_refresh(spark, folder, model["out"]).first()
    assert row.n_test == len(test)
    assert row.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-6)
    assert row.grade == ("Excellent" if row.auc >= 0.8 else "Good" if row.auc >= 0.7 else "Fair")
