"""Ordered scans against plain windows, and the tip model against NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.ml import tip_model as M


def _design(train, frame):
    cols = [np.ones(len(frame))]
    for c in M.NUMERIC:
        mean = train[c].astype(float).mean()
        cols.append(frame[c].astype(float).fillna(mean).to_numpy())
    for c in M.CATEGORICAL:
        seen = sorted(train[c].fillna("<missing>").unique())
        values = frame[c].fillna("<missing>")
        cols += [(values == s).to_numpy().astype(float) for s in seen]
    return np.column_stack(cols)


def test_fit_reaches_least_squares_minimum(spark, sf001):
    report = M.ml_train_linear(spark, sf001).first()
    train = M.split_rows(M._features(spark, sf001)).filter("split = 'train'").toPandas()
    x, y = _design(train, train), train["tip_amount"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    mse = float(np.mean((y - x @ beta) ** 2))
    assert report.train_rows == len(train)
    assert abs(report.train_mean_squared_error - mse) <= 1e-3 * mse


def test_split_sizes_and_stability(spark, sf001):
    split = M.ml_data_split(spark, sf001)
    n = split.count()
    n_eval = split.filter("split = 'eval'").count()
    assert abs(n_eval - M.eval_fraction(n) * n) <= 0.02 * n
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = M.ml_data_split(spark, sf001).repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again.filter("split = 'eval'").count() == n_eval
    assert M.eval_fraction(499) == 0.0 and M.eval_fraction(50_000) == 0.2 and M.eval_fraction(100_000) == 0.1


def test_a_tiny_share_of_many_rows_is_held_out_whole(spark, monkeypatch):
    monkeypatch.setattr(M, "eval_fraction", lambda n: 1e-5)  # that of a billion rows
    rows = spark.range(10_000_000).select(*[F.col("id").alias(c) for c in M.FEATURE_TABLE_COLUMNS])
    assert 70 <= M.split_rows(rows).filter("split = 'eval'").count() <= 130


def test_predictions_evaluation_and_export_agree(spark, sf001):
    M.ml_train_linear(spark, sf001)
    pred = M.ml_predict(spark, sf001)
    exported = M.ml_export_score(spark, sf001)
    key = M.FEATURES
    a = {tuple(r[c] for c in key): r.predicted_tip_amount for r in pred.collect()}
    for r in exported.collect():
        want = a[tuple(r[c] for c in key)]
        assert abs(r.predicted_tip_amount - want) <= 1e-9 * max(1.0, abs(want))
    held = M.split_rows(M._features(spark, sf001)).filter("split = 'eval'").drop("split")
    scored = M.load_tip_model(spark, sf001).transform(held).select("tip_amount", "predicted_tip_amount").toPandas()
    y, p = scored["tip_amount"].to_numpy(), scored["predicted_tip_amount"].to_numpy()
    metrics = M.ml_evaluate(spark, sf001).first()
    assert metrics.mean_absolute_error == pytest.approx(np.mean(np.abs(y - p)), rel=1e-9)
    assert metrics.mean_squared_error == pytest.approx(np.mean((y - p) ** 2), rel=1e-9)
    assert metrics.median_absolute_error == pytest.approx(np.median(np.abs(y - p)), rel=1e-9)
    assert metrics.r2_score == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-9)
    ok = y >= 0
    msle = np.mean((np.log1p(np.maximum(p[ok], 0)) - np.log1p(y[ok])) ** 2)
    assert metrics.mean_squared_log_error == pytest.approx(msle, rel=1e-9)


def test_feature_info_matches_pandas(spark, sf001):
    frame = M._features(spark, sf001).toPandas()
    info = {r.input: r for r in M.ml_feature_info(spark, sf001).collect()}
    for c in M.NUMERIC:
        v = frame[c].dropna().astype(float)
        assert info[c].min == v.min() and info[c].max == v.max()
        assert info[c].mean == pytest.approx(v.mean(), rel=1e-9)
        assert info[c].stddev == pytest.approx(v.std(ddof=1), rel=1e-9)
        assert info[c].null_count == frame[c].isna().sum()
        below, at_most = (v < info[c].median).sum(), (v <= info[c].median).sum()
        tol = 0.01 * len(v) + 1
        assert below <= len(v) / 2 + tol and at_most >= len(v) / 2 - tol
    for c in M.CATEGORICAL:
        assert info[c].category_count == frame[c].dropna().nunique()
        assert info[c].min is None


def test_explanations_name_three_features(spark, sf001):
    rows = M.ml_explain_predict(spark, sf001).limit(50).collect()
    for r in rows:
        attrs = r.top_feature_attributions
        assert len(attrs) == 3
        mags = [abs(a.attribution) for a in attrs]
        assert mags == sorted(mags, reverse=True)


def test_tuning_marks_one_best_trial(spark, sf001):
    trials = M.ml_tune(spark, sf001).collect()
    assert [t.trial_id for t in sorted(trials, key=lambda t: t.trial_id)] == [1, 2, 3, 4, 5]
    best = [t for t in trials if t.is_optimal]
    assert len(best) == 1 and best[0].eval_loss == min(t.eval_loss for t in trials)
    assert all(0 <= t.l1_reg <= 20 and t.l2_reg in (0.0, 0.1, 1.0, 10.0) for t in trials)
    assert M.elastic_net_params(0.0, 0.0) == (0.0, 0.0) and M.elastic_net_params(3.0, 1.0) == (4.0, 0.75)
