"""Jobs without a SQL statement, checked by brute force on the sf0.01 tables:
approximate medians and quantiles by rank, split and sample laws, category
indexes, and the model outputs and their metrics."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.ml.feature import StringIndexer

from laborlens import jobs
from laborlens.plans import modeling


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return jobs.model_feature_table(spark, data_dir).toPandas()


@pytest.fixture(scope="module")
def predictions(spark, data_dir):
    return [tuple(r) for r in jobs.train_unemployment_model(spark, data_dir).collect()]


def _rank_ok(values, v, p, tol):
    s = sorted(values)
    m = len(s)
    target = math.ceil(p * m)
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    return v in s and (lo - tol * m <= target <= hi + tol * m)


def test_approximate_profile_medians(spark, data_dir):
    cleaned = jobs.clean_persons(spark, data_dir).toPandas()
    cleaned["state_fips"] = cleaned.st.astype(str).str.zfill(2)
    prof = jobs.state_person_profile(spark, data_dir).toPandas()
    groups = dict(list(cleaned.groupby(["year", "state_fips"])))
    for r in prof.itertuples():
        g = groups[(r.year, r.state_fips)]
        assert _rank_ok(g.agep.tolist(), r.acs_median_age, 0.5, 0.001)
        assert _rank_ok(g.wagp.tolist(), r.acs_median_wage, 0.5, 0.001)


def test_whole_table_quantiles(spark, data_dir):
    cleaned = jobs.clean_persons(spark, data_dir).toPandas()
    for r in jobs.person_wage_quantiles(spark, data_dir).collect():
        vals = cleaned[r.column_name].dropna().tolist()
        assert _rank_ok(vals, r.value, r.probability, 0.01)


def test_imputation_medians(spark, data_dir):
    from laborlens.plans.modeling import IMPUTED_FEATURES
    joined = jobs._joined_features(spark, data_dir).toPandas()
    fills = {r.column_name: r for r in jobs.impute_feature_medians(spark, data_dir).collect()}
    assert set(fills) == set(IMPUTED_FEATURES)
    for c in IMPUTED_FEATURES:
        vals = joined[c].dropna().tolist()
        assert fills[c].filled == int(joined[c].isna().sum())
        assert _rank_ok(vals, fills[c].fill_value, 0.5, 0.01)


def test_feature_table_has_no_gaps(features):
    assert not features[modeling.LABOR_FEATURES + modeling.IMPUTED_FEATURES].isna().any().any()


def test_split_law(spark, data_dir, features):
    split = jobs.random_split_train_test(spark, data_dir).toPandas()
    n = len(features)
    key = list(features.columns)
    assert Counter(map(tuple, split[key].astype(str).values)) == \
        Counter(map(tuple, features[key].astype(str).values))
    test = int((split.split == "test").sum())
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 2
    again = jobs.random_split_train_test(spark, data_dir).toPandas()
    assert (again.sort_values(key).split.values == split.sort_values(key).split.values).all()


def test_category_indexes_match_string_indexer(spark, data_dir):
    rows = jobs.model_feature_table(spark, data_dir)
    idx = jobs.encode_categories(spark, data_dir).toPandas()
    for c in ("state_fips", "occ_code"):
        labels = StringIndexer(inputCol=c, outputCol="i", stringOrderType="frequencyDesc",
                               handleInvalid="keep").fit(rows).labels
        mine = idx[idx.column_name == c].sort_values("idx")
        assert mine.value.tolist() == list(labels)
        assert (mine.width == len(labels)).all()


def test_feature_vectors_width(spark, data_dir):
    idx = jobs.encode_categories(spark, data_dir).toPandas()
    width = 21 + int(idx.groupby("column_name").width.first().sum())
    vecs = jobs.assemble_feature_vectors(spark, data_dir).select("features").collect()
    assert all(len(r.features) == width for r in vecs)


def test_model_outputs(spark, data_dir, predictions):
    frame = pd.DataFrame(predictions, columns=modeling.PREDICTION_COLUMNS)
    assert all(math.isfinite(p) for p in frame.prediction)
    assert ((frame.label - frame.prediction - frame.residual).abs() < 1e-9).all()
    split = jobs.random_split_train_test(spark, data_dir).toPandas()
    test = split[split.split == "test"]
    assert Counter(zip(test.year, test.state_fips, test.occ_code, test.label)) == \
        Counter(zip(frame.year, frame.state_fips, frame.occ_code, frame.label))
    sse = ((frame.label - frame.prediction) ** 2).sum()
    sst = ((frame.label - frame.label.mean()) ** 2).sum()
    m = jobs.model_metrics(spark, data_dir).collect()[0]
    assert m.n == len(frame)
    assert m.r2 == pytest.approx(1 - sse / sst, rel=1e-9) and m.r2 >= 0.85
    assert m.mae == pytest.approx((frame.label - frame.prediction).abs().mean(), rel=1e-9)
    axis = jobs.prediction_axis_max(spark, data_dir).collect()[0].axis_max
    assert axis == max(frame.label.max(), frame.prediction.max())


def test_scores_agree_with_training(spark, data_dir, predictions):
    scored = Counter(tuple(r) for r in jobs.score_feature_table(spark, data_dir).collect())
    assert all(scored[k] >= v for k, v in Counter(predictions).items())


def test_samples_are_sub_multisets(spark, data_dir, predictions):
    pairs = Counter((p[3], p[4]) for p in predictions)
    sample = jobs.label_prediction_sample(spark, data_dir).collect()
    n = len(predictions)
    assert abs(len(sample) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 2
    assert all(pairs[k] >= v for k, v in Counter(tuple(r) for r in sample).items())
    residuals = jobs.residual_sample(spark, data_dir).collect()
    labels = Counter((p[4], p[5]) for p in predictions)
    assert all(labels[k] >= v for k, v in Counter(tuple(r) for r in residuals).items())


def test_person_sample_and_wage_rows(spark, data_dir):
    cleaned = Counter(tuple(r) for r in jobs.clean_persons(spark, data_dir).collect())
    n = sum(cleaned.values())
    sample = Counter(tuple(r) for r in jobs.sample_persons_fraction(spark, data_dir).collect())
    assert abs(sum(sample.values()) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 2
    assert all(cleaned[k] >= v for k, v in sample.items())
    wages = Counter(tuple(r) for r in jobs.occupation_wages_clean(spark, data_dir).collect())
    drawn = Counter(tuple(r) for r in jobs.wage_sample_rows(spark, data_dir).collect())
    assert sum(drawn.values()) == 15 and all(wages[k] >= v for k, v in drawn.items())


def test_grouped_split_holds_out_whole_state_years(spark, data_dir):
    out = jobs.train_model_grouped_split(spark, data_dir).toPandas()
    split = modeling.split(jobs._feature_rows(spark, data_dir), by_group=True).toPandas()
    train_groups = set(zip(split[split.split == "train"].year, split[split.split == "train"].state_fips))
    assert not (set(zip(out.year, out.state_fips)) & train_groups)
    assert all(math.isfinite(p) for p in out.prediction)


def test_model_jobs_share_one_feature_table(spark, data_dir, features):
    files = set(jobs._feature_rows(spark, data_dir).inputFiles())
    assert set(jobs.assemble_feature_vectors(spark, data_dir).inputFiles()) == files


def test_a_model_job_lists_its_input_files_once(spark, data_dir, predictions, monkeypatch):
    listed, model_dir = [], jobs.model_dir
    monkeypatch.setattr(jobs, "model_dir", lambda *args: listed.append(args) or model_dir(*args))
    for job in (jobs.score_feature_table, jobs.prediction_axis_max, jobs.train_unemployment_model):
        listed.clear()
        job(spark, data_dir)
        assert len(listed) == 1
