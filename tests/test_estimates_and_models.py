"""Validate approximate results against exact values and models against held-out outcomes."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import count

from syllabase import catalog, crosscheck
from syllabase.plans.analysis.log_timeline import approx_changed_disciplines
from syllabase.plans.analysis.review_times import QUANTILES, approx_status_durations
from syllabase.plans.models import approval
from syllabase.plans.models.ownership import (
    NUM_FOLDS,
    predict_units,
    suggest_discipline_unit,
)
from syllabase.sources.feeds import DISCIPLINE_LOG
from syllabase.sources.landing import Landing
from tests.support import (
    at,
    to_multiset,
    write_landing_tables,
    make_page,
    plan,
    run_sql,
)


@pytest.fixture(params=["large_sample", "rough", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_for_every_period(spark, source):
    ids_by_period = defaultdict(set)
    _, changes = run_sql(
        "SELECT id, update_ts FROM discipline_log WHERE id NOTNULL", source
    )
    for key, update_ts in changes:
        for period in [
            ("day", f"{update_ts:%F}"),
            ("week", f"{update_ts:%G-%V}"),
            ("all", "all"),
        ]:
            ids_by_period[period].add(key)
    estimates = approx_changed_disciplines(spark, source).collect()
    assert sorted(row[:2] for row in estimates) == sorted(ids_by_period)
    for row in estimates:
        assert row.disciplines == pytest.approx(
            len(ids_by_period[row[:2]]), rel=0.03, abs=1
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, source):
    durations = defaultdict(list)
    for _, status, _, micros in run_sql(
        crosscheck.get_query("finished_spells"), source
    )[1]:
        durations[status].append(micros / 1e6 / 86_400)
    estimates = approx_status_durations(spark, source).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        (k, len(v)) for k, v in durations.items()
    )
    for row in estimates:
        days = sorted(durations[row.status])
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(days)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(days)), len(days))
            assert days[min_rank - 1] <= row[name] <= days[max_rank - 1]


def evaluate_scores(scores, source):
    """Return the ROC AUC and the absolute difference between mean score and actual approval rate."""
    horizon_end = approval.CUT_OFF + approval.HORIZON
    rows = run_sql(
        "SELECT id, update_ts FROM discipline_log WHERE status = 'AC'", source
    )[1]
    approved_ids = {
        key for key, update_ts in rows if approval.CUT_OFF <= update_ts < horizon_end
    }
    negatives = sorted(row.score for row in scores if row.wp_id not in approved_ids)
    positives = [row.score for row in scores if row.wp_id in approved_ids]
    auc = (
        mean(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
        / len(negatives)
    )
    return auc, abs(mean(row.score for row in scores) - len(positives) / len(scores))


def test_approval_scores_have_high_auc_and_low_bias_on_held_out_outcomes(
    spark, large_sample
):
    scores = approval.predict_discipline_approval(spark, large_sample).collect()
    auc, bias = evaluate_scores(scores, large_sample)
    assert auc > 0.75 and bias < 0.05


def test_approval_scores_do_not_leak_data_after_cutoff(spark, tmp_path):
    rng, changes = random.Random(6), []
    for key in [None, *range(600)]:
        start = datetime(2023, 1, 1) + timedelta(days=rng.uniform(0, 330))
        changes.append((key, status := rng.choice(["EX", "AR", None, "??"]), start))
        if rng.random() < (0.9 if status == "EX" else 0.05):
            changes.append((key, "AC", start + timedelta(days=rng.uniform(30, 120))))
    log = [
        (n, key, None, None, None, *change) for n, (key, *change) in enumerate(changes)
    ]
    pre_cutoff_log = [row for row in log if row[-1] < approval.CUT_OFF]
    full_source = write_landing_tables(
        tmp_path / "whole", discipline_log=log + log[:50]
    )
    model_path = str(tmp_path / "model")

    scores = approval.predict_discipline_approval(
        spark, full_source, model_folder=model_path
    ).collect()
    latest_status = {
        key: status for _, key, *_, status, _ in pre_cutoff_log if key is not None
    }
    assert {row.wp_id: row.status for row in scores} == {
        k: s for k, s in latest_status.items() if s != "AC"
    }
    assert evaluate_scores(scores, full_source)[0] > 0.8

    pre_cutoff_source = write_landing_tables(
        tmp_path / "early", discipline_log=pre_cutoff_log
    )
    assert sorted(
        approval.predict_discipline_approval(spark, pre_cutoff_source).collect()
    ) == sorted(scores)
    log_df = Landing(spark, pre_cutoff_source).read(DISCIPLINE_LOG)
    assert to_multiset(
        approval.score(PipelineModel.load(model_path), log_df, approval.CUT_OFF)
    ) == to_multiset(scores)


@pytest.mark.parametrize(
    "logged", [datetime(2023, 10, 30), datetime(2022, 1, 1)], ids=str
)
def test_approval_scoring_handles_no_training_examples_or_no_approvals(
    spark, tmp_path, logged
):
    source = write_landing_tables(
        tmp_path, discipline_log=[(1, 5, None, None, None, "EX", logged)]
    )
    (row,) = approval.predict_discipline_approval(spark, source).collect()
    assert 0 <= row.score <= 1


def test_unit_suggestions_are_accurate_on_held_out_disciplines(spark, sample, store):
    suggestions_df = suggest_discipline_unit(spark, sample, store.folder)
    query = """SELECT wp_id, min(title), min(fak_id) FROM current_entries
        LEFT JOIN current_unit_rows USING (wp_id) WHERE wp_id NOTNULL GROUP BY wp_id"""
    expected = run_sql(crosscheck.render_query(query), sample)[1]
    assert to_multiset(
        suggestions_df, "wp_id", "title", "listed_unit_id"
    ) == to_multiset(expected)
    is_correct = [
        row[2] == row[3]
        for row in suggestions_df.collect()
        if row.listed_unit_id is not None
    ]
    assert mean(is_correct) > 0.7
    assert to_multiset(store.read(catalog.UNIT_MODEL_ACCURACY)) == to_multiset(
        [(len(is_correct), mean(is_correct))]
    )


def test_unit_suggestion_does_not_leak_own_label(spark, store, tmp_path):
    titles = {key: (1, "Linear algebra") for key in range(30)}
    titles |= {key: (2, "Organic CHEMISTRY") for key in range(30, 50)}
    titles[99] = (3, "Singular chemistry")
    listings = [
        (unit, "u", f'{{"id": {key}, "title": "{title}"}}', at(1))
        for key, (unit, title) in titles.items()
    ]
    entries = [
        {"id": 99, "title": titles[99][1]},
        {"id": 100, "title": "singular"},
        {"id": 101},
    ]
    source = write_landing_tables(
        tmp_path / "landing",
        unit_listings=listings + listings[-1:] * 40,
        plan_pages=[make_page(1, at(1), plan(1, disciplines=entries))],
    )
    suggestions_df = suggest_discipline_unit(spark, source, store.folder)
    assert to_multiset(suggestions_df, "wp_id", "suggested_unit_id") == to_multiset(
        [(99, 2), (100, 3), (101, 1)]
    )

    unseen_df = spark.createDataFrame([(7, "organic", None)], suggestions_df.schema[:3])
    assert (
        predict_units(store.read(catalog.UNIT_MODEL), unseen_df)
        .first()
        .suggested_unit_id
        == 2
    )


@pytest.mark.parametrize(("listed", "suggested"), [(0, None), (1, None), (2, 11)])
def test_unit_is_suggested_whenever_another_discipline_is_listed(
    spark, tmp_path, listed, suggested
):
    single_fold_df = spark.range(100).filter(f"pmod(xxhash64(id), {NUM_FOLDS}) = 0")
    keys = [row.id for row in single_fold_df.collect()]
    listings = [(10 + n, "u", f'{{"id": {keys[n]}}}', at(1)) for n in range(listed)]
    pages = [make_page(1, at(1), plan(1, disciplines=keys[:1]))]
    source = write_landing_tables(tmp_path, unit_listings=listings, plan_pages=pages)
    assert suggest_discipline_unit(spark, source).first().suggested_unit_id == suggested


def test_approval_scoring_works_after_session_uses_observation(spark, tmp_path):
    spark.range(1).observe(Observation(), count("*")).collect()
    source = write_landing_tables(
        tmp_path,
        discipline_log=[(1, 5, None, None, None, "EX", datetime(2023, 10, 30))],
    )
    assert to_multiset(
        approval.predict_discipline_approval(spark, source)
    ) == to_multiset([(5, "EX", 0.5)])
