"""Test the trained models against a brute-force reference fit and for accuracy on held-out rows."""

import numpy as np
import pytest

from casemart.model import string_columns_ddl
from casemart.models.diagnosis import DiagnosisModel
from casemart.models.overturn import ATTRIBUTES, OverturnModel
from casemart.models.tone import ToneModel
from casemart.operators.enrichment import enrich_missing
from casemart.operators.reviews import clean_reviews
from casemart.queries import predictions
from casemart.queries.common_sql import FACTS, HISTORY, clean, cleaned
from casemart.runtime import create_local_df
from tests.support import assert_same_rows, make_reviews, collect_sorted_rows, run_sql

DECIDED_FACTS_SQL = f"""
WITH {HISTORY}, {FACTS}
SELECT determination = 'Overturned', {", ".join(ATTRIBUTES)} FROM facts
WHERE determination IN ('Upheld', 'Overturned')"""


def compute_expected_odds(facts: list[tuple]) -> dict:
    """Compute reference odds ratios from ``(outcome, *attributes)`` rows.

    Fits an L2-regularized logistic regression with Newton's method on a dense design matrix.
    """
    feature_rows = [
        list(zip(ATTRIBUTES, map(str, fact[1:]), strict=True)) for fact in facts
    ]
    feature_index = {
        feature: n
        for n, feature in enumerate(
            {feature for features in feature_rows for feature in features}, 1
        )
    }
    design = np.zeros((len(facts), len(feature_index) + 1))
    for row, features in zip(design, feature_rows, strict=True):
        row[[0, *map(feature_index.get, features)]] = 1
    labels = np.array([fact[0] for fact in facts])
    penalty = np.diag([1e-12] + [1.0] * len(feature_index))
    coefficients = np.zeros(len(penalty))
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (
            design.T @ (design * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        coefficients -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ coefficients
        )
    return {
        (*feature, design[:, n].sum()): np.exp(coefficients[n])
        for feature, n in feature_index.items()
    }


def test_odds_ratios_match_reference_fit(spark, folder):
    result = predictions.adjusted_overturn_odds(spark, folder).collect()
    expected = compute_expected_odds(run_sql(DECIDED_FACTS_SQL, folder).fetchall())
    assert {row[:3]: row.odds_ratio for row in result} == pytest.approx(
        expected, rel=1e-3
    )


def test_overturn_model_converges_with_high_cardinality_correlated_features(
    spark, tmp_path
):
    rng, facts = np.random.default_rng(1), []
    for diagnosis in (900 * rng.random(5000) ** 3).astype(int).tolist():
        treatment = diagnosis if rng.random() < 0.95 else int(rng.integers(900))
        overturned = bool(rng.random() < 0.2 + 0.15 * (diagnosis % 5))
        facts.append(
            (
                overturned,
                *map(
                    str,
                    (
                        rng.integers(9),
                        diagnosis,
                        treatment,
                        diagnosis % 3,
                        treatment % 7,
                        0,
                    ),
                ),
            )
        )
    rows = [
        ("Overturned" if overturned else "Upheld", *values)
        for overturned, *values in facts
    ]

    model = OverturnModel(spark, str(tmp_path))
    model.fit(
        create_local_df(spark, rows, string_columns_ddl(["determination", *ATTRIBUTES]))
    )
    result = {row[:3]: row.odds_ratio for row in model.odds_ratios().collect()}
    assert len(result) > 1500 and result == pytest.approx(
        compute_expected_odds(facts), rel=1e-3
    )


def test_single_class_model_has_no_odds_ratios_but_still_predicts(spark, tmp_path):
    reviews_df = clean_reviews(make_reviews(spark, {}, {}, {}))
    model = OverturnModel(spark, str(tmp_path))
    model.fit(reviews_df)
    assert model.odds_ratios().isEmpty()
    assert all(
        0 < row.overturn_probability < 0.5
        for row in model.predict(reviews_df).collect()
    )


def test_overturn_prediction_meets_min_auc_on_delta_reviews(spark, folder):
    result = {
        row.row_id: row
        for row in predictions.overturn_prediction(spark, folder).collect()
    }
    sql = f"SELECT row_id, determination, ({', '.join(ATTRIBUTES)}) FROM ({cleaned('review_deltas')})"
    deltas = run_sql(sql, folder).fetchall()

    assert len(result) == len(deltas)
    probability_by_attributes = {}
    for row_id, determination, attributes in deltas:
        _, probability, overturned = result[row_id]
        assert overturned == {"Overturned": True, "Upheld": False}.get(determination)
        assert (
            0 <= probability <= 1
            and probability_by_attributes.setdefault(attributes, probability)
            == probability
        )
    if len(deltas) >= 500:
        pos_scores, neg_scores = (
            np.array([row[1] for row in result.values() if row.overturned is label])
            for label in (True, False)
        )
        assert np.mean(np.sign(pos_scores[:, None] - neg_scores) + 1) / 2 >= 0.6


def test_predicted_sentiment_correlates_with_held_out_ratings(spark, folder):
    result = predictions.sentiment_model(spark, folder).collect()
    sql = """
    SELECT row_id, avg(tone) FILTER (tone IN (-1, 0, 1)), findings IS NULL
    FROM review_history LEFT JOIN finding_ratings USING (row_id) GROUP BY ALL"""
    assert_same_rows(
        [(*row[:2], row.sentiment is None) for row in result],
        run_sql(sql, folder).fetchall(),
    )
    assert all(-1 <= row.sentiment <= 1 for row in result if row.sentiment is not None)
    rating_score_pairs = [row[1:] for row in result if None not in tuple(row)]
    if len(rating_score_pairs) >= 500:
        assert np.corrcoef(np.array(rating_score_pairs).T)[0, 1] >= 0.75


def test_tone_model_has_no_label_leakage(spark, tmp_path):
    train_rows = [
        (n, f"{('poor', 'good')[n % 2]} case {n // 2}", n % 2 * 2.0 - 1)
        for n in range(60)
    ]

    def fit_and_score(rows: list) -> dict:
        rated_df = create_local_df(
            spark, rows, "row_id bigint, findings string, mean_tone double"
        )
        ToneModel(spark, str(tmp_path)).fit(rated_df)
        return dict(
            collect_sorted_rows(
                enrich_missing(rated_df, ToneModel(spark, str(tmp_path))),
                "row_id",
                "sentiment",
            )
        )

    before = fit_and_score(train_rows)
    after = fit_and_score([(*train_rows[0][:2], 1.0), *train_rows[1:]])
    assert before[0] < -0.5 and before[1] > 0.5
    assert after[0] == pytest.approx(before[0], abs=1e-9)
    assert after != pytest.approx(before, abs=1e-3)


def test_tone_model_learns_rare_term_in_large_vocabulary(spark, tmp_path):
    train_rows = [
        (" ".join(f"w{(10 * n + k) % 6007}" for k in range(10)), 0.0)
        for n in range(6000)
    ]
    train_rows += [(f"superb w{n}", 1.0) for n in range(8)]
    model = ToneModel(spark, str(tmp_path))
    model.fit(create_local_df(spark, train_rows, "findings string, mean_tone double"))
    scores = dict(
        model.score(
            create_local_df(spark, [("superb w99",), ("w99",)], "findings string")
        ).collect()
    )
    assert scores["superb w99"] > scores["w99"] + 0.5


def test_diagnosis_imputation_meets_min_accuracy(spark, folder):
    result = predictions.diagnosis_imputation(spark, folder).collect()
    category = clean("diagnosis_category")
    train_categories = run_sql(
        f"SELECT DISTINCT {category} FROM review_history WHERE findings IS NOT NULL",
        folder,
    ).fetchall()
    labels = {label for (label,) in train_categories} - {"Unspecified", ""}
    deltas = run_sql(
        f"SELECT row_id, {category}, findings FROM review_deltas", folder
    ).fetchall()
    deltas_by_id = {row[0]: row for row in deltas}

    assert sorted(row[:2] for row in result) == sorted(
        row[:2] for row in deltas_by_id.values()
    )
    suggestion_by_text = {None: None}
    for row_id, _, suggestion in result:
        findings = deltas_by_id[row_id][2]
        assert suggestion_by_text.setdefault(findings, suggestion) == suggestion and (
            findings is None or suggestion in labels
        )
    if len(result) >= 500:
        assert (
            np.mean(
                [
                    label == predicted
                    for _, label, predicted in result
                    if predicted and label in labels
                ]
            )
            >= 0.8
        )


def test_diagnosis_model_predicts_majority_class_for_text_without_features(
    spark, tmp_path
):
    ortho_reviews = [{"diagnosis_category": "Ortho", "findings": "A worn knee."}] * 6
    DiagnosisModel(spark, str(tmp_path)).fit(
        clean_reviews(make_reviews(spark, *ortho_reviews, *[{}] * 9))
    )
    input_df = make_reviews(
        spark, {"findings": "The KNEE."}, {"findings": "?"}, {"findings": None}
    )
    suggestions_df = DiagnosisModel(spark, str(tmp_path)).suggest(input_df)
    assert collect_sorted_rows(suggestions_df, "row_id", "suggestion") == [
        (0, "Ortho"),
        (1, "Cardiac"),
        (2, None),
    ]
