import math

import pytest

from replycast.plans import features
from replycast.sources.outputs import JobOutput
from tests.support import collect_by_key, collect_column, make_submission


def test_validation_limits_are_inclusive_and_count_characters(
    spark, tables, output_dir
):
    leads = [
        {},
        {
            "llm_quality": 100,
            "llm_engagement": 1.0,
            "llm_company_fit": 0,
            "jobtitle": "\N{ROCKET}" * 500,
        },
        {"llm_quality": 101, "jobtitle": "x" * 501, "summary": "x" * 10_001},
        {
            "llm_engagement": math.nan,
            "llm_decision_maker": -math.inf,
            "companyfoundedon": -1.0,
        },
    ]
    tables.add("incoming_leads", [make_submission(**lead) for lead in leads])
    validated_df = features.lead_validation(spark, tables.dir, output_dir)
    assert collect_column(validated_df, "violations") == [
        "",
        "",
        "jobtitle,llm_quality,summary",
        "llm_decision_maker,llm_engagement",
    ]
    output = JobOutput(spark, output_dir)
    assert [
        sorted(collect_by_key(output.table(name).read()))
        for name in ("valid_leads", "quarantine")
    ] == [[1, 2], [3, 4]]


def test_role_terms_match_substrings_unless_whole_words_is_set(spark, tables):
    profiles = [("Director", ""), ("Team LEADER", "a,,"), (None, None)]
    tables.add(
        "incoming_leads",
        [make_submission(jobtitle=title, skills=skills) for title, skills in profiles],
    )
    substring_df, whole_word_df = (
        features.text_role_features(spark, tables.dir, whole_words)
        for whole_words in (False, True)
    )
    assert (
        collect_column(substring_df, "is_founder"),
        collect_column(substring_df, "is_manager"),
    ) == ([1, 0, 0], [0, 1, 0])
    assert (
        collect_column(whole_word_df, "is_founder"),
        collect_column(whole_word_df, "is_director"),
    ) == ([0, 0, 0], [1, 0, 0])
    assert (
        collect_column(substring_df, "has_skills"),
        collect_column(substring_df, "skills_count"),
    ) == ([1, 1, 0], [1, 3, 0])


def test_maturity_stage_upper_bounds_are_inclusive(spark, tables):
    years = [2030.0, 2022.0, 2021.5, 2015.0, 2005.0, 2004.0, math.nan]
    tables.add("training_leads", [{"companyfoundedon": year} for year in years])
    stages = collect_column(
        features.company_features(spark, tables.dir), "company_maturity"
    )
    assert stages == [
        "startup",
        "startup",
        "growth",
        "growth",
        "mature",
        "established",
        None,
    ]


@pytest.fixture
def fitted_and_new(tables):
    training_values = [
        ("Mid", 0.2, 1),
        ("mid", 0.4, 0),
        (None, math.inf, 0),
        ("Entry", math.nan, 1),
    ]
    training_rows = [
        dict(
            llm_seniority=level,
            industry=level,
            llm_engagement=engagement,
            llm_decision_maker=0.1,
            engaged=label,
        )
        for level, engagement, label in training_values
    ]
    incoming_rows = [
        make_submission(llm_seniority=level, industry=level)
        for level in ("mid", "Entry", "Chief", None)
    ]
    return (
        tables.add("training_leads", training_rows)
        .add("incoming_leads", incoming_rows)
        .dir
    )


def test_medians_ignore_non_finite_values_and_are_saved(
    spark, fitted_and_new, output_dir
):
    lead = features.impute_missing_values(spark, fitted_and_new, output_dir).first()
    assert (lead.llm_engagement, lead.llm_quality, lead.companysize) == (
        pytest.approx(0.3),
        0.0,
        "UNKNOWN",
    )
    assert JobOutput(spark, output_dir).report("imputation")["medians"][
        "llm_engagement"
    ] == pytest.approx(0.3)


def test_constant_feature_is_centred_but_not_scaled(spark, fitted_and_new, output_dir):
    scaled_df = features.standard_scale_features(spark, fitted_and_new, output_dir)
    assert collect_column(scaled_df, "llm_decision_maker") == [0.0] * 4
    scaling_params = JobOutput(spark, output_dir).report("scaling")["scaling"]
    assert scaling_params["llm_decision_maker"] == {"mean": 0.1, "deviation": 1}


def test_baseline_and_unseen_categories_have_no_indicator(
    spark, fitted_and_new, output_dir
):
    encoded_df = features.one_hot_encode_leads(spark, fitted_and_new, output_dir)
    indicator_names = JobOutput(spark, output_dir).report("one_hot")["indicators"]
    assert indicator_names == [
        "llm_seniority_Mid",
        "llm_seniority_UNKNOWN",
        "llm_seniority_mid",
    ]
    assert collect_column(encoded_df, "indicators") == [
        [0, 0, 1],
        [0, 0, 0],
        [0, 0, 0],
        [0, 1, 0],
    ]
    assert collect_column(encoded_df, "n_unseen") == [0, 0, 1, 0]


def test_target_encoding_shrinks_rare_and_unseen_categories_to_prior(
    spark, fitted_and_new
):
    shift = 0.5 / (1 + math.exp(9.5))
    rates = collect_column(
        features.target_encode_leads(spark, fitted_and_new), "industry"
    )
    assert rates == pytest.approx(
        [0.5 - shift, 0.5 + shift, 0.5, 0.5 - shift], abs=1e-12
    )


def test_feature_matrix_stores_feature_names_in_metadata(spark, tables, output_dir):
    tables.add("incoming_leads", [make_submission()]).copy("model_features")
    features.inference_feature_matrix(spark, tables.dir, output_dir)
    stored_df = JobOutput(spark, output_dir).table("feature_matrix").read()
    feature_values = dict(
        zip(
            stored_df.schema["features"].metadata["names"],
            stored_df.first().features,
            strict=True,
        )
    )
    assert len(feature_values) == 47 and None not in feature_values.values()
    assert (feature_values["companysize_UNKNOWN"], feature_values["has_summary"]) == (
        1,
        0,
    )
