"""Prefix matching and Charlson scores."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.operators import comorbidity
from cohortspark.operators.lookups import match_prefixes
from cohortspark.plans.comorbidity import (
    charlson_age_adjusted,
    charlson_repaired,
    charlson_score,
)
from cohortspark.plans.outcomes import align_to_index
from cohortspark.plans.study import Study
from cohortspark.runtime import create_local_dataframe
from cohortspark.sources.code_lists import load_prefix_mapping
from tests.support import (
    DatasetBuilder,
    assert_tables_equal,
    day,
    expected,
    sorted_rows,
)

# The malformed prefixes are synthetic test data.
MAPPING_CSV = """category,dx_type,dx,score,dx_clean
Heart,10,I50,1,I50
Heart,09,428,1,428
Diabetes,10,E119,1,E11.9
"Diabetes, severe",10,E112,2,E11.2
Cancer,10,C80,2,C80
Cancer,10,C5,2,#VALUE!
Spread,10,C80,3,C80
Spread,10,C78,3,C78
HIV,09,42,6,#VALUE!
"""
# Diagnosis codes on the index date -> (score before prefix repair, score after repair).
EXPECTED_SCORES = {
    ("I50.9", "428.0"): (1, 1),
    ("E11.9", "E11.22"): (3, 3),
    ("C80.1",): (2, 2),
    ("C80.1", "C78.00"): (5, 5),
    ("C50.911",): (0, 2),
    ("042",): (0, 6),
    ("427.31", None): (0, 0),
}


@pytest.fixture
def mapping(tmp_path):
    (tmp_path / "mapping.csv").write_text(MAPPING_CSV)
    return str(tmp_path / "mapping.csv")


def test_scores_before_and_after_repair(spark, tmp_path, mapping, folder):
    builder = DatasetBuilder().with_lookups()
    for codes in EXPECTED_SCORES:
        builder.test(str(codes)).diagnose(str(codes), 1, "C78.00")
        for code in codes:
            builder.diagnose(str(codes), 0, code)
    scores_df = charlson_repaired(
        spark, builder.write(tmp_path), mapping=mapping, folder=folder
    )
    expected_rows = sorted(
        (f"s_{codes}", *scores) for codes, scores in EXPECTED_SCORES.items()
    )
    assert (
        sorted_rows(scores_df, "syn_pt_id", "cci_score", "cci_score_repaired")
        == expected_rows
    )
    repairs_df = spark.read.parquet(f"{folder}/prefix_repairs")
    assert sorted_rows(repairs_df, "category", "dx_repaired") == [
        ("Cancer", "C5"),
        ("HIV", "042"),
    ]


def test_wide_table_has_a_weight_for_every_category(spark, tmp_path, mapping, folder):
    builder = (
        DatasetBuilder()
        .with_lookups()
        .test("1")
        .diagnose("1", -9, "I50")
        .diagnose("1", -9, "C78.1")
    )
    charlson_score(spark, builder.write(tmp_path), mapping=mapping, folder=folder)
    assert spark.read.parquet(f"{folder}/charlson_weights").first().asDict() == {
        "syn_pt_id": "s_1",
        **{
            "Cancer": 0,
            "Diabetes": 0,
            "Diabetes, severe": 0,
            "HIV": 0,
            "Heart": 1,
            "Spread": 3,
        },
        "cci_score": 4,
        "cci_category": "4+",
    }


def test_missing_age_uses_sentinel_and_warns(spark, tmp_path, mapping):
    builder = DatasetBuilder().with_lookups()
    for patid in ("known", "unknown"):
        builder.test(patid).diagnose(patid, -9, "I50")
    for age in (20, 75):
        builder.add("demographic", patid="known", birth_date=day(-366 * age))
    with pytest.warns(comorbidity.DataQualityWarning, match="1 patients"):
        adjusted_df = charlson_age_adjusted(
            spark, builder.write(tmp_path), mapping=mapping
        )
    assert sorted_rows(adjusted_df) == [
        ("s_known", 1, 3, 4, "4+"),
        ("s_unknown", 1, -111, -110, None),
    ]


def test_scores_from_index_aligned_diagnoses(spark, awkward_dir):
    study = Study(spark, awkward_dir)
    conditions_df = comorbidity.comorbidities(
        align_to_index(spark, awkward_dir), study.mapping
    )
    assert_tables_equal(
        comorbidity.compute_charlson_scores(conditions_df),
        expected(awkward_dir, "charlson_score"),
    )
    with pytest.raises(ValueError, match="index"):
        comorbidity.comorbidities(study.history, study.mapping)


def test_rejects_mapping_without_ordinal(spark):
    unordered_df = create_local_dataframe(
        spark, [("Heart", 1, "I50")], "category string, score int, dx_clean string"
    )
    with pytest.raises(ValueError, match="ordinal"):
        load_prefix_mapping(unordered_df)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    rules=st.lists(
        st.tuples(st.text("a%.", max_size=3), st.sampled_from("XY"), st.integers(0, 6))
    ),
    codes=st.lists(st.text("aA%.", max_size=4), max_size=30),
)
def test_prefix_join_equals_first_match_search(spark, rules, codes):
    weights = {category: score for _, category, score in rules}
    expected_rows = []
    for code in codes:
        matches = [
            (code, prefix, name, weights[name])
            for prefix, name, _ in rules
            if code.startswith(prefix)
        ]
        expected_rows += matches[:1]
    mapping_rows = [(ordinal, *rule) for ordinal, rule in enumerate(rules)]
    mapping_df = create_local_dataframe(
        spark, mapping_rows, "ordinal long, dx_clean string, category string, score int"
    )
    diagnosis_df = create_local_dataframe(spark, zip(codes), "dx string")
    assert sorted_rows(match_prefixes(diagnosis_df, mapping_df)) == sorted(
        expected_rows
    )
