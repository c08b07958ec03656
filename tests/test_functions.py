"""Boundary and edge cases for column expressions."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from cohortspark.functions import bands, codes, dates, demographics, values
from cohortspark.runtime import create_local_dataframe

NAN = float("nan")


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, dtype, cases):
        input_df = create_local_dataframe(spark, zip(cases), f"value {dtype}")
        results = [row[0] for row in input_df.select(column_fn("value")).collect()]
        assert results == list(cases.values())

    return assert_cases


def test_age_band_rounds_half_to_even(check):
    cases = {
        -0.6: "unknown",
        -0.4: "<1",
        0.5: "<1",
        0.6: "1-4",
        4.5: "1-4",
        9.5: "10-15",
    }
    cases |= {
        20.5: "16-20",
        35.5: "36-45",
        65.4: "56-65",
        65.5: "66+",
        None: "unknown",
        NAN: "unknown",
    }
    check(bands.age_band, "double", cases)


def test_onset_intervals_are_contiguous(check):
    cases = {
        29: None,
        30: "30-59",
        59: "30-59",
        60: "60-89",
        149: "120-149",
        150: "150+",
        None: None,
    }
    check(bands.onset_interval, "int", cases)


def test_comorbidity_bands(check):
    check(
        bands.charlson_band,
        "int",
        {-1: None, 0: "0", 1: "1-3", 3: "1-3", 4: "4+", None: None},
    )


def test_age_points_use_unrounded_age(check):
    cases = {
        -3.0: 0,
        49.99: 0,
        50.0: 1,
        69.99: 2,
        70.0: 3,
        120.0: 4,
        None: -111,
        NAN: -111,
    }
    check(bands.charlson_age_points, "double", cases)


def test_strict_date_parses_only_valid_iso_dates(check):
    invalid = [
        "2021-02-30",
        "2022-01",
        "2022-1-5",
        "03/04/2022",
        " 2022-01-05",
        "2022-01-05\n",
    ]
    invalid += ["2022-01-05 noon", "0000-01-01", "", None]
    check(
        dates.strict_date,
        "string",
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)},
    )


def test_utc_date_ignores_session_time_zone(check):
    cases = {
        datetime(2021, 12, 31, 23, 59, 59, 999999, timezone.utc): date(2021, 12, 31),
        datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc): date(1969, 12, 31),
    }
    check(dates.utc_date, "timestamp", cases)


def test_weeks_start_on_monday(check):
    monday = date(2020, 12, 28)
    check(dates.week_start, "date", {monday: monday, date(2021, 1, 3): monday})


def test_prefix_repair_pads_only_codes_missing_leading_zero(check):
    cases = {
        "43": "043",
        " 42 ": "042",
        "14": "14",
        "431": "431",
        "I252": "I25.2",
        "G81 ": "G81",
    }
    check(codes.dotted_prefix, "string", cases)


def test_dotted_codes(check):
    valid = ["U07", "U07.1", "042.1234"]
    invalid = ["U071", "u07.1", "U07.", "U07.12345", "U07\n", "UU7"]
    check(
        codes.is_dotted_code,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_patient_key_is_null_for_null_patid(check):
    cases = {"007": "a_007", "": "a_", None: None}
    check(lambda patid: codes.patient_key(F.lit("a"), patid), "string", cases)


def test_is_in_values_matches_special_characters_literally(check):
    literals = [
        "it's",
        'a"b',
        "back\\slash",
        "${env:HOME}",
        "{x}",
        "\\u0041",
        "line\nbreak",
        "é",
        "",
    ]
    cases = dict.fromkeys(literals, True) | {"A": False, "its": False, None: None}
    check(lambda name: values.is_in_values(name, literals), "string", cases)


def test_recoding_preserves_unmapped_values_and_is_idempotent(check):
    cases = {
        "05": "White",
        "5": "White",
        "0": "Unknown",
        "05 ": "05 ",
        "": "",
        None: None,
    }
    check(demographics.race_label, "string", cases)
    check(
        lambda code: demographics.race_label(demographics.race_label(code)),
        "string",
        cases,
    )


def test_race_ethnicity_uses_first_matching_rule(check):
    def derive_race_ethnicity(pair):
        ethnicity, race = F.col(pair)[0], F.col(pair)[1]
        labels = demographics.race_label(race), demographics.ethnicity_label(ethnicity)
        return demographics.race_ethnicity(*labels)

    cases = {
        ("N", "5"): "Non-Hispanic white",
        ("N", "03"): "Non-Hispanic black",
        ("N", "02"): "Non-hispanic Asian",
        ("Y", None): "Hispanic",
        ("OT", "05"): "Other",
        ("UN", "06"): "Other",
        ("UN", "05"): "Missing/Unknown",
        (None, ""): "Missing/Unknown",
        ("N", None): demographics.RACE_ETHNICITY_ISSUE,
        (None, "05"): demographics.RACE_ETHNICITY_ISSUE,
    }
    check(derive_race_ethnicity, "array<string>", cases)
