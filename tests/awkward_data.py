"""Synthetic dataset dominated by edge cases: boundary dates, ties, nulls and unusual strings."""

import random
from datetime import date, datetime, time, timedelta, timezone

from cohortspark.sources.tables import PATIENT_TABLE_SCHEMAS
from tests.support import DatasetBuilder

# Names that need escaping in SQL and in paths. Sites "a" and "a_b" can cause key collisions.
SITES = ["a", "a_b", "A", "01", "", "St. Mary's/ICU {2}=50%", "größe\\"]
CATEGORIES = [
    "Fever",
    "fever",
    "Pain; `any`, etc.",
    "Déjà vu (a/b)",
    "syn_pt_id",
    "",
    "\U0001d400",
    "Ａ",
]
OUTCOME_CODES = [
    "R50.9",
    "R51",
    "R52.0",
    "R53.83",
    "G47.00",
    "U09.9",
    "F41.9",
    "R05 ",
    "R0",
]
OTHER_CODES = [
    *(
        "I50.9",
        "I50",
        "I5",
        "C80.1",
        "C50.9",
        "G81.90",
        "042",
        "043.1",
        "431.0",
        "E11.22",
        "E11.9",
    ),
    *(
        "J18.9",
        "J02.0",
        "J12.82",
        "M35.81",
        "r50.9",
        "R509",
        "R50.9\n",
        "R51 ",
        "%",
        "",
        None,
    ),
]
OFFSETS = [
    -400,
    -181,
    -180,
    -15,
    -14,
    -8,
    -7,
    -6,
    -2,
    -1,
    0,
    0,
    1,
    5,
    6,
    14,
    15,
    16,
    17,
    29,
    30,
    30,
]
OFFSETS += [31, 31, 45, 45, 59, 60, 61, 90, 91, 119, 149, 150, 179, 180, 181, 365, 366]
INDEX_DATES = [
    date.fromisoformat(text)
    for text in """2020-02-29 2020-03-01 2020-11-15 2021-06-30 2021-06-30 2021-09-30 2021-10-01
        2021-12-31 2022-01-01 2022-01-31 2022-02-01 2022-07-30""".split()
]
EDGE_CASE_DATES = [None, None, date(1900, 1, 1), date(2099, 12, 31)]
ENC_TYPES = ["IP", "EI", "AV", "AV", "ED", "TH", "OA", "OT", "ip", "AV ", None]
RESULTS = [
    "POSITIVE",
    "DETECTED",
    "PRESUMPTIVE POSITIVE",
    "NOT DETECTED",
    "positive",
    "",
    None,
]
NUMBERS = [
    0.0,
    -1.0,
    4.2,
    4.3,
    1e300,
    1e-7,
    float("nan"),
    float("inf"),
    -float("inf"),
    None,
]
# Synthetic, deliberately corrupted free text.
NOTES = [
    "",
    None,
    " pad ",
    '"',
    'a,"b"',
    "\\",
    "\r\n",
    "\r",
    "x\ty",
    "#",
    "再検査",
    '\0"',
    "long " * 2000,
]
MALFORMED_DATES = [
    "2021-02-30",
    "2022-01",
    "03/04/2022",
    " 2022-01-05",
    "2022-01-05\n",
    "2022-1-5",
    "",
    None,
]


def generate_edge_case_tables(seed=7, patients_per_site=30):
    """Populate all tables with values randomly sampled from the lists above."""
    rng = random.Random(seed)
    builder = DatasetBuilder()
    _add_lookup_rows(builder, rng)
    for site in SITES:
        patids = [None, "b_1", "001", *map(str, range(patients_per_site))]
        for patid in patids:
            _add_patient(builder, rng, site, patid)
    for table in PATIENT_TABLE_SCHEMAS:
        _add_duplicates_and_corrections(builder.rows[table], rng)
    return builder


def _add_lookup_rows(builder, rng):
    for code, test_type in [("94558-4", "Ag")] * 2 + [
        ("94500-6", "PCR"),
        ("x", "ag"),
        (None, "Ag"),
    ]:
        builder.add("covid_tests", concept_code=code, test_type=test_type)
    for code, category in zip(OUTCOME_CODES, CATEGORIES, strict=False):
        builder.define(code, category)
    for _ in range(8):
        code = rng.choice([*OUTCOME_CODES, None])
        category = rng.choice([*CATEGORIES, None])
        builder.define(code, category, rng.choice([1, 1, 0, None]))
    builder.define("E11.9", "Only broad", 0).define("Z99", "Nobody has it").define(
        "R50.9", "Fever"
    )
    for category, system in zip(
        CATEGORIES, ["Whole body", "Whole body", "Nerves"], strict=False
    ):
        builder.add(
            "system_crosswalk",
            ccsr_category=category,
            organ_system=system,
            color="teal",
        )
    prefixes = [
        ("Heart", "I50", "I50", 1),
        ("Other heart", "I509", "I50.9", 2),
        ("Tumour", "C80", "C80", 2),
        ("Spread", "C80", "C80", 3),
        ("Tumour", "C5", "#VALUE!", 2),
        ("Palsy", "G81 ", "G81. ", 2),
        ("Immune", "43", "#VALUE!", 6),
        ("sugar", "E112", "E11.2", 1),
        ("Sugar", "E11", "E11", -2),
        ("sugar", "E1_", "E1_", 3),
    ]
    for ordinal, (category, dx, dx_clean, score) in reversed(list(enumerate(prefixes))):
        row = {"ordinal": ordinal, "category": category, "dx": dx, "score": score}
        builder.add("charlson_mapping", dx_type="10", dx_clean=dx_clean, **row)
    for vocabulary, code in [
        ("ICD10", "J18.9"),
        ("ICD10CM", "J18.9"),
        ("Z", "J02.0"),
        ("ICD10", "J02.0"),
    ]:
        builder.add(
            "ari_mapping",
            vocabulary_id=vocabulary,
            concept_code=code,
            concept_name=vocabulary + code,
        )


def _add_patient(builder, rng, site, patid):
    choice = rng.choice
    index_date = rng.choice(INDEX_DATES)

    def sample_date(offsets=OFFSETS):
        return (
            choice(EDGE_CASE_DATES)
            if rng.random() < 0.05
            else index_date + timedelta(choice(offsets))
        )

    def add_rows(table, max_rows, **column_specs):
        for _ in range(rng.randint(0, max_rows)):
            midnight = datetime.combine(
                index_date + timedelta(choice(OFFSETS)), time(), timezone.utc
            )
            loaded_at = midnight + timedelta(
                microseconds=choice([-1, 1]) * next(builder.ids)
            )
            values = {
                name: spec() if callable(spec) else choice(spec)
                for name, spec in column_specs.items()
            }
            builder.add(table, site=site, patid=patid, loaded_at=loaded_at, **values)

    def sample_rx_start_date():
        return (
            choice(MALFORMED_DATES)
            if rng.random() < 0.2
            else str(sample_date([-1, 0, 0, 3, 5, 6, 31, 180]))
        )

    def sample_event_date():
        return sample_date([0, 0, 0, 1, 90, 91, 181, 182])

    loinc_codes = ["94558-4"] * 5 + ["94500-6", "x", None]
    if rng.random() < 0.25:
        add_rows(
            "lab_result_cm",
            3,
            lab_loinc=loinc_codes,
            result_date=sample_event_date,
            result_qual=["NEGATIVE", None],
        )
    else:
        add_rows(
            "lab_result_cm",
            4,
            lab_loinc=loinc_codes,
            result_date=sample_event_date,
            result_qual=RESULTS,
        )
        add_rows(
            "diagnosis",
            4,
            dx=["U07.1"] * 9 + ["u07.1"],
            admit_date=sample_event_date,
            enc_type=ENC_TYPES,
        )
        drug_specs = {
            "rxnorm_cui": ["2587899", "85762", "9900101", "1", None],
            "atc_code": ["A", "a", "", None],
        }
        add_rows(
            "prescribing",
            4,
            rx_start_date=sample_rx_start_date,
            rx_order_date=sample_date,
            **drug_specs,
        )
    encounter_ids = [None, *range(200)]
    add_rows(
        "diagnosis",
        8,
        dx=OUTCOME_CODES,
        admit_date=sample_date,
        enc_type=ENC_TYPES,
        encounterid=encounter_ids,
    )
    add_rows(
        "diagnosis",
        8,
        dx=OTHER_CODES,
        admit_date=sample_date,
        dx_source=["FI", "01", None],
    )
    lab_specs = {
        "lab_loinc": ["k", "K", "", None],
        "result_num": NUMBERS,
        "raw_result": NOTES,
    }
    add_rows(
        "lab_result_cm",
        16,
        result_date=lambda: sample_date([-9, -8, -7, 30, 31, 180, 181]),
        **lab_specs,
    )
    payer_specs = {
        "payer_type_primary": ["01", None],
        "payer_type_secondary": ["002", "", None],
    }
    encounter_specs = {
        "encounterid": rng.sample(range(150), 3),
        "enc_type": ["IP"] * 6 + ENC_TYPES,
    }
    add_rows(
        "encounter",
        8,
        admit_date=sample_date,
        discharge_date=lambda: sample_date([-8, -1, 5, 30]),
        **encounter_specs,
        **payer_specs,
    )
    add_rows(
        "immunization",
        3,
        vx_code=["COV-A", "COV", "cov-a", None],
        vx_admin_date=lambda: sample_date([-14, -13]),
    )
    if patid is not None:
        ages_in_days = [
            -100,
            0,
            182,
            183,
            6574,
            6575,
            12000,
            12000,
            18262,
            18263,
            23923,
            23924,
            29220,
        ]
        demographic_specs = {
            "sex": ["F", "F", "M", "M", "NI", "f", "All", "", None],
            "race": ["05", "5", "03", "02", "06", "0", "NI", "05 ", "White", "", None],
            "hispanic": ["N", "N", "Y", "OT", "R", "n", "", None],
        }
        add_rows(
            "demographic",
            5,
            birth_date=lambda: sample_date([-age for age in ages_in_days]),
            **demographic_specs,
        )
        add_rows("death", choice([0, 0, 3]), death_date=sample_date)


def _add_duplicates_and_corrections(rows, rng):
    """Add exact duplicates, plus corrections with the same key but another row's values."""
    key_columns = (
        "site",
        "patid",
        "diagnosisid",
        "encounterid",
        "lab_result_cm_id",
        "prescribingid",
    )
    for row, other_row in zip(
        rng.sample(rows, len(rows) // 10), list(rows), strict=False
    ):
        record_key = {name: row[name] for name in key_columns if name in row}
        rows += [
            row,
            {
                **other_row,
                **record_key,
                "loaded_at": row["loaded_at"] + timedelta(days=200),
            },
        ]
    rng.shuffle(rows)
