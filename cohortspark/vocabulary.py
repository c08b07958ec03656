"""Column names, standard codes and labels shared across jobs."""

PATIENT_KEY = "syn_pt_id"
SITE_PATIENT_KEYS = ["site", "patid"]
CATEGORY_COL = "ccsr_category"
OFFSET_COL = "days_from_index"

# Indication types, as written to index_type, and the two lab result values.
LAB = "lab"
COVID_DX = "covid_dx"
COMPLICATIONS = "complications"
CODED_PASC = "pasc"
PAXLOVID = "paxlovid"
REMDESIVIR = "remdesivir"
POSITIVE = "positive"
NEGATIVE = "negative"

# PCORnet encounter types by care setting.
INPATIENT_TYPES = ("IP", "EI")
OUTPATIENT_TYPES = ("AV", "ED", "TH", "OA")

# Values of result_qual that indicate a positive test.
POSITIVE_RESULTS = ("POSITIVE", "DETECTED", "PRESUMPTIVE POSITIVE")

# ICD-10-CM codes for COVID-19, its complications and its post-acute sequelae (PASC).
COVID_CODES = ("U07.1",)
COMPLICATION_CODES = ("J12.82", "M35.81")
CODED_PASC_CODES = ("U09.9",)

# LOINC codes for SARS-CoV-2 tests.
COVID_TEST_CODES = tuple("""
    94306-8 94307-6 94308-4 94309-2 94310-0 94311-8 94312-6 94313-4 94314-2 94315-9
    94316-7 94500-6 94502-2 94509-7 94510-5 94511-3 94531-1 94532-9 94533-7 94534-5
    94558-4 94559-2 94565-9 94640-0 94641-8 94642-6 94643-4 94645-9 94646-7
    """.split())

# RxNorm codes for Paxlovid and its ingredients.
PAXLOVID_CODES = tuple("""
    2587892 2587893 2587894 2587895 2587896 2587897 2587898 2587899 69108530 69108506
    85762 199249 316647 317150 317488 331537 332450 373795 373796 597728 746644
    900574 900575 1802209 1926065 1926066
    """.split())

# Local codes that the sites use to report remdesivir. They are not RxNorm codes, so other
# networks should configure their own in StudyDesign.drug_code_sets.
REMDESIVIR_CODES = ("9900101", "9900102")

# Prefix shared by all COVID-19 vaccine codes.
COVID_VACCINE_PREFIX = "COV"
