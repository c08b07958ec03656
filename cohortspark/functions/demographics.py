"""Human-readable labels for PCORnet sex, race and ethnicity codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.values import ColumnOrName, as_column, recode

# Mappings from label to PCORnet codes. Some sites drop the leading zero from race codes.
SEX_CODES = {
    "Female": ("F",),
    "Male": ("M",),
    "Other/Missing/Unknown": ("A", "NI", "UN", "OT"),
}
RACE_CODES = {
    "American Indian or Alaska Native": ("01", "1"),
    "Asian": ("02", "2"),
    "Black or African American": ("03", "3"),
    "Native Hawaiian or Other Pacific Islander": ("04", "4"),
    "White": ("05", "5"),
    "Multiple race": ("06", "6"),
    "Refuse to answer": ("07", "7"),
    "No race information": ("NI",),
    "Unknown": ("0", "UN"),
    "Other": ("OT",),
}
ETHNICITY_CODES = {
    "Hispanic": ("Y",),
    "Not hispanic": ("N",),
    "Refuse to answer": ("R",),
    "No ethnicity information": ("NI",),
    "Unknown": ("UN",),
    "Other": ("OT",),
}

# Labels that race_ethnicity() groups together, and its sentinel for invalid input.
OTHER_RACES = (
    "Native Hawaiian or Other Pacific Islander",
    "American Indian or Alaska Native",
    "Other",
    "Multiple race",
)
NOT_STATED_LABELS = ("Unknown", "Refuse to answer", "")
RACE_ETHNICITY_ISSUE = "ISSUE WITH RACE OR ETHNICITY COLUMN"


def sex_label(code: ColumnOrName = "sex") -> Column:
    """Map a sex code to its label, leaving unmapped values unchanged."""
    return _code_to_label(code, SEX_CODES)


def race_label(code: ColumnOrName = "race") -> Column:
    """Map a race code to its label, leaving unmapped values unchanged."""
    return _code_to_label(code, RACE_CODES)


def ethnicity_label(code: ColumnOrName = "hispanic") -> Column:
    """Map an ethnicity code to its label, leaving unmapped values unchanged."""
    return _code_to_label(code, ETHNICITY_CODES)


def race_ethnicity(
    race: ColumnOrName = "race", ethnicity: ColumnOrName = "hispanic"
) -> Column:
    """Combine race and ethnicity *labels* (not codes) into a single reporting group."""
    race = as_column(race)
    ethnicity = as_column(ethnicity)
    not_hispanic = ethnicity == "Not hispanic"
    race_missing = race.isin(*NOT_STATED_LABELS, "No race information")
    ethnicity_missing = ethnicity.isin(*NOT_STATED_LABELS, "No ethnicity information")
    return (
        F.when(not_hispanic & (race == "White"), "Non-Hispanic white")
        .when(
            not_hispanic & (race == "Black or African American"), "Non-Hispanic black"
        )
        .when(ethnicity == "Hispanic", "Hispanic")
        .when(not_hispanic & (race == "Asian"), "Non-hispanic Asian")
        .when((ethnicity == "Other") | race.isin(*OTHER_RACES), "Other")
        .when(race_missing | ethnicity_missing, "Missing/Unknown")
        .otherwise(RACE_ETHNICITY_ISSUE)
    )


def _code_to_label(
    code: ColumnOrName, codes_by_label: dict[str, tuple[str, ...]]
) -> Column:
    return recode(
        code,
        {
            raw_code: label
            for label, codes in codes_by_label.items()
            for raw_code in codes
        },
    )
