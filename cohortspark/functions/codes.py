"""Column expressions for identifiers and clinical codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.values import ColumnOrName, as_column
from cohortspark.vocabulary import INPATIENT_TYPES, OUTPATIENT_TYPES, POSITIVE_RESULTS

FAMILY_LENGTH = 3
DOTTED_CODE_PATTERN = r"\A[A-Z0-9][0-9][A-Z0-9](\.[A-Z0-9]{1,4})?\z"
UNDOTTED_CODE_PATTERN = r"\A([A-Z0-9]{3})([A-Z0-9]+)\z"
WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"

# ICD-9 codes for HIV whose leading zero was stripped by a spreadsheet.
CODES_WITHOUT_LEADING_ZERO = ("42", "43", "44")


def patient_key(site: ColumnOrName = "site", patid: ColumnOrName = "patid") -> Column:
    """Build the cross-site patient key, or null if the site or patient ID is null.

    The explicit null checks let Spark push null filters down to the scan without building the key.
    """
    return F.when(F.isnotnull(site) & F.isnotnull(patid), F.concat_ws("_", site, patid))


def code_family(code: ColumnOrName) -> Column:
    """Return the three-character family of a diagnosis code, or null for shorter strings."""
    return F.when(F.length(code) >= FAMILY_LENGTH, F.substring(code, 1, FAMILY_LENGTH))


def is_dotted_code(code: ColumnOrName) -> Column:
    """Return true for a family such as ``U07``, optionally followed by a dot and a subcategory."""
    return as_column(code).rlike(DOTTED_CODE_PATTERN)


def normalize_code(code: ColumnOrName) -> Column:
    """Normalize padded, lowercase or undotted codes to dotted form, leaving other values as is."""
    cleaned = F.upper(F.btrim(code, F.lit(WHITESPACE_CHARS)))
    normalized = F.regexp_replace(cleaned, UNDOTTED_CODE_PATTERN, "$1.$2")
    return F.when(
        ~is_dotted_code(code) & is_dotted_code(normalized), normalized
    ).otherwise(as_column(code))


def dotted_prefix(undotted: ColumnOrName) -> Column:
    """Convert an undotted code prefix from a spreadsheet to dotted form."""
    prefix = F.trim(undotted)
    family = F.substring(prefix, 1, FAMILY_LENGTH)
    suffix = F.substr(prefix, F.lit(FAMILY_LENGTH + 1))
    return (
        F.when(prefix.isin(*CODES_WITHOUT_LEADING_ZERO), F.concat(F.lit("0"), prefix))
        .when(F.length(prefix) > FAMILY_LENGTH, F.concat(family, F.lit("."), suffix))
        .otherwise(prefix)
    )


def is_positive_result(result_qual: ColumnOrName = "result_qual") -> Column:
    """Return true if a qualitative lab result exactly matches one of ``POSITIVE_RESULTS``."""
    return as_column(result_qual).isin(*POSITIVE_RESULTS)


def care_setting(enc_type: ColumnOrName = "enc_type") -> Column:
    """Map an encounter type to ``inpatient``, ``outpatient`` or ``other``."""
    enc_type = as_column(enc_type)
    return (
        F.when(enc_type.isin(*INPATIENT_TYPES), "inpatient")
        .when(enc_type.isin(*OUTPATIENT_TYPES), "outpatient")
        .otherwise("other")
    )
