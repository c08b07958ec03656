"""Study configuration, defined as plain values that do not require a Spark session."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from cohortspark import vocabulary


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )


@dataclass(frozen=True)
class OnsetWindow:
    """The analysis window for events, in days relative to the index date.

    Events in the blackout period (bounds inclusive) are attributed to the acute illness and
    excluded, as are events after the horizon. Events before the blackout are pre-existing.
    """

    blackout_start: int = -7
    blackout_end: int = 30
    horizon: int = 180

    def __post_init__(self):
        if not self.blackout_start <= 0 <= self.blackout_end <= self.horizon:
            raise ValueError("The blackout must contain day 0 and end by the horizon")


@dataclass(frozen=True)
class Criterion:
    """A cohort inclusion criterion: matching indications on at least ``min_days`` dates."""

    name: str
    kind: str
    result: str | None = None
    enc_types: tuple[str, ...] | None = None
    min_days: int = 1

    def __post_init__(self):
        if self.min_days < 1:
            raise ValueError("A criterion needs at least one day")


POSITIVE_LAB = Criterion("positive_lab", vocabulary.LAB, result=vocabulary.POSITIVE)
INPATIENT_DX = Criterion(
    "inpatient_dx", vocabulary.COVID_DX, enc_types=vocabulary.INPATIENT_TYPES
)
TWO_OUTPATIENT_DX = Criterion(
    "two_outpatient_dx",
    vocabulary.COVID_DX,
    enc_types=vocabulary.OUTPATIENT_TYPES,
    min_days=2,
)
ANY_DX = Criterion("any_dx", vocabulary.COVID_DX)
OUTPATIENT_DX = Criterion(
    "outpatient_dx", vocabulary.COVID_DX, enc_types=vocabulary.OUTPATIENT_TYPES
)
COMPLICATION_DX = Criterion("complications", vocabulary.COMPLICATIONS)
CODED_PASC_DX = Criterion("coded_pasc", vocabulary.CODED_PASC)
PAXLOVID_RX = Criterion("paxlovid", vocabulary.PAXLOVID)
REMDESIVIR_RX = Criterion("remdesivir", vocabulary.REMDESIVIR)

CASE_DEFINITION = (POSITIVE_LAB, INPATIENT_DX, TWO_OUTPATIENT_DX)
ALL_CRITERIA = (
    *CASE_DEFINITION,
    ANY_DX,
    OUTPATIENT_DX,
    COMPLICATION_DX,
    CODED_PASC_DX,
    PAXLOVID_RX,
    REMDESIVIR_RX,
)

PANDEMIC_START = date(2020, 3, 1)
STUDY_PERIOD = Period(PANDEMIC_START, date(2022, 7, 30))
SURVEILLANCE_PERIOD = Period(PANDEMIC_START, date(2023, 3, 1))
DEFAULT_WINDOW = OnsetWindow()

DIAGNOSIS_CODE_SETS = {
    vocabulary.COVID_DX: vocabulary.COVID_CODES,
    vocabulary.COMPLICATIONS: vocabulary.COMPLICATION_CODES,
    vocabulary.CODED_PASC: vocabulary.CODED_PASC_CODES,
}
DRUG_CODE_SETS = {
    vocabulary.PAXLOVID: vocabulary.PAXLOVID_CODES,
    vocabulary.REMDESIVIR: vocabulary.REMDESIVIR_CODES,
}


@dataclass(frozen=True)
class StudyDesign:
    """Configurable study parameters. The defaults describe the long-COVID study.

    Attributes:
        period: Date range in which an indication can qualify a patient. Follow-up stops at its end.
        sites: Participating sites, or None for all.
        criteria: The case definition. A patient qualifies by meeting any one criterion.
        window: Blackout period and horizon relative to the index date.
        test_types: Types in the test lookup table that count as COVID-19 tests.
        diagnosis_code_sets: Mapping from indication kind to diagnosis codes.
        drug_code_sets: Mapping from indication kind to drug codes.
        today: Reference date for current ages, fixed so that reruns are reproducible.
        inputs: Mapping from table name to a Parquet or CSV path that overrides it. Supplying a
            saved ``index`` or ``indications`` table avoids recomputing it in every job. Kinds
            missing from the saved indications are built from the raw tables.
        heavy_patients: Skewed patient keys whose rows joins must spread across partitions, as
            precomputed by ``operators.skew.heavy_keys``. If None, each such join samples its input
            to detect them. They do not affect results, so they are excluded from the label used
            to resume a run.
    """

    period: Period = STUDY_PERIOD
    sites: tuple[str, ...] | None = None
    criteria: tuple[Criterion, ...] = CASE_DEFINITION
    window: OnsetWindow = DEFAULT_WINDOW
    test_types: tuple[str, ...] = ("Ag",)
    diagnosis_code_sets: Mapping[str, tuple[str, ...]] = field(
        default_factory=DIAGNOSIS_CODE_SETS.copy
    )
    drug_code_sets: Mapping[str, tuple[str, ...]] = field(
        default_factory=DRUG_CODE_SETS.copy
    )
    today: date = date(2023, 3, 1)
    inputs: Mapping[str, str] = field(default_factory=dict)
    heavy_patients: tuple[str, ...] | None = field(default=None, repr=False)

    def __post_init__(self):
        if not self.criteria:
            raise ValueError("A case definition needs at least one criterion")
        unknown_kinds = {criterion.kind for criterion in self.criteria} - set(
            self.all_kinds
        )
        if unknown_kinds:
            raise ValueError(
                f"No code set builds indications of kind {sorted(unknown_kinds)}"
            )

    @property
    def all_kinds(self) -> tuple[str, ...]:
        """All indication kinds that this design can build."""
        return (vocabulary.LAB, *self.diagnosis_code_sets, *self.drug_code_sets)

    @property
    def index_kinds(self) -> tuple[str, ...]:
        """The indication kinds that can qualify a patient or serve as an index event."""
        kinds = (
            vocabulary.LAB,
            vocabulary.COVID_DX,
            *(criterion.kind for criterion in self.criteria),
        )
        return tuple(dict.fromkeys(kinds))

    @property
    def index_tables(self) -> tuple[str, ...]:
        """The raw tables required to build ``index_kinds``."""
        needs_drugs = any(kind in self.drug_code_sets for kind in self.index_kinds)
        return ("diagnosis", "lab_result_cm", *(["prescribing"] if needs_drugs else []))


DEFAULT_DESIGN = StudyDesign()
