"""Shared study pipeline, from raw tables to patient-level DataFrames."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions.values import quoted
from cohortspark.operators import (
    cohorts,
    comorbidity,
    comparators,
    demographics,
    exposures,
    onsets,
)
from cohortspark.operators.indications import (
    INDICATION_COLUMNS,
    STORED_KINDS,
    get_test_codes,
    from_diagnoses,
    from_labs,
    from_prescriptions,
    filter_to_period,
)
from cohortspark.operators.lookups import tag_categories
from cohortspark.operators.ordering import latest_version
from cohortspark.operators.skew import heavy_keys
from cohortspark.runtime import collect_distinct_values, materialize, union_all
from cohortspark.sources.code_lists import load_definition, load_prefix_mapping
from cohortspark.sources.site_dataset import SiteDataset
from cohortspark.sources.tables import TableInput, Tables
from cohortspark.stats import survival
from cohortspark.vocabulary import CATEGORY_COL, LAB, OFFSET_COL, PATIENT_KEY, PAXLOVID

EVENT_TABLES = ("diagnosis", "lab_result_cm", "prescribing")
EXPOSURES = ("hospitalized", "treated", "vaccinated")


def get_stored_kinds(design: StudyDesign) -> tuple[str, ...]:
    """Return the indication kinds to store: the defaults plus those in the index criteria."""
    return tuple(dict.fromkeys((*STORED_KINDS, *design.index_kinds)))


class Study:
    """A study's tables as lazily built DataFrames, so a job only computes the ones it uses.

    Args:
        category: The outcome definition column to group codes by. It is exposed as
            ``CATEGORY_COL`` in all of the study's tables.
        given: Overrides for the tables in ``data_dir`` or in the design's inputs. Besides source
            tables, precomputed ``indications``, ``index`` and ``aligned`` diagnoses can be passed
            to skip deriving them.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        design: StudyDesign = DEFAULT_DESIGN,
        category: str = CATEGORY_COL,
        **given: TableInput,
    ):
        self.design = design
        self.category = category
        overrides = {name: table for name, table in given.items() if table is not None}
        self.tables = Tables(
            spark, data_dir, design.sites, {**design.inputs, **overrides}
        )

    def keep_indications(self) -> None:
        """Materialize all indications so that downstream steps do not rescan the raw tables."""
        if "indications" not in self.tables.given:
            kinds = self.design.all_kinds
            self.use_indications(materialize(self.indications(kinds)), kinds)

    def use_indications(
        self, indications_df: DataFrame, kinds: Sequence[str]
    ) -> "Study":
        """Register precomputed indications as complete for ``kinds``, even if there are no rows."""
        self.tables.given["indications"] = indications_df
        self._saved_kinds = set(kinds)
        return self

    @property
    def heavy(self) -> list | None:
        """The design's skewed patient keys plus the null key, or None if joins must detect them."""
        configured_keys = self.design.heavy_patients
        return None if configured_keys is None else [None, *configured_keys]

    def until_end(self, table_name: str, date_col: str) -> DataFrame:
        """Return a table's rows up to the study end date, with no lower bound."""
        return self.tables[table_name].filter(F.col(date_col) <= self.design.period.end)

    def indications(self, kinds: Sequence[str] | None = None) -> DataFrame:
        """Return indications of the given kinds (default: the stored kinds), regardless of date.

        Only the required source tables are read. Kinds missing from the saved indications are
        built from the raw tables, restricted to the saved sites.
        """
        kinds = kinds or get_stored_kinds(self.design)
        if "indications" not in self.tables.given:
            return self._build_indications(kinds)
        saved_df = self.tables["indications"].select(INDICATION_COLUMNS)
        missing_kinds = [kind for kind in kinds if kind not in self._saved_kinds]
        available_df = saved_df.filter(
            F.col("index_type").isin(sorted(self._saved_kinds & set(kinds)))
        )
        if not missing_kinds:
            return available_df
        is_saved_site = F.col("site").isin(collect_distinct_values(saved_df, "site"))
        return available_df.unionByName(
            self._build_indications(missing_kinds).filter(is_saved_site)
        )

    @cached_property
    def _saved_kinds(self) -> set[str]:
        """The kinds listed in every site's manifest, or those in the data if none are listed."""
        source = self.tables.given["indications"]
        if not isinstance(source, DataFrame):
            site_contents = (
                SiteDataset(self.tables.spark, str(source)).saved_contents().values()
            )
            if any(site_contents):
                return set.intersection(*map(set, site_contents))
        return set(collect_distinct_values(self.tables["indications"], "index_type"))

    def _build_indications(self, kinds: Sequence[str]) -> DataFrame:
        design, dfs = self.design, []
        if LAB in kinds:
            test_codes = get_test_codes(self.tables["covid_tests"], design.test_types)
            dfs.append(from_labs(self.tables["lab_result_cm"], test_codes))
        for table_name, build_fn, code_sets in (
            ("diagnosis", from_diagnoses, design.diagnosis_code_sets),
            ("prescribing", from_prescriptions, design.drug_code_sets),
        ):
            if selected_code_sets := {
                kind: codes for kind, codes in code_sets.items() if kind in kinds
            }:
                dfs.append(build_fn(self.tables[table_name], selected_code_sets))
        if not dfs:
            raise ValueError(f"The design has no code set for any of {list(kinds)}")
        return union_all(dfs)

    def indications_in_period(self, kinds: Sequence[str] | None = None) -> DataFrame:
        """Return the indications that have a patient key and fall within the study period."""
        return filter_to_period(self.indications(kinds), self.design.period)

    def demographic_extract(self) -> DataFrame:
        """Return demographics for patients with any indication in the period, even a negative."""
        columns = ("site", PATIENT_KEY, "birth_date", "race", "hispanic", "sex")
        demographic_df = self.tables["demographic"].select(*columns)
        return self._of_indicated_patients(demographic_df)

    def diagnosis_extract(self) -> DataFrame:
        """Return the diagnosis history of patients with any indication in the period."""
        diagnosis_df = self.history.select("site", PATIENT_KEY, "admit_date", "dx")
        return self._of_indicated_patients(diagnosis_df)

    def _of_indicated_patients(self, df: DataFrame) -> DataFrame:
        indications_df = self.indications_in_period()
        skewed_keys = self.heavy
        if skewed_keys is None and "indications" in self.tables.given:
            # Placeholder patient IDs are also skewed in the indications, so detect them there
            # to avoid a second scan of the source table.
            skewed_keys = [None, *heavy_keys(indications_df, PATIENT_KEY)]
        return cohorts.filter_to_cohort(df, indications_df, heavy=skewed_keys)

    @cached_property
    def index(self) -> DataFrame:
        """The COVID-19 cohort: one index event per patient."""
        if "index" in self.tables.given:
            return self.tables["index"]
        indications_df = self.indications(self.design.index_kinds)
        return cohorts.index_events(
            indications_df, self.design.period, self.design.criteria
        )

    @cached_property
    def controls(self) -> DataFrame:
        """The test-negative cohort."""
        indications_df = self.indications(self.design.all_kinds)
        return comparators.select_negative_test_controls(
            indications_df, self.design.period
        )

    def arms(self) -> DataFrame:
        """Return cases and controls in one index table, scanning the raw tables only once."""
        self.keep_indications()
        return comparators.study_arms(self.index, self.controls)

    @cached_property
    def history(self) -> DataFrame:
        """All patients' diagnoses up to the study end date."""
        return self.until_end("diagnosis", "admit_date")

    @cached_property
    def definition(self) -> DataFrame:
        """The stringent outcome definition."""
        definition_df = load_definition(self.tables["pasc_definition"])
        return definition_df.withColumn(CATEGORY_COL, quoted(self.category))

    @cached_property
    def categories(self) -> DataFrame:
        """The distinct categories in the outcome definition."""
        return self.definition.select(CATEGORY_COL).dropna().distinct()

    @cached_property
    def category_names(self) -> list[str]:
        """Category names sorted by Unicode code point, for jobs that pivot them into columns."""
        return collect_distinct_values(self.definition, CATEGORY_COL)

    @cached_property
    def outcome_days(self) -> DataFrame:
        """The cohort's diagnosis days by outcome category, aligned to the index date."""
        if "aligned" in self.tables.given:
            tagged_df = tag_categories(self.tables["aligned"], self.definition)
            return onsets.get_distinct_event_days(
                onsets.with_days_from_index(tagged_df), CATEGORY_COL, OFFSET_COL
            )
        tagged_df = tag_categories(self.history, self.definition)
        return onsets.align_event_days_to_index(tagged_df, self.index, CATEGORY_COL)

    @cached_property
    def first_occurrences(self) -> DataFrame:
        """The first occurrence per patient and category, outside the blackout window."""
        return onsets.first_occurrences(self.outcome_days, window=self.design.window)

    @cached_property
    def new_conditions(self) -> DataFrame:
        """The first occurrences that fall after the blackout window."""
        return onsets.with_onset_month(onsets.get_new_onsets(self.first_occurrences))

    @cached_property
    def matrix_cells(self) -> DataFrame:
        """First occurrences including the blackout boundary days, as used in the matrices."""
        return onsets.first_occurrences(
            self.outcome_days, window=self.design.window, count_edges=True
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """The index table with each patient's long-COVID status and primary subphenotype."""
        return onsets.with_patient_outcomes(
            self.index, self.matrix_cells, window=self.design.window
        )

    @cached_property
    def followup(self) -> DataFrame:
        """Each patient's follow-up duration and the reason follow-up ended."""
        horizon = self.design.window.horizon
        end_date = self.design.period.end
        return survival.followup(
            self.index, self.new_conditions, self.tables["death"], horizon, end_date
        )

    @cached_property
    def mapping(self) -> DataFrame:
        """The comorbidity mapping."""
        return load_prefix_mapping(self.tables["charlson_mapping"])

    @cached_property
    def comorbidities(self) -> DataFrame:
        """The cohort's comorbidity categories at the index date."""
        if "aligned" in self.tables.given:
            return comorbidity.comorbidities(self.tables["aligned"], self.mapping)
        return comorbidity.comorbidities(self.history, self.mapping, self.index)

    @cached_property
    def current_demographics(self) -> DataFrame:
        """The latest demographic record for each patient, with raw coded values."""
        return latest_version(self.tables["demographic"], [PATIENT_KEY])

    @cached_property
    def flat_file(self) -> DataFrame:
        """The analysis file, with one row per demographic record of a cohort patient."""
        demographic_df = self.tables["demographic"]
        return demographics.flat_file(
            self.outcomes, demographic_df, self.design.today, heavy=self.heavy
        )

    def describe(self, patients_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the latest cleaned demographics and add each patient's age at ``index_date``."""
        demographic_df = self.current_demographics.select(
            PATIENT_KEY, *demographics.DEMOGRAPHIC_COLUMNS
        )
        joined_df = patients_df.join(demographic_df, PATIENT_KEY, how)
        return demographics.with_demographics_at_index(joined_df, self.design.today)

    def covariates(
        self, flags: Sequence[str] = EXPOSURES, *, outcome: bool = True
    ) -> DataFrame:
        """Return demographics, comorbidity, exposure flags and outcome, one row per cohort patient.

        Patients without a demographic record are excluded.
        """
        patients_df = self.describe(self.outcomes if outcome else self.index)
        patients_df = comorbidity.with_charlson(patients_df, self.comorbidities)
        if not flags:
            return patients_df
        exposures_by_flag = {flag: self._exposure(flag) for flag in flags}
        return exposures.with_exposure_flags(patients_df, self.index, exposures_by_flag)

    def _exposure(self, flag: str) -> exposures.Exposure:
        match flag:
            case "hospitalized":
                return exposures.hospitalization_exposure(self.tables["encounter"])
            case "treated":
                return exposures.early_treatment_exposure(self.indications([PAXLOVID]))
            case "vaccinated":
                return exposures.prior_vaccination_exposure(self.tables["immunization"])
        raise ValueError(f"Choose exposures from {EXPOSURES}, not {flag!r}")
