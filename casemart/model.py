"""The data model: review fields, the star schema built from them and its aggregate reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column

from casemart.functions.periods import year_periods

# Review fields in CSV column order. All are ingested as strings.
REVIEW_FIELDS = (
    "reference_id",
    "report_year",
    "diagnosis_category",
    "diagnosis_sub_category",
    "treatment_category",
    "treatment_sub_category",
    "determination",
    "review_type",
    "age_range",
    "patient_gender",
    "findings",
)
DESCRIPTIVE_FIELDS = REVIEW_FIELDS[2:10]

# The two determinations that mark a review as decided.
UPHELD = "Upheld"
OVERTURNED = "Overturned"

# Declared maximum length, in characters, of each star schema column.
LENGTH_LIMITS = {
    "reference_id": 50,
    "diagnosis_category": 255,
    "diagnosis_sub_category": 255,
    "treatment_category": 255,
    "treatment_sub_category": 255,
    "determination": 255,
    "review_type": 255,
    "age_range": 50,
    "patient_gender": 50,
}


def string_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema with one string column per name."""
    return ", ".join(f"`{name}` string" for name in names)


@dataclass(frozen=True)
class Dimension:
    """An insert-only dimension table with one surrogate key per distinct natural key.

    Keys start at ``first_key`` and increment by ``key_step`` without gaps. ``derive`` computes the derived columns,
    declared in ``derived_schema``, from the natural key.
    """

    name: str
    natural_key: tuple[str, ...]
    first_key: int = 1
    key_step: int = 1
    natural_key_type: str = "string"
    derived_schema: str = ""
    derive: Callable[..., dict[str, Column]] | None = None

    @property
    def key(self) -> str:
        return f"{self.name}_sk"

    @property
    def table_name(self) -> str:
        return f"dim_{self.name}"

    @property
    def schema(self) -> str:
        natural_key_fields = [
            f"{column} {self.natural_key_type}" for column in self.natural_key
        ]
        return ", ".join(
            filter(
                None, [f"{self.key} bigint", *natural_key_fields, self.derived_schema]
            )
        )


DIAGNOSIS = Dimension(
    "diagnosis",
    ("diagnosis_category", "diagnosis_sub_category"),
    first_key=100,
    key_step=5,
)
TREATMENT = Dimension(
    "treatment",
    ("treatment_category", "treatment_sub_category"),
    first_key=200,
    key_step=7,
)
PATIENT = Dimension(
    "patient", ("age_range", "patient_gender"), first_key=400, key_step=1
)
REVIEW = Dimension(
    "review", ("review_type", "determination"), first_key=300, key_step=2
)
DATE = Dimension(
    "date",
    ("report_year",),
    natural_key_type="int",
    derived_schema="decade int, four_year_bin string, four_year_bin_start int, four_year_bin_end int",
    derive=year_periods,
)
TEXT_DIMENSIONS = (DIAGNOSIS, TREATMENT, PATIENT, REVIEW)
DIMENSIONS = (*TEXT_DIMENSIONS, DATE)


@dataclass(frozen=True)
class Report:
    """A materialized aggregate of the fact table: review count and mean sentiment grouped by ``keys``."""

    name: str
    keys: tuple[str, ...]

    @property
    def key_schema(self) -> str:
        return ", ".join(
            f"{key} {'int' if key in DATE.natural_key else 'string'}"
            for key in self.keys
        )

    @property
    def schema(self) -> str:
        return f"{self.key_schema}, num_reviews bigint, avg_sentiment double"


YEAR_DETERMINATION = Report("year_determination", ("report_year", "determination"))
DIAG_TREAT_OUTCOME = Report(
    "diag_treat_outcome",
    ("report_year", "diagnosis_category", "treatment_category", "determination"),
)
DEMOGRAPHICS_OUTCOME = Report(
    "demographics_outcome",
    ("report_year", "age_range", "patient_gender", "determination"),
)
REPORTS = (YEAR_DETERMINATION, DIAG_TREAT_OUTCOME, DEMOGRAPHICS_OUTCOME)
