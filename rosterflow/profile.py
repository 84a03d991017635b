"""Configuration for the terms and conventions used in an employer's rosters.

Rules read all source-specific wording from a `Profile`, so supporting another payroll, year or
header variant only takes a config change: `dataclasses.replace(DEFAULT_PROFILE, years=(2027, 2026))`.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# The columns of a conformed roster: count, branch, division, department, given names, surnames,
# job title, gross salary, employment category, gender and hire date.
ROSTER_FIELDS = (
    "cantidad",
    "sucursal",
    "direccion",
    "departamento",
    "nombres",
    "apellidos",
    "posicion",
    "sueldo_nominal",
    "estatus",
    "genero",
    "fecha_contratacion",
)

# Maps normalised header aliases to roster fields. A field's own name always matches.
HEADER_SYNONYMS = {
    "cant": "cantidad",
    "nombre": "nombres",
    "apellido": "apellidos",
    "cargo": "posicion",
    "cargar": "posicion",
    "ingreso bruto": "sueldo_nominal",
    "sueldo nominal": "sueldo_nominal",
    "estado": "estatus",
    "categoria servidor": "estatus",
    "sexo": "genero",
    "fecha contratacion": "fecha_contratacion",
    "fecha de contratacion": "fecha_contratacion",
}

# Keywords used to detect a sheet's header row.
HEADER_KEYWORDS = (
    "cant",
    "sucursal",
    "cargo",
    "ingreso bruto",
    "sueldo nominal",
    "nombre",
    "apellido",
)

# Salary cell values that identify a header row repeated further down a sheet.
SALARY_HEADINGS = ("sueldo nominal", "ingreso bruto", "ingreso neto")

# Null placeholders that exports write for a missing gender or branch.
MISSING_GENDER_VALUES = ("null", "NULL", "nan", "NaN", "None", "")
MISSING_BRANCH_VALUES = ("nan", "NaN", "None", "")

# Spark datetime patterns for parsing hire dates, tried in order.
DATE_FORMATS = {
    "iso": "yyyy-M-d",
    "day_slash": "d/M/yyyy",
    "day_dash": "d-M-yyyy",
    "month_slash": "M/d/yyyy",
}

# Spanish month names.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


@dataclass(frozen=True)
class TrustedFiles:
    """A filter for files whose name contains one of `months` and, if set, `year`."""

    months: Sequence[str]
    year: int | None = None


@dataclass(frozen=True)
class Profile:
    """Settings for reading, cleaning and modelling one payroll.

    Attributes:
        file_pattern: Case-sensitive glob for roster workbook file names.
        min_keywords: Minimum number of distinct keywords in a header row. With 1, a title such as
            `PLAZAS VACANTES` is mistaken for the header; 3 avoids that.
        currency_symbols: Strings removed from a salary, in this order, before parsing.
        years: Years to search for in a file name, in order. Falls back to `default_year`.
        gender_files: Files used to backfill missing genders in all other months.
        hire_date_files: Files used to backfill missing hire dates in all other months.
        fall_back_on_category: Use an employee's latest non-blank category. Otherwise, a missing
            category on their latest line excludes them from the model.
        history_by_branch_name: Match history lines to branches by name instead of id.
    """

    file_pattern: str = "NOMINA-EMPLEADO-FIJO-*.xlsx"
    header_keywords: Sequence[str] = HEADER_KEYWORDS
    min_keywords: int = 1
    header_synonyms: Mapping[str, str] = field(default_factory=HEADER_SYNONYMS.copy)
    currency_symbols: Sequence[str] = ("$", ",")
    salary_headings: Sequence[str] = SALARY_HEADINGS
    missing_gender_words: Sequence[str] = MISSING_GENDER_VALUES
    missing_branch_words: Sequence[str] = MISSING_BRANCH_VALUES
    date_forms: Mapping[str, str] = field(default_factory=DATE_FORMATS.copy)
    month_names: Sequence[str] = MONTH_NAMES
    years: Sequence[int] = (2026,)
    default_year: int = 2025
    payroll_label: str = "Pago nomina"
    gender_files: TrustedFiles = TrustedFiles(("Marzo", "Abril"), 2026)
    hire_date_files: TrustedFiles = TrustedFiles(("Julio", "Agosto", "Septiembre"))
    fall_back_on_category: bool = False
    history_by_branch_name: bool = False

    @classmethod
    def from_json(cls, text: str) -> "Profile":
        """Create a profile from a JSON object of settings that override the defaults."""
        settings = json.loads(text)
        for key in settings.keys() & {"gender_files", "hire_date_files"}:
            settings[key] = TrustedFiles(**settings[key])
        return cls(**settings)


DEFAULT_PROFILE = Profile()
