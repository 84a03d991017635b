"""Generate small input tables dominated by edge cases. All data is synthetic."""

import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from itertools import product

from rosterflow.profile import ROSTER_FIELDS
from tests.support import line, month_end

MAX_AMOUNT = Decimal("9999999999999999.99")

_FILES = [
    f"NOMINA-EMPLEADO-FIJO-{suffix}.xlsx"
    for suffix in (
        "ENERO-2025",
        "julio-2025",
        "AGOSTO-2024",
        "SETIEMBRE",
        "MARZO-2026",
        "MARZO-2026 (1)",
        "ABRIL-MARZO-2025-2026",
        "ABRIL-2026-Ñ",
    )
]
_GIVEN_NAMES = [
    "ANA",
    "ANA MARIA",
    "Ana",
    "ANA ",
    "JOSÉ",
    "JOSÉ",
    "JOSE",
    " ",
    "\U0001f600",
]
_SURNAMES = ["PEREZ", "MARIA PEREZ", "PERES", "PEÑA", "\xa0PENA", "Ａ"]
_DIVISIONS = ["CREDITO", "Crédito"]
_DEPARTMENTS = ["COBROS", "CAJA "]
_TITLES = ["AUXILIAR", "Auxiliar", "TÉCNICO", "GERENTE", ""]
_GENDERS = [
    "Masculino",
    "fem.",
    "M",
    "F",
    "m",
    " F ",
    "Mujer",
    "None",
    "nan",
    " ",
    "",
    None,
]
_ROSTER_TEXTS = {
    "cantidad": [
        "1",
        " 2.7",
        "-2.7",
        "1e2",
        "1d",
        "x",
        "",
        "9223372036854775807",
        "1e19",
        None,
    ],
    "sucursal": ["1", " 2\xa0", "nan", "None", "null", "", None],
    "nombres": [*_GIVEN_NAMES, " total", "TOTAL", "", None],
    "apellidos": [*_SURNAMES, "", None],
    "sueldo_nominal": [
        *["$20,000.00", "1.005", "1.234,56", " 300\n", "0", "9" * 20, "", None] * 2,
        *["RD$15,000", "-5", ".5", "5.", "١٢", "Sueldo Nominal", " INGRESO NETO"],
    ],
    "genero": [*_GENDERS, *[None] * 8],
    "fecha_contratacion": [
        *[
            "0",
            "0.5",
            "59",
            "59.5",
            "60",
            "61",
            "-1",
            "4.5e4",
            "2958465.9",
            "2958466",
            "1d",
        ],
        *[
            "2020-1-5",
            " 2020-01-15\t",
            "3/4/2020",
            "4/4/2020",
            "25/12/2020",
            "12/25/2020",
        ],
        *[
            "2/30/2020",
            "15-06-2001",
            "15/01/20",
            "0000-01-01",
            "1582-10-10",
            "sin fecha",
            "",
        ],
        *[
            "2020-01-15 00:00:00",
            "2020-01-15 24:00:00",
            "2020-01-15T00:00:00",
            *[None] * 12,
        ],
    ],
}
_HEADERS = [
    *[
        "Cant.",
        "CANT .",
        "Sucursal",
        " DIRECCIÓN\xa0",
        "Departamento",
        "Nombre",
        "NOMBRES",
    ],
    *[
        "Apellidos",
        "Cargo",
        "Posición",
        "Ingreso Bruto",
        "sueldo_nominal",
        "Categoría Servidor",
    ],
    *["Sexo", "Fecha de Contratación", "Observación", "", None],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the workbooks."""
    rng = random.Random(seed)
    return {
        "sheet_rows": _generate_sheet_rows(rng),
        "roster_lines": [_generate_roster_line(rng) for _ in range(500)],
        "staging_lines": _generate_staging_lines(rng),
        "branches": [
            {"id": id_, "name": name}
            for id_, name in [
                (1, "1"),
                (2, "SEDE"),
                (7, "SEDE"),
                (3, None),
                (2**32 + 1, "2"),
            ]
        ],
        **_generate_model_tables(rng),
    }


def _weighted_choice(rng: random.Random, common: list, rare: list) -> object:
    return rng.choice(common if rng.random() < 0.85 else rare)


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    preamble_rows = [
        [],
        [None],
        ["REPORTE"],
        ["PLAZAS VACANTES"],
        ["car ", None, " GÓ"],
    ]
    rows = [{"source_file": "no first row", "source_row": 4, "cells": ["x"]}]
    for preamble_size, file_name in product(range(3), _FILES):
        sheet = rng.sample(preamble_rows, preamble_size)
        if rng.random() < 0.9:
            sheet.append(rng.sample(_HEADERS, 12))
        for _ in range(rng.choice([0, 3, 14])):
            sheet.append(
                rng.choices(["ANA", "7", " ", "N/A", "", None], k=rng.randrange(15))
            )
        rows += [
            {
                "source_file": f"{preamble_size}-{file_name}",
                "source_row": row,
                "cells": cells,
            }
            for row, cells in enumerate(sheet)
        ]
    return rng.sample(rows, len(rows))


def _generate_roster_line(rng: random.Random) -> dict:
    raw_values = {
        f: rng.choice(_ROSTER_TEXTS.get(f, [" A", "", None])) for f in ROSTER_FIELDS
    }
    return {"source_file": rng.choice(_FILES), **raw_values}


def _generate_staging_lines(rng: random.Random) -> list[dict]:
    """Generate lines with month gaps and a heavily duplicated row; a third use a placeholder name."""
    periods = [month_end(n) for n in (1, 2, 3, 6, 9, 10, 13, 14)] + [date(2025, 10, 15)]
    people = [*product(_GIVEN_NAMES, _SURNAMES), *[("PLAZA", "VACANTE")] * 27]
    lines = []
    for given_names, surnames in people:
        title = rng.choice(_TITLES)
        salary = rng.randrange(10, 40) * 1000
        hire_date = rng.choice([date(2020, 2, 29), date(2024, 10, 31), None])
        for period in rng.choices(periods, k=rng.choice([1, 4, 12])):
            delay = timedelta(
                rng.choice([-3, 0, 10, 11, 170]), hours=rng.choice([0, 23])
            )
            edge_case_salaries = [
                0,
                -5,
                salary * 3,
                salary * 10,
                Decimal("0.01"),
                MAX_AMOUNT,
            ]
            edge_case_branches = [
                "0",
                "7.0",
                "SEDE",
                " +2\t",
                "\xa02",
                "4294967297",
                "9" * 20,
                "",
                "3",
            ]
            lines.append(
                {
                    "source_file": f"{period}-{rng.choice(['a', 'B', 'é'])}.xlsx",
                    "source_row": len(lines),
                    "cantidad": 1,
                    "sucursal": _weighted_choice(
                        rng, ["1", "1", "1", "007"], edge_case_branches
                    ),
                    "direccion": _weighted_choice(
                        rng, _DIVISIONS[:1], [*_DIVISIONS, "", None]
                    ),
                    "departamento": _weighted_choice(
                        rng, _DEPARTMENTS[:1], [*_DEPARTMENTS, "", None]
                    ),
                    "nombres": given_names,
                    "apellidos": surnames,
                    "posicion": _weighted_choice(rng, [title], [*_TITLES, None]),
                    "sueldo_nominal": Decimal(
                        _weighted_choice(rng, [salary], edge_case_salaries)
                    ),
                    "estatus": _weighted_choice(
                        rng, ["FIJO", "TEMPORAL"], ["fijo ", "", None]
                    ),
                    "genero": rng.choice(_GENDERS),
                    "fecha": period,
                    "fecha_contratacion": _weighted_choice(
                        rng, [hire_date, None], [date(1899, 12, 31), date(2031, 1, 1)]
                    ),
                    "received_at": datetime.combine(period, time(), UTC) + delay,
                }
            )
    for month, surnames in enumerate(["SOTO", "SOT", "SUT", "SUTA"]):
        overrides = {"source_row": len(lines), "fecha_contratacion": date(2001, 1, 1)}
        lines.append(line(f"RAUL {surnames}", 1, fecha=periods[month], **overrides))
    resent_lines = [
        {**row, "source_file": f"again {copy_index} {row['source_file']}"}
        for copy_index, row in product(range(2), lines)
        if row["fecha"] == periods[1]
    ]
    rows = lines + resent_lines + rng.sample(lines, 30) + lines[:1] * 40
    return rng.sample(rows, len(rows))


def _generate_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate tables with ID gaps, orphaned keys and overlapping, duplicate or inverted intervals."""

    def assign_ids(columns: str, rows: object) -> list[dict]:
        return [
            {"id": 2 * n, **dict(zip(columns.split(), row))}
            for n, row in enumerate(rows)
        ]

    names = sorted(
        {
            f"{given_names} {surnames}"
            for given_names, surnames in product(_GIVEN_NAMES, _SURNAMES)
        }
    )
    names = [
        "PLAZA VACANTE",
        "ANA PERE",
        "JOSE PEÑAS",
        "LONG GONE",
        *rng.sample(names, 25),
    ]
    dates = [month_end(n) for n in (-11, -5, 0, 1, 2, 9)] + [date(2024, 6, 15)]
    posts = [
        (department_id, position_id, Decimal(rng.choice([0, 15000])))
        for department_id, position_id in product([0, 2, 4, 99], [0, 2, 4])
    ]
    employees = [
        (name, rng.choice("MFNx"), 0, rng.randrange(9), rng.random() < 0.5, hire_date)
        for name, hire_date in zip(
            names, rng.choices([date(2022, 1, 1), None], k=len(names))
        )
    ]
    history = [
        (
            rng.choice([0, None, *rng.choices(range(0, 64, 2), k=3)]),
            rng.choice([0, 0, 2, 4, 6, 12, 18, 77]),
            rng.choice(dates),
            rng.choice([None, None, *dates]),
            Decimal(rng.choice([5000, 90000])),
        )
        for _ in range(90)
    ]
    payments = [
        {
            "payroll_id": payroll_id,
            "employee_id": employee_id,
            "employee_position_history_id": rng.choice([None, 999, *range(0, 180, 2)]),
            "salary": Decimal(rng.choice([0, 7000, "123.45"])),
            "deductions": Decimal(0),
        }
        for payroll_id, employee_id in rng.sample(
            list(product(range(0, 10, 2), range(0, 64, 2))), 90
        )
    ]
    return {
        "stored_payments": payments,
        "stored_payrolls": assign_ids(
            "payroll_date description", [(day, None) for day in dates[1:5]]
        ),
        "stored_divisions": assign_ids("name", [["CREDITO"], ["RETIRADA"]]),
        "stored_employee_types": assign_ids("description", [["FIJO"], [""]]),
        "stored_positions": assign_ids("name", [["AUXILIAR"], ["TÉCNICO"], [""]]),
        "stored_departments": assign_ids(
            "name branch_id division_id",
            [("COBROS", 1, 0), ("COBROS", 7, 0), ("COBROS", 1, 3)],
        ),
        "stored_posts": assign_ids("department_id position_id base_salary", posts),
        "stored_employees": assign_ids(
            "name gender type_employee_id department_position_id status hire_date",
            employees,
        ),
        "stored_history": assign_ids(
            "employee_id department_position_id start_date end_date salary", history
        ),
    }
