"""Tests for name matching, namesake splitting and title standardization. Names and typos are synthetic."""

from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rosterflow.identity import namesakes, queries, titles
from rosterflow.plans.queries import position_history
from tests import brute_force
from tests.support import (
    BRANCHES,
    assert_rows,
    frame,
    line,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

FULL_NAME_SQL = "nombres || ' ' || apellidos"


def is_candidate_match(a, b, max_distance):
    return abs(len(a) - len(b)) <= max_distance and len(set(a) - set(b)) <= max_distance


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_new_name_matches_equal_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    staged_names = {
        name
        for (name,) in collect_sorted_rows(
            run_sql(folder, f"SELECT {FULL_NAME_SQL} FROM staging_lines")
        )
    }
    stored_employees = collect_sorted_rows(
        run_sql(folder, "SELECT id, name FROM stored_employees")
    )
    expected = []
    for name in staged_names - {name for _, name in stored_employees}:
        matches = [
            (distance, id_, stored_name)
            for id_, stored_name in stored_employees
            if stored_name not in staged_names
            and is_candidate_match(name, stored_name, 2)
            if (distance := brute_force.edit_distance(name, stored_name)) <= 2
        ]
        if matches:
            distance, id_, stored_name = min(matches)
            expected.append((name, id_, stored_name, distance, len(matches)))
    assert expected
    assert_rows(queries.match_new_names(spark, folder), expected)


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_identity_clusters_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    name_blocks_sql = f"""
        SELECT fecha_contratacion, list(DISTINCT {FULL_NAME_SQL})
        FROM staging_lines GROUP BY sucursal, fecha_contratacion
    """
    edges = []
    for hire_date, names in collect_sorted_rows(run_sql(folder, name_blocks_sql)):
        edges += zip(names, names)
        if hire_date:
            edges += [
                p for p in combinations(names, 2) if brute_force.edit_distance(*p) == 1
            ]
    clusters = brute_force.connected_components(edges)
    expected = [
        (name, min(cluster), len(cluster)) for name, cluster in clusters.items()
    ]
    assert max(size for _, _, size in expected) > 2
    assert_rows(queries.person_identity_clusters(spark, folder), expected)


def test_split_namesakes_assigns_one_career_per_person(spark):
    def make_stint(person, name, months, salary, hire_date=None, **overrides):
        overrides |= {"source_file": person, "fecha_contratacion": hire_date}
        return [line(name, month, salary, **overrides) for month in months]

    early_hire = date(2010, 3, 1)
    late_hire = date(2021, 6, 1)
    all_months = range(1, 13)
    rows = [
        # Concurrent namesakes; one is promoted and has a line with typos.
        *make_stint("ana 1", "ANA PEREZ", range(1, 7), 20000, early_hire),
        *make_stint(
            "ana 1", "ANA PEREZ", range(7, 12), 30000, early_hire, posicion="ANALISTA"
        ),
        *make_stint(
            "ana 1", "ANA PEREZ", [12], 30000, date(2020, 3, 1), posicion="Analista"
        ),
        *make_stint("ana 2", "ANA PEREZ", all_months, 50000, late_hire, sucursal="2"),
        # Same post, different genders.
        *make_stint("alex 1", "ALEX DIAZ", all_months, 20000, genero="F"),
        *make_stint("alex 2", "ALEX DIAZ", all_months, 21000, genero="Masculino"),
        # Distinguishable only by working at two branches concurrently.
        *make_stint("luis 1", "LUIS SOTO", all_months, 20000),
        *make_stint(
            "luis 2", "LUIS SOTO", range(3, 9), 40000, sucursal="2", posicion="TECNICO"
        ),
        # One is hired after the other has left.
        *make_stint("eva 1", "EVA MORA", range(1, 4), 90000, posicion="GERENTE"),
        *make_stint("eva 2", "EVA MORA", range(9, 13), 20000, date(2025, 9, 2)),
        # Same post, distinguishable only by salary.
        *make_stint("juan 1", "JUAN RUIZ", all_months, 20000),
        *make_stint("juan 2", "JUAN RUIZ", all_months, 65000),
        # Either namesake could match an earlier stint that has a hire date.
        *make_stint("cruz 1", "CRUZ VEGA", range(1, 7), 20000, early_hire),
        *make_stint("cruz 1", "CRUZ VEGA", range(7, 13), 20000, genero="F"),
        *make_stint(
            "cruz 2", "CRUZ VEGA", range(7, 13), 35000, genero="M", sucursal="2"
        ),
        # One person with a transfer, an employment gap, a second post and a mistyped gender.
        *make_stint("raul", "RAUL LARA", [1, 2, 3], 20000, early_hire, genero="M"),
        *make_stint("raul", "RAUL LARA", range(6, 12), 22000, early_hire, sucursal="2"),
        *make_stint(
            "raul",
            "RAUL LARA",
            range(7, 11),
            5000,
            early_hire,
            sucursal="2",
            posicion="ENLACE",
        ),
        *make_stint("raul", "RAUL LARA", [2, 3], 3000, early_hire, genero="M"),
        *make_stint(
            "raul", "RAUL LARA", [12], 22000, early_hire, sucursal="002", genero="F"
        ),
    ]
    staging_df = frame(spark, "staging_lines", rows)
    labelled_rows = namesakes.split_namesakes(
        staging_df.union(staging_df.limit(9))
    ).collect()
    assert len(labelled_rows) == len(rows)
    people_by_career = defaultdict(set)
    for row in labelled_rows:
        people_by_career[row.name, row.career_id].add(row.source_file)
        assert row.careers == (1 if row.name == "RAUL LARA" else 2)
    expected_people = sorted({row["source_file"] for row in rows})
    assert sorted(map(sorted, people_by_career.values())) == [
        [person] for person in expected_people
    ]


def test_sample_namesakes_are_rare_and_include_hire_date_conflicts(spark, sample):
    careers_df = queries.namesake_careers(spark, sample).where(
        F.col("name") != "PLAZA VACANTE"
    )
    [(name_count,)] = collect_sorted_rows(
        run_sql(sample, f"SELECT count(DISTINCT {FULL_NAME_SQL}) FROM staging_lines")
    )
    hire_date_conflicts_sql = f"""
        SELECT name FROM (
            SELECT {FULL_NAME_SQL} AS name, fecha FROM staging_lines GROUP BY ALL
            HAVING count(DISTINCT fecha_contratacion) > 1
        ) GROUP BY name HAVING count(*) >= 4
    """
    detected_names = set(collect_sorted_rows(careers_df, "name"))
    assert (
        set()
        < set(collect_sorted_rows(run_sql(sample, hire_date_conflicts_sql)))
        <= detected_names
    )
    assert len(detected_names) < name_count / 50


def test_catalogue_merges_spelling_variants_and_preserves_distinct_titles(spark):
    cases = [
        ("TÉCNICO DE CAJA", 40, "TÉCNICO DE CAJA", "standard"),
        ("Técnico De Caja ", 3, "TÉCNICO DE CAJA", "respelled"),
        ("TECNICO(A)  CAJA.", 1, "TÉCNICO DE CAJA", "respelled"),
        ("TÉCNCO DE CAJA", 2, "TÉCNICO DE CAJA", "mistyped"),
        ("TÉCNICO DE CASA", 20, "TÉCNICO DE CASA", "standard"),
        ("ANALISTA I", 40, "ANALISTA I", "standard"),
        ("ANALISTA II", 1, "ANALISTA II", "standard"),
        ("CHOFER ", 1, "CHOFER", "respelled"),
        (" - ", 1, None, "blank"),
    ]
    rows = [
        line("A B", 1, posicion=title)
        for title, count, *_ in cases
        for _ in range(count)
    ]
    rows.append(line("A B", 1, posicion=None, estatus="Fijo"))
    expected = [
        ("title", title, standard, rule, count)
        for title, count, standard, rule in cases
    ]
    expected.append(("category", "FIJO", "FIJO", "standard", len(rows) - 1))
    expected.append(("category", "Fijo", "FIJO", "respelled", 1))
    assert_rows(
        titles.build_title_catalogue(frame(spark, "staging_lines", rows)), expected
    )


def test_catalogue_preserves_similar_titles_and_expands_unambiguous_abbreviations(
    spark,
):
    common_titles = ["ANALISTA JR", "GERENTE DE RH", "AUXILIAR DE CAJA"]
    common_titles += ["JEFE DE VENTAS", "JEFE DE VENTANILLA"]
    rare_titles = {
        "ANALISTA SR": ("ANALISTA SR", "standard"),
        "GERENTE DE TI": ("GERENTE DE TI", "standard"),
        "AUX. DE CAJA": ("AUXILIAR DE CAJA", "abbreviated"),
        "Ana. SR": ("ANALISTA SR", "abbreviated"),
        "JEFE DE VENT.": ("JEFE DE VENT.", "ambiguous"),
        "GERNETE DE TI": ("GERENTE DE TI", "mistyped"),
        "AUXILIAR DI CAJA": ("AUXILIAR DE CAJA", "mistyped"),
        "AUXLIAR DECAJA": ("AUXILIAR DE CAJA", "mistyped"),
        "AUXILIAR DE CAJA (hasta nuevo aviso)": ("AUXILIAR DE CAJA", "respelled"),
    }
    rows = [
        line("A B", 1, posicion=title) for title in [*common_titles * 60, *rare_titles]
    ]
    rows += [line("C D", month, posicion="JEFE DE RENTAS") for month in (1, 2, 3, 4)]
    expected = rare_titles | {
        title: (title, "standard")
        for title in [*common_titles, "JEFE DE RENTAS", "FIJO"]
    }
    catalogue = titles.build_title_catalogue(
        frame(spark, "staging_lines", rows)
    ).collect()
    assert {row.spelling: (row.standard, row.rule) for row in catalogue} == expected


def test_standardized_history_keeps_promotions_and_resolves_abbreviations_per_person(
    spark, tmp_path
):
    raw_titles = [
        "ANALISTA JR",
        "ANALISTA JR",
        "ANALISTA SR",
        "ANA. SR",
        "JEFE VENT.",
        "JEFE VENTAS",
    ]
    rows = [
        line("ANA PEREZ", month, posicion=title)
        for month, title in enumerate(raw_titles, start=1)
    ]
    rows += [
        line("A B", 1, posicion=title)
        for title in ["ANALISTA JR"] * 60 + ["JEFE VENTANILLA"]
    ]
    folder = write_tables(tmp_path, staging_lines=rows, branches=BRANCHES)
    history_df = queries.standardized_position_history(spark, folder).where(
        "name = 'ANA PEREZ'"
    )
    assert_rows(
        history_df.select(F.month("start_date"), "title"),
        [(1, "ANALISTA JR"), (3, "ANALISTA SR"), (5, "JEFE VENTAS")],
    )


def test_catalogue_keeps_title_qualifiers_and_recent_job_changes_but_corrects_typos(
    spark,
):
    sales_title = "JEFE DE VENTAS"
    revenue_title = "JEFE DE RENTAS"
    clerk_title = "AUXILIAR DE COBROS"
    careers = [
        ["GERENTE (RECURSOS HUMANOS)", "Gerente (recursos humanos)"],
        ["GERENTE", "GERENTE (BANCA DIGITAL)"],
        ["GERENTE (zona norte)"] * 3,
        ["GERENTE", "GERENTE (HASTA NUEVO AVISO)", "GERENTE"],
        [sales_title, sales_title, revenue_title, revenue_title],
        [clerk_title, "CONTRALOR"],
        ["CONTADOR", "CONTAADOR", "CONTAADOR", "CONTADOR"],
        [clerk_title, "AUXILIAR DEBCOBROS"],
        [
            "CHOFER RUTA 1040",
            "CHOFER RUTA 104O",
            "CHOFER RUTA 1040",
            "CHOFER RUTA 1070",
        ],
        *[[title] * 4 for title in ("GERENTE", sales_title, clerk_title, "CONTADOR")]
        * 100,
    ]
    rows = [
        line(f"P{person} X", month, posicion=title)
        for person, career in enumerate(careers)
        for month, title in enumerate(career, start=1)
    ]
    catalogue_df = titles.build_title_catalogue(frame(spark, "staging_lines", rows))
    assert dict(
        collect_sorted_rows(
            catalogue_df.where("spelling != standard"), "spelling", "standard"
        )
    ) == {
        "Gerente (recursos humanos)": "GERENTE (RECURSOS HUMANOS)",
        "GERENTE (HASTA NUEVO AVISO)": "GERENTE",
        "CONTAADOR": "CONTADOR",
        "AUXILIAR DEBCOBROS": clerk_title,
        "CHOFER RUTA 104O": "CHOFER RUTA 1040",
    }


def test_catalogue_corrects_double_typos_and_mistyped_abbreviations_even_with_concurrent_posts(
    spark,
):
    clerk_title = "AUXILIAR DE COBROS"
    similar_title = "AUXILIAR DE COSTOS"
    typos = [
        "UANILIAR DE COBROS",
        "AXUILIAR DE COBRSO",
        "AXUILIARSDE COBROS",
        "UAX. DE COBROS",
    ]
    typos += ["AUXIL .DE COBROS", "AUXILIAR DENCOB."]
    second_month_cases = [
        *([typo] for typo in typos),
        *[["AUXIL. DE COBROS"]] * 12,
        ["AUXILIARLDE COBROS", clerk_title, "CHOFER"],
        ["AUXILIAR DE ARCHIVO"],
        [similar_title, clerk_title, "CHOFER", "GERENTE"],
    ]
    rows = [
        line(f"P{person} X", month, posicion=title)
        for person, second_month_titles in enumerate(second_month_cases)
        for month, month_titles in enumerate(
            [[clerk_title], second_month_titles, [clerk_title]], start=1
        )
        for title in month_titles
    ]
    catalogue_df = titles.build_title_catalogue(frame(spark, "staging_lines", rows))
    assert_rows(
        catalogue_df.where("spelling != standard").select(
            "spelling", "standard", "rule"
        ),
        [
            *(
                (typo, clerk_title, "mistyped")
                for typo in [*typos, "AUXILIARLDE COBROS"]
            ),
            ("AUXIL. DE COBROS", clerk_title, "abbreviated"),
        ],
    )


def test_free_text_standardization_corrects_typos_and_preserves_stable_titles(
    spark, sample
):
    stable_titles_sql = f"""
        SELECT posicion FROM (
            SELECT posicion, {FULL_NAME_SQL} FROM retyped_lines GROUP BY ALL HAVING count(DISTINCT fecha) > 7
        ) WHERE posicion NOT LIKE '%.%' GROUP BY ALL HAVING count(*) > 1
    """
    stable_titles = [
        title for (title,) in collect_sorted_rows(run_sql(sample, stable_titles_sql))
    ]
    catalogue_pdf = (
        queries.standardize_retyped_titles(spark, sample)
        .where("kind = 'title'")
        .toPandas()
    )
    assert (
        list(catalogue_pdf.set_index("spelling").standard[stable_titles])
        == stable_titles
        != []
    )
    assert catalogue_pdf.standard.nunique() < 0.24 * len(catalogue_pdf)
    rows_by_standard = (
        catalogue_pdf[catalogue_pdf.rule != "ambiguous"]
        .groupby("standard")
        .row_count.sum()
    )
    assert (rows_by_standard <= 3).sum() < 0.03 * len(catalogue_pdf)


def test_standardized_history_does_not_open_interval_for_spelling_variant(
    spark, tmp_path
):
    raw_titles = ["AUXILIAR", "Auxiliar ", "AUXILIAR", "GERENTE"]
    rows = [
        line("ANA PEREZ", month, posicion=title)
        for month, title in enumerate(raw_titles, start=1)
    ]
    folder = write_tables(tmp_path, staging_lines=rows, branches=BRANCHES)
    assert position_history(spark, folder).count() == 4
    assert_rows(
        queries.standardized_position_history(spark, folder).select(
            "title", "end_date"
        ),
        [("AUXILIAR", date(2025, 4, 29)), ("GERENTE", None)],
    )
