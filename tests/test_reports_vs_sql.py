"""Every report that has reference SQL gives the same rows as DuckDB on the
same extract: the small scale extract and the extract with odd rows (NULLs,
repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from etoile.plans import school
from etoile.plans.oracles import ORACLE_SQL
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck_for

ORDERED = {"students_below", "bottom_k_students", "first_document"}
APPROXIMATE = {"approx_distinct_students_per_subject"}
#: Reports with a column that the reference states in another form.
RESTATED = {
    "reload_document_collections": lambda df: df.drop("document"),
    "student_report_cards": lambda df: df.withColumn(
        "matieres",
        F.expr(
            "array_join(transform(matieres, m -> concat_ws('|', m.id_matiere, m.libelle, m.nb_notes, "
            "cast(round(m.moyenne * 100) as bigint), cast(round(m.moyenne_classe * 100) as bigint))), ';')"
        ),
    ),
}
NAMES = sorted(n for n in ORACLE_SQL if hasattr(school, n))


def _check(spark, source_dir, name):
    expected = duck_for(source_dir).execute(ORACLE_SQL[name]).df()
    actual = getattr(school, name)(spark, source_dir)
    if name in APPROXIMATE:
        got = dict(rows_of(actual.toPandas()))
        want = dict(rows_of(expected))
        assert set(got) == set(want)
        for k, exact in want.items():
            if exact < 100:
                assert got[k] == exact, (k, got[k], exact)
            else:
                assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)
        return
    actual = RESTATED.get(name, lambda df: df)(actual)
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_small(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
