"""Check that each job with an equivalent SQL statement returns the same rows, columns and types."""

import random
from pathlib import Path

import duckdb
import pytest

from pairwright.plans.catalogue import JOBS
from pairwright.plans.sql import build_statement, statement_names
from pairwright.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, write_tables


def run_sql(data_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(build_statement(name)).to_arrow_table()


def get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


@pytest.mark.parametrize("name", [name for name in statement_names() if name in JOBS])
def test_job_matches_sql(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, name)

    assert len(expected) > 0
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_stemming_matches_sql_on_synthetic_words_with_multiple_suffixes(
    spark, tmp_path
):
    rng = random.Random(9)
    suffixes = """s es ies sses ed eed ing y e l at bl iz ational tional enci izer abli alli entli eli ousli
        ization ator alism iveness fulness aliti biliti icate ative alize iciti ical ful ness ance er ic
        able ant ement ment ent ion sion ou ism ate ous logi""".split()
    words = [
        "".join(
            rng.choices("aeioyybcltswxzé7", k=rng.randrange(7))
            + rng.choices(suffixes, k=n % 3)
        )
        for n in range(60_000)
    ]
    tables = dict.fromkeys(SCHEMAS, ()) | {
        "question_pairs": [(1, 1, 2, " ".join(words), "", 0)]
    }
    data_dir = write_tables(tmp_path, **tables)

    expected = run_sql(data_dir, "stem_vocabulary").to_pylist()
    assert_same_rows(JOBS["stem_vocabulary"](spark, data_dir), expected)
