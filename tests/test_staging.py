from pathlib import Path
from urllib.parse import urlparse

import pytest

from pairwright.sources.storage import releasing_staged, stage_table


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_releasing_staged_deletes_only_tables_staged_in_its_scope(spark):
    df = spark.range(3, numPartitions=1)
    existing_file = get_first_input_file(stage_table(df))
    with releasing_staged(spark):
        outer_file = get_first_input_file(stage_table(df))
        with pytest.raises(ConnectionError), releasing_staged(spark):
            inner_file = get_first_input_file(stage_table(df))
            raise ConnectionError("made-up failure inside the inner block")
        assert outer_file.exists() and not inner_file.exists()
    assert (
        existing_file.exists()
        and get_first_input_file(stage_table(df)).exists()
        and not outer_file.exists()
    )
