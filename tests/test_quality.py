import os
import re

import pytest
from dastarkhan.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_reads_see_new_files_in_nested_folders(spark, tmp_path):
    part = str(tmp_path / "visits.parquet" / "year=2024" / "month=1")
    for expected in (5, 10):
        spark.range(5).write.mode("append").parquet(part)
        assert read_table(spark, str(tmp_path), "visits").count() == expected
