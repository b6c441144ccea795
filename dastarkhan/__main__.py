"""Run one job over a folder of tables and write its result as Parquet.

    python -m dastarkhan <job> <tables-folder> <output-folder>
    python -m dastarkhan --list
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import SparkSession

from dastarkhan.jobs import all_jobs
from dastarkhan.session import local_session


def main(argv: list[str]) -> int:
    jobs = all_jobs()
    if len(argv) == 1 and argv[0] == "--list":
        print("\n".join(sorted(jobs)))
        return 0
    if len(argv) != 3 or argv[0] not in jobs:
        print(__doc__)
        return 2
    name, source, output = argv
    # spark-submit brings a session of its own, with the cluster's settings.
    spark = SparkSession.builder.getOrCreate() if "PYSPARK_GATEWAY_PORT" in os.environ else local_session()
    result = jobs[name](spark, source)
    if isinstance(result, dict):
        for name, table in result.items():
            table.write.mode("overwrite").parquet(f"{output}/{name}.parquet")
    elif isinstance(result, tuple):
        for i, part in enumerate(result):
            part.write.mode("overwrite").parquet(f"{output}/part{i}")
    else:
        result.write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
