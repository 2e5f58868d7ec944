"""A submitted session keeps what the cluster has set."""

import os
import subprocess
import sys

import tessera

SCRIPT = """
from tessera.config import build_session
spark = build_session()
print("SET", spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions"))
"""


def test_submitted_master_and_partitions_stay():
    library = os.path.dirname(os.path.dirname(os.path.abspath(tessera.__file__)))
    env = os.environ | {"PYTHONPATH": library, "PYSPARK_SUBMIT_ARGS": "--master local[3] --conf spark.sql.shuffle.partitions=77 pyspark-shell"}
    said = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=120).stdout
    assert "SET local[3] 77" in said
