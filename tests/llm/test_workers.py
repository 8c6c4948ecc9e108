"""Tasks run on machines that have no copy of the package: what they need has to travel with them."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import tallyline

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from tallyline.llm import queries
from tallyline.session import configure
spark = configure(SparkSession.builder.master("local[4]")).config("spark.sql.shuffle.partitions", "4").getOrCreate()
spark.sparkContext.setLogLevel("ERROR")
jobs = [queries.toxicity_scores, queries.benchmark_passages, queries.good_text_sample, queries.near_copy_groups,
        queries.document_languages, queries.benchmark_like_documents, queries.highest_embedding_products,
        queries.embedding_clusters, queries.source_mix]
for job in jobs:
    job(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()  # a count would skip the columns
    print(job.__name__)
"""


def test_jobs_run_where_workers_lack_the_package(sf_small):
    root = os.path.dirname(os.path.dirname(os.path.abspath(tallyline.__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    elsewhere = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, os.path.abspath(sf_small)], cwd=elsewhere, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
    assert len(done.stdout.splitlines()) == 9
