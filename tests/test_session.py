import os
import subprocess
import sys

CODE = """
from pyspark.sql import SparkSession
from rxlens.session import prepare, work_dir
from rxlens.sources.io import stored
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert not spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
print("rows", stored(prepare(spark).range(3), work_dir(spark, "t"), "t").count())
"""


def test_a_local_session_works_without_a_checkpoint_setting(tmp_path):
    run = subprocess.run([sys.executable, "-c", CODE], env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)}, capture_output=True, text=True, timeout=120)
    assert "rows 3" in run.stdout, run.stderr[-2000:]
