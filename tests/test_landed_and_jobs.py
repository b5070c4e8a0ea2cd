import glob
import os
import tempfile

from mediaspend import jobs
from mediaspend.plans import delivery, spend


def test_landed_files_become_tables(spark):
    """Files landed twice count once, and the queries run on the result."""
    files, data = tempfile.mkdtemp(prefix="vendor-"), tempfile.mkdtemp(prefix="tables-")
    # A made-up vendor export.
    with open(os.path.join(files, "one.csv"), "w") as fh:
        fh.write("Date,Placement Name,GroupM Billable Impressions\n1/2/2017,PAAAAA_x,7\n32/1/2017,PAAAAA_x,8\n")
    for _ in range(2):
        jobs.land(spark, "verification_daily", files, data, "ADV1")
    got = jobs.QUERIES["verification_ingest"](spark, data).collect()
    assert [(r.advertiser, r.p_code, str(r.date), r.billable_impressions) for r in got] == [("ADV1", "PAAAAA", "2017-01-02", 7)]


def test_command_line_runs_a_query(sf001):
    import subprocess
    import sys

    out = tempfile.mkdtemp(prefix="cli-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    done = subprocess.run(
        [sys.executable, "-m", "mediaspend.jobs", "search_tactic_weekly", "--data", sf001, "--out", out,
         "--master", "local[2]"],
        cwd=tempfile.gettempdir(), env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert glob.glob(os.path.join(out, "search_tactic_weekly", "*.parquet"))
