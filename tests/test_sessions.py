"""What must hold between sessions and machines: outputs are found again,
changed feeds are not, and times do not depend on the machine's clock zone."""

from __future__ import annotations

import json
import os
import shutil
import subprocess
import sys

from ledgerlens.sources.sinks import input_tag

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
PROGRAM = """
import json, sys
from ledgerlens.plans import behavior, transactions
from ledgerlens.session import build_session
from ledgerlens.sources.sinks import output_root
spark = build_session("local[2]", 4, extra={"spark.checkpoint.dir": sys.argv[2]})
found = {"root": output_root(spark)}
for name, job in (("monthly", transactions.txn_monthly_features), ("activity", behavior.behavior_activity)):
    df = job(spark, sys.argv[1])
    found[name] = df.selectExpr("count(*)", "sum(xxhash64(to_json(struct(*))) % 1000003)").first().asDict()
print("FOUND", json.dumps(found, default=str))
"""


def run_in(zone: str, folder: str, shared: str) -> dict:
    done = subprocess.run([sys.executable, "-c", PROGRAM, folder, shared], env={**os.environ, "TZ": zone, "PYTHONPATH": ROOT}, capture_output=True, text=True, timeout=600)
    line = next((x for x in done.stdout.splitlines() if x.startswith("FOUND ")), None)
    assert line, done.stderr[-2000:]
    return json.loads(line[6:])


def test_sessions_in_other_zones_agree_and_share_their_folder(sf_tiny, tmp_path):
    first, second = (run_in(zone, sf_tiny, str(tmp_path)) for zone in ("UTC", "Asia/Kolkata"))
    assert first == second and first["root"] == f"{tmp_path}/ledgerlens"


def test_a_changed_feed_has_another_tag(spark, tmp_path):
    nested = tmp_path / "loan_labels.parquet" / "year=2024"
    nested.mkdir(parents=True)
    (nested / "part-0.parquet").write_bytes(b"x")
    tags = [input_tag(spark, str(tmp_path), ["loan_labels"])]
    shutil.copy(nested / "part-0.parquet", nested / "part-1.parquet")
    tags.append(input_tag(spark, str(tmp_path), ["loan_labels"]))
    (tmp_path / "loan_labels.csv").write_text("customer_id\n1\n")
    tags.append(input_tag(spark, str(tmp_path), ["loan_labels"]))
    (tmp_path / "loan_labels.csv").write_text("customer_id\n1\n2\n")
    tags.append(input_tag(spark, str(tmp_path), ["loan_labels"]))
    assert len(set(tags)) == 4 and tags[-1] == input_tag(spark, str(tmp_path), ["loan_labels"])
