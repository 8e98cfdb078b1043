"""The command line builds a knowledge base and can stop after a step."""

from __future__ import annotations

import os
import subprocess
import sys

import pandas as pd


def test_build_from_the_command_line(tmp_path):
    raw = tmp_path / "raw.parquet"
    pd.DataFrame({"key": [0, 1, 2], "value": ["a b c\t2000\t3", "a b d\t2000\t1", "junk"],
                  "shard_id": [1, 1, 1]}).to_parquet(raw)
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    out = tmp_path / "out"
    cmd = [sys.executable, "-m", "nextword", "build", str(raw), str(out), "--stop-after", "1"]
    first = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)
    assert first.returncode == 0, first.stderr[-2000:]
    assert "step1:" in first.stdout
    done = subprocess.run(cmd[:-2], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    kb = pd.read_parquet(next(p for p in (out / "step3_knowledge_base").iterdir() if p.name.startswith("attempt=")))
    assert sorted(kb["w3"]) == ["c", "d"]
