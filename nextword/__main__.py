"""Command line: ``python -m nextword build INPUT OUTPUT_ROOT``.

Runs (or resumes) the three-step knowledge-base build over raw record files
(Parquet with key, value, shard_id, or SequenceFiles) and prints where each
table was written.
Use ``spark-submit`` with ``-m``-style packaging on a cluster; the session
takes its settings (including ``spark.checkpoint.dir``) from the submitter.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import build


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="nextword")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build or resume a knowledge base")
    b.add_argument("input", help="raw records")
    b.add_argument("--source", choices=["parquet", "sequencefile"], default="parquet", help="format of the input")
    b.add_argument("--text", choices=["compat", "tsv"], default=None, help="also write the knowledge base as text")
    b.add_argument("output_root", help="folder for the step tables and the knowledge base")
    b.add_argument("--stop-after", type=int, choices=[1, 2], default=None)
    b.add_argument("--strategy", choices=["join", "pairs", "window"], default="join")
    b.add_argument("--files", type=int, default=None, help="number of knowledge-base files")
    args = p.parse_args(argv)
    spark = (
        SparkSession.builder.appName("nextword-build")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    lay = build.run_build(spark, args.input, args.output_root, stop_after=args.stop_after,
                          strategy=args.strategy, num_files=args.files, source=args.source)
    if args.text and args.stop_after is None:
        print(f"text: {build.export_text(spark, lay, args.text, args.files)}")
    for name in ("records", "step1", "step2", "step3"):
        print(f"{name}: {getattr(lay, name)}")


if __name__ == "__main__":
    main()
