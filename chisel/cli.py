"""Command line: chi-square term selection over a folder of JSON-lines review files.

    spark-submit chisel/cli.py INPUT OUTPUT --stopwords FILE [--k 75]
                 [--single-pass | --resume WORK_FOLDER]

INPUT is a local or distributed folder (or file) of review lines, OUTPUT the
report folder (replaced). The staged run saves counts and statistics under a
fresh folder of ``spark.checkpoint.dir`` and prints its folder, the number of
documents and of categories; ``--resume`` continues a stopped staged run from
its folder; ``--single-pass`` saves nothing in between.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from chisel.plans import pipeline
from chisel.plans.workspace import new_run_folder


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="chisel", description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder or file of JSON-lines reviews")
    parser.add_argument("output", help="report folder; an earlier report there is replaced")
    parser.add_argument("--stopwords", required=True, help="stopword file, one word per line")
    parser.add_argument("--k", type=int, default=pipeline.TOP_K, help="terms kept per category")
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument("--single-pass", action="store_true", help="save no counts in between")
    mode.add_argument("--resume", metavar="WORK_FOLDER", help="continue a stopped staged run")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName("chisel").getOrCreate()
    if args.single_pass:
        report = pipeline.term_selection_single_pass(spark, args.input, args.output,
                                                     args.stopwords, args.k)
        work = None
    else:
        work = args.resume or new_run_folder(spark, "term-selection")
        lines = pipeline.read_review_files(spark, args.input)
        if args.resume:
            report = pipeline.resume_term_selection(spark, lines, args.stopwords, work,
                                                    args.output, args.k)
        else:
            report = pipeline.term_selection_job(spark, args.input, args.output, args.stopwords,
                                                 args.k, work_folder=work)
    if work is not None:
        summary = pipeline.run_summary_of_run(spark, work).first()
        print(f"work folder: {work}")
        print(f"documents: {summary['n']}  categories: {summary['categories']}")
    print(f"report: {args.output} ({report.count()} lines)")
    return 0


if __name__ == "__main__":
    sys.exit(main())
