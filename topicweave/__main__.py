"""Run one job over a folder of tables and write its result.

    python -m topicweave classify_texts /data/news /data/out/request_topics
    python -m topicweave count_words_in_files /data/texts /data/out/counts --format text --set literal=spark
    python -m topicweave tag_score_report - /data/out/tags --set 'source={"fmt": "json", "path": "/data/articles"}'

The job name is any public function of ``topicweave.plans`` modules that
takes ``(spark, data_dir)``; ``--set`` gives its other parameters, as JSON or
plain text. Models and intermediate tables go to the folder named by
``spark.checkpoint.dir``. Streams start with ``python -m topicweave.streaming``.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

MODULES = ["news", "keywords", "similar", "evaluation", "corpus", "documents", "uploads", "points"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"topicweave.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def parameter(text: str) -> tuple:
    """``name=value`` as a pair; the value is read as JSON where it is JSON."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="topicweave", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    running = SparkSession.getActiveSession()
    spark = running or SparkSession.builder.appName(f"topicweave-{args.job}").getOrCreate()
    try:
        result = find_job(args.job)(spark, args.data_dir, **dict(args.set))
        result.write.mode(args.mode).format(args.format).save(args.out)
    finally:
        if running is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
