"""Start a stream over a message topic and keep its output table up to date.

    python -m topicweave.streaming topic_trend /data/out/trend /data/checkpoints/trend \\
        --bundle /models/news --format kafka \\
        --option kafka.bootstrap.servers=broker:9092 --option subscribe=news-feed

Started again with the same checkpoint, a stream goes on where it stopped.
``--every`` keeps it running; without it, it ends when it has read what there is.
"""

from __future__ import annotations

import argparse
import sys

from topicweave.streaming import messages, surges

JOBS = {
    "copy_messages": messages.copy_messages,
    "ingest_unique": messages.ingest_unique,
    "batch_counts": messages.batch_counts,
    "word_count_updates": messages.word_count_updates,
}
# These score texts, so they need a saved model bundle.
SCORING_JOBS = {"classify_messages": messages.classify_messages, "topic_trend": messages.topic_trend, "topic_surges": surges.topic_surges}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="topicweave.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=[*JOBS, *SCORING_JOBS])
    parser.add_argument("table", help="folder of the output table")
    parser.add_argument("checkpoint", help="folder that keeps the stream's progress")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--path", help="folder of a file source")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the source")
    parser.add_argument("--bundle", help="folder of the model bundle, for jobs that score texts")
    parser.add_argument("--every", metavar="INTERVAL", help='time between batches, such as "1 minute"')
    args = parser.parse_args(argv)
    if args.job in SCORING_JOBS and not args.bundle:
        parser.error(f"{args.job} needs --bundle")

    from pyspark.sql import SparkSession

    running = SparkSession.getActiveSession()
    spark = running or SparkSession.builder.appName(f"topicweave-{args.job}").getOrCreate()
    try:
        source = messages.read_messages(spark, args.path, args.format, dict(o.split("=", 1) for o in args.option))
        trigger = {"processingTime": args.every} if args.every else None
        if args.job in SCORING_JOBS:
            from topicweave.plans.bundle import load_bundle

            query = SCORING_JOBS[args.job](source, load_bundle(spark, args.bundle), args.table, args.checkpoint, trigger=trigger)
        else:
            query = JOBS[args.job](source, args.table, args.checkpoint, trigger=trigger)
        messages.run_to_end(query)
    finally:
        if running is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
