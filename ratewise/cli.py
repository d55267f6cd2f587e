"""Command-line entry points for the scheduled jobs.

    python -m ratewise.cli train --reviews PATH --model-root DIR [--ranks 10,50,100] [--reg-params 0.01,0.1,1.0]
    python -m ratewise.cli publish --reviews PATH --sink DIR --quarantine DIR [--kafka-servers HOST:PORT]
    python -m ratewise.cli refresh --reviews PATH --messages DIR --model-root DIR
    python -m ratewise.cli score (--messages DIR | --kafka-servers HOST:PORT) --model DIR
        (--log DIR | --jdbc-url URL --jdbc-table NAME) --checkpoint DIR [--once]

Review exports may be CSV (``.csv``) or Parquet. Any failure exits with
status 1, so a scheduler never starts the scoring stream on a failed training
run. ``refresh`` also learns from rating messages; a running ``score`` that
watches the same model folder switches to the version it publishes.
"""

from __future__ import annotations

import argparse
import json
import sys

from ratewise.config import NUM_BLOCKS, RATINGS_TOPIC, TrainConfig


def _reviews(spark, path: str):
    from ratewise.sources.tables import read_reviews_csv

    if path.endswith(".csv"):
        return read_reviews_csv(spark, path)
    return spark.read.parquet(path)


def _floats(text: str):
    return tuple(float(x) for x in text.split(",") if x)


def _ints(text: str):
    return tuple(int(x) for x in text.split(",") if x)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ratewise")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("train", help="tune, evaluate and publish a new model version")
    r = sub.add_parser("refresh", help="train on reviews and rating messages and publish a new model version")
    r.add_argument("--messages", required=True)
    for command in (t, r):
        command.add_argument("--reviews", required=True)
        command.add_argument("--model-root", required=True)
        command.add_argument("--ranks", default="10,50,100")
        command.add_argument("--reg-params", default="0.01,0.1,1.0")
        command.add_argument("--folds", type=int, default=3)
        command.add_argument("--max-iter", type=int, default=10)
        command.add_argument("--min-ratings", type=int, default=5)
        command.add_argument("--parallelism", type=int, default=3)
        command.add_argument("--blocks", type=int, default=NUM_BLOCKS)
    p = sub.add_parser("publish", help="publish valid reviews as rating messages")
    p.add_argument("--reviews", required=True)
    p.add_argument("--sink", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--kafka-servers", default=None)
    s = sub.add_parser("score", help="score active users of the rating stream")
    source = s.add_mutually_exclusive_group(required=True)
    source.add_argument("--messages", help="folder of Parquet messages")
    source.add_argument("--kafka-servers")
    s.add_argument("--topic", default=RATINGS_TOPIC)
    s.add_argument("--model", required=True, help="a bundle folder, or a model root to follow its newest version")
    target = s.add_mutually_exclusive_group(required=True)
    target.add_argument("--log", help="folder of the Parquet log")
    target.add_argument("--jdbc-url")
    s.add_argument("--jdbc-table", default="user_recommendations")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from ratewise.session import build_session

    # Reuse a running session (and leave it running) when called in-process.
    owned = SparkSession.getActiveSession() is None
    spark = build_session(app_name=f"ratewise-{args.command}")
    try:
        if args.command in ("train", "refresh"):
            from ratewise.plans.streams import retrain
            from ratewise.plans.training import train
            from ratewise.sources.tables import MESSAGE_SCHEMA

            config = TrainConfig(
                min_ratings=args.min_ratings, ranks=_ints(args.ranks), reg_params=_floats(args.reg_params),
                num_folds=args.folds, max_iter=args.max_iter, parallelism=args.parallelism, num_blocks=args.blocks,
            )
            reviews = _reviews(spark, args.reviews)
            if args.command == "train":
                report = train(reviews, args.model_root, config)
            else:
                report = retrain(reviews, spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages), args.model_root, config)
            print(json.dumps(report, default=str))
        elif args.command == "publish":
            from ratewise.plans.messages import publish

            publish(_reviews(spark, args.reviews), args.sink, args.quarantine, kafka_servers=args.kafka_servers)
        elif args.command == "score":
            from ratewise.sources.sinks import jdbc_log_sink
            from ratewise.streaming.scoring import score_with_newest_model
            from ratewise.streaming.sources import kafka_message_stream, message_stream

            if args.messages:
                messages = message_stream(spark, args.messages)
            else:
                messages = kafka_message_stream(spark, args.kafka_servers, args.topic)
            sink = jdbc_log_sink(args.jdbc_url, args.jdbc_table) if args.jdbc_url else None
            trigger = {"availableNow": True} if args.once else {"processingTime": "0 seconds"}
            score_with_newest_model(messages, args.model, args.log, args.checkpoint, trigger, sink)
    except Exception as exc:
        print(f"ratewise {args.command} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if owned:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
