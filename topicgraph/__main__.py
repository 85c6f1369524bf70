"""Command line for the scheduled jobs.

    python -m topicgraph daily    --topics T --model M --out O [--day D] [--fanouts 10,5] [--raw]
    python -m topicgraph backfill --topics T --model M --out O [--fanouts 10,5] [--day D ...]
    python -m topicgraph requests --requests R --model M --out O [--strict]
    python -m topicgraph train    --articles A --lexicon L --model M [--day D --topics T --out O]

Inputs are Parquet tables (``--topics`` the topic log, ``--articles`` the article
table, ``--lexicon`` the dictionary lines, ``--requests`` the seed requests);
``--model`` is a model folder (``vectors/`` inside) or a Parquet vector table.
Without ``--day`` the daily job takes the current date once, at start.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from topicgraph.operators import vectors as V
from topicgraph.plans import daily as DJ
from topicgraph.plans.training import sentences_from_folder, training_sentences
from topicgraph.session import build_session, use_work_folder


def _vectors(spark: SparkSession, path: str) -> DataFrame:
    try:
        return V.load_vectors(spark, path)
    except FileNotFoundError:
        try:
            return spark.read.schema(V.VECTOR_SCHEMA).parquet(path)
        except AnalysisException as e:
            raise FileNotFoundError(f"no model or vector table at {path}") from e


def _fanouts(s: str) -> tuple[int, ...]:
    return tuple(int(x) for x in s.split(","))


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="topicgraph")
    sub = p.add_subparsers(dest="cmd", required=True)
    d = sub.add_parser("daily")
    d.add_argument("--topics", required=True)
    d.add_argument("--model", required=True)
    d.add_argument("--out", required=True)
    d.add_argument("--day")
    d.add_argument("--fanouts", default="10,5", type=_fanouts)
    d.add_argument("--raw", action="store_true", help="unquoted edge lines")
    d.add_argument("--search", default="exact", choices=["exact", "approx"])
    b = sub.add_parser("backfill")
    b.add_argument("--topics", required=True)
    b.add_argument("--model", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--fanouts", default="10,5", type=_fanouts)
    b.add_argument("--day", action="append", help="rerun only this day (repeatable)")
    r = sub.add_parser("requests")
    which = r.add_mutually_exclusive_group(required=True)
    which.add_argument("--requests")
    which.add_argument("--seeds", help="comma-separated seed words instead of a table")
    r.add_argument("--model", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--fanouts", default="10,5", type=_fanouts)
    r.add_argument("--strict", action="store_true")
    t = sub.add_parser("train")
    t.add_argument("--articles", required=True)
    words = t.add_mutually_exclusive_group(required=True)
    words.add_argument("--lexicon", help="a table of dictionary lines")
    words.add_argument("--dictionaries", help="a folder of .dic files, with forced splits in ambiguity.dic")
    t.add_argument("--model", required=True)
    t.add_argument("--ids", nargs=2, type=int, metavar=("LOW", "HIGH"), help="train on the articles with these ids only")
    t.add_argument("--topics")
    t.add_argument("--out")
    t.add_argument("--day")
    t.add_argument("--fanouts", default="10,5", type=_fanouts)
    for command in (d, b, r, t):
        command.add_argument("--work", help="shared folder for checkpoints, if spark.checkpoint.dir names none; else one beside the output")
    args = p.parse_args(argv)

    spark = build_session(f"topicgraph-{args.cmd}")
    use_work_folder(spark, args.work or f"{(args.out or args.model).rstrip('/')}_work")
    if args.cmd == "daily":
        day = args.day or DJ.today(spark)
        log = spark.read.parquet(args.topics)
        DJ.daily_graph(log, _vectors(spark, args.model), day, args.out, args.fanouts, not args.raw, args.search)
    elif args.cmd == "backfill":
        DJ.backfill(spark.read.parquet(args.topics), _vectors(spark, args.model), args.out, args.fanouts, args.day)
    elif args.cmd == "requests" and args.seeds is not None:
        DJ.typed_seed_graph(_vectors(spark, args.model), args.seeds, args.out, args.fanouts, args.strict)
    elif args.cmd == "requests":
        reqs = spark.read.parquet(args.requests)
        DJ.seed_list_graph(reqs, _vectors(spark, args.model), args.out, args.fanouts, args.strict)
    elif args.cmd == "train":
        articles = spark.read.parquet(args.articles)
        if args.dictionaries:
            corpus = sentences_from_folder(articles, args.dictionaries)
        else:
            corpus = training_sentences(articles, spark.read.parquet(args.lexicon))
        if args.ids:
            corpus = corpus.where(F.col("doc_id").between(*args.ids))
        vectors = V.train_or_load(corpus, args.model, True)
        if args.topics and args.out:
            day = args.day or DJ.today(spark)
            DJ.daily_graph(spark.read.parquet(args.topics), vectors, day, args.out, args.fanouts)


if __name__ == "__main__":
    main()
