"""Run a corpus job. Locations may be on any file system that Spark can read."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import mixing, packing, queries
from riskloom.llm.exact_dedup import drop_exact_copies
from riskloom.llm.frames import checkpoint_to_storage
from riskloom.llm.near_dedup import drop_near_copies
from riskloom.llm.quality import drop_low_quality
from riskloom.session import build_session
from riskloom.sources.outputs import current_version, find_version, write_table

Args = argparse.Namespace

_REPORTS = {
    "licenses": queries.license_report,
    "quality": queries.quality_report,
    "exact-copies": queries.exact_copies,
    "near-copies": queries.near_copies,
    "repeated-passages": queries.repeated_passages,
    "perplexity": queries.language_model_scores,
    "toxicity": queries.toxicity_scores,
    "languages": queries.languages,
    "mix": queries.source_mix,
    "packing": queries.packed_pieces,
}
_FILTERS = {
    "quality": drop_low_quality,
    "exact-copies": drop_exact_copies,
    "near-copies": drop_near_copies,
}


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


_OPTIONS = {
    "name": {"required": True, "choices": _REPORTS},
    "data": {
        "required": True,
        "help": "folder with documents.parquet, and labels.parquet",
    },
    "documents": {
        "required": True,
        "help": "a Parquet table, or the output location of a job",
    },
    "output": {"required": True, "help": "location to publish to"},
    "steps": {"nargs": "+", "choices": _FILTERS, "default": list(_FILTERS)},
    "weights": {
        "required": True,
        "nargs": "+",
        "type": _parse_source_weight,
        "metavar": "SOURCE=WEIGHT",
    },
    "budget_share": {"type": float, "default": mixing.BUDGET_RATIO},
    "max_epochs": {"type": int, "default": mixing.MAX_EPOCHS},
    "tokenizer": {
        "required": True,
        "help": "local JSON file of the tokenizers library",
    },
    "sequence_tokens": {"type": int, "default": packing.SEQUENCE_TOKENS},
    "end_id": {
        "type": int,
        "default": packing.EOS_TOKEN_ID,
        "help": "token that closes a document",
    },
}


def _load_documents(spark: SparkSession, args: Args) -> DataFrame:
    return spark.read.parquet(find_version(spark, args.documents) or args.documents)


def _run_report(spark: SparkSession, args: Args) -> DataFrame:
    """Write one operator's findings on every document."""
    return _REPORTS[args.name](spark, args.data)


def _run_filter(spark: SparkSession, args: Args) -> DataFrame:
    """Keep the documents that pass the given steps, in their order."""
    docs, (*intermediate_steps, final_step) = _load_documents(spark, args), args.steps
    for step in intermediate_steps:
        docs = checkpoint_to_storage(_FILTERS[step](docs))
    return _FILTERS[final_step](docs)


def _run_mix(spark: SparkSession, args: Args) -> DataFrame:
    """Drop and repeat documents until the named sources have their weights; others are left out."""
    docs = _load_documents(spark, args)
    weight = mixing.weights_by_source(dict(args.weights))
    return mixing.apply_mix(
        docs, mixing.sample_mix(docs, weight, args.budget_share, args.max_epochs)
    )


def _run_pack(spark: SparkSession, args: Args) -> DataFrame:
    """Write the documents' token ids as training sequences."""
    capacity = args.sequence_tokens
    pieces = packing.tokenize_and_split(
        _load_documents(spark, args), args.tokenizer, capacity, args.end_id
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))


_COMMANDS = {
    "report": (_run_report, ["name", "data"]),
    "filter": (_run_filter, ["documents", "steps"]),
    "mix": (_run_mix, ["documents", "weights", "budget_share", "max_epochs"]),
    "pack": (_run_pack, ["documents", "tokenizer", "sequence_tokens", "end_id"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print the published output path."""
    parser = argparse.ArgumentParser(prog="riskloom.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in [*options, "output"]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    write_table(args.job(spark, args), args.output)
    print(current_version(spark, args.output))
