"""Command-line interface for the corpus operators. Each command reads its input and writes a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from turfworks.llm.arc_to_warc import convert_archives
from turfworks.llm.bpe import BytePairEncoding
from turfworks.llm.decontamination import (
    BenchmarkWindows,
    drop_contaminated,
    remove_passages,
)
from turfworks.llm.exact_dedup import drop_exact_duplicates
from turfworks.llm.jaccard import JaccardJoin
from turfworks.llm.language import LanguageModel
from turfworks.llm.licenses import scan_licenses
from turfworks.llm.ppm import PpmModel
from turfworks.llm.quality import QualityModel
from turfworks.llm.queries import MIN_QUALITY_SCORE, VOCABULARY
from turfworks.llm.surrogates import replace_entities
from turfworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and write its result as Parquet."""
    args = _build_parser().parse_args(argv)
    args.command(build_session(args.master), args).write.parquet(args.output)


def _encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode texts as token IDs."""
    return _load_encoding(spark, args).encode(spark.read.parquet(args.input))


def _decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode token IDs to text."""
    return _load_encoding(spark, args).decode(spark.read.parquet(args.input))


def _scan_licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the licence statements of each text."""
    return scan_licenses(spark.read.parquet(args.input)).drop("watched")


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure how well a PPM model of the training texts compresses each text."""
    return PpmModel.train(spark.read.parquet(args.training)).score(
        spark.read.parquet(args.input)
    )


def _dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(spark.read.parquet(args.input))


def _near_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove near-duplicates, keeping one document per cluster."""
    return JaccardJoin(args.width, args.similarity).drop_near_copies(
        spark.read.parquet(args.input)
    )


def _identify_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Identify each text's language with a model fitted to the training set's ``lang`` labels."""
    return LanguageModel.train(spark.read.parquet(args.training)).predict(
        spark.read.parquet(args.input)
    )


def _pseudonymise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace PII and secrets with surrogate values."""
    return replace_entities(spark.read.parquet(args.input), args.key_file.read_bytes())


def _convert_arc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert a folder of ARC files to WARC. The output is the manifest."""
    return convert_archives(spark, args.input, args.warc)


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that contain benchmark passages, or remove only the passages."""
    decontaminate_fn = remove_passages if args.cut else drop_contaminated
    return decontaminate_fn(
        spark.read.parquet(args.input),
        BenchmarkWindows.of(spark.read.parquet(args.benchmark)),
    )


def _filter_by_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on the labelled subset."""
    docs = spark.read.parquet(args.input)
    return QualityModel.train(docs, spark.read.parquet(args.labels)).drop_poor(
        docs, args.least_score
    )


def _load_encoding(spark: SparkSession, args: Namespace) -> BytePairEncoding:
    return BytePairEncoding.load(spark, args.vocabulary, args.vocabularies)


_ARGUMENTS = {
    "input": {
        "help": "Parquet with doc_id and text, unless the command says otherwise"
    },
    "output": {"help": "new folder for the result"},
    "--vocabulary": {"default": VOCABULARY, "help": "name of a tokenizer.json file"},
    "--vocabularies": {"help": "its folder; default: $TOKENIZER_DIR"},
    "--training": {"required": True, "help": "documents to learn from"},
    "--width": {"type": int, "default": JaccardJoin.width, "help": "words per shingle"},
    "--similarity": {"type": float, "default": JaccardJoin.similarity},
    "--key-file": {"type": Path, "required": True, "help": "file with the secret key"},
    "--warc": {"required": True, "help": "new folder for the WARC files"},
    "--benchmark": {"required": True, "help": "Parquet with item_id and text"},
    "--cut": {"action": "store_true", "help": "remove passages instead of documents"},
    "--labels": {"required": True, "help": "Parquet with doc_id and quality"},
    "--least-score": {"type": float, "default": MIN_QUALITY_SCORE},
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], DataFrame], str]] = {
    "encode": (_encode, "--vocabulary --vocabularies"),
    "decode": (_decode, "--vocabulary --vocabularies"),
    "licenses": (_scan_licenses, ""),
    "score": (_score, "--training"),
    "dedup": (_dedup, ""),
    "near-dedup": (_near_dedup, "--width --similarity"),
    "languages": (_identify_languages, "--training"),
    "surrogates": (_pseudonymise, "--key-file"),
    "convert-arc": (_convert_arc, "--warc"),
    "decontaminate": (_decontaminate, "--benchmark --cut"),
    "quality": (_filter_by_quality, "--labels --least-score"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m turfworks.llm")
    parser.add_argument("--master", help="Spark master, unless the launcher sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in ["input", "output", *flags.split()]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
