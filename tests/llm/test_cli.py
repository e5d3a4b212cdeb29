"""Test the corpus CLI end to end, from arguments to output tables."""

from itertools import pairwise

import pytest

from tests.llm.support import make_corpus
from tests.support import rows
from turfworks.llm.cli import main


def test_commands_can_be_chained(spark, tmp_path):
    # The email address is synthetic.
    make_corpus(
        spark, ["Write to al@example.org", "One, two", "One,  two"]
    ).write.parquet(str(tmp_path / "0"))
    (tmp_path / "key").write_bytes(b"a key for tests")
    vocabulary_args = ["--vocabulary", "byte_bpe_50k.json"]
    commands = [["dedup"], ["surrogates", "--key-file", str(tmp_path / "key")]]
    commands += [["encode", *vocabulary_args], ["decode", *vocabulary_args]]
    for command, io_paths in zip(
        commands, pairwise(str(tmp_path / name) for name in "01234"), strict=True
    ):
        main([*command, *io_paths])
    (_, pseudonymized_text), deduped_row = rows(spark.read.parquet(str(tmp_path / "4")))
    assert (
        deduped_row == (1, "One, two")
        and pseudonymized_text.startswith("Write to ")
        and "example" not in pseudonymized_text
    )


@pytest.mark.parametrize(
    ("command", "option", "table"),
    [
        ("licenses", None, None),
        ("score", "--training", "documents"),
        ("languages", "--training", "documents"),
        ("decontaminate", "--benchmark", "benchmark"),
        ("quality", "--labels", "labels"),
    ],
)
def test_command_writes_rows_for_most_documents(
    spark, small_folder, tmp_path, command, option, table
):
    extra_args = [option, f"{small_folder}/{table}.parquet"] if option else []
    main(
        [
            command,
            f"{small_folder}/documents.parquet",
            str(tmp_path / "out"),
            *extra_args,
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).select("doc_id").distinct().count()
        > 100
    )
