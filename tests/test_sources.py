"""Tests for CSV I/O, sheet parsing, the table store and the scratch folder."""

import gzip
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from tests.support import make_df, rows, settings
from turfworks.plans.scratch import materialise, create_scratch_folder
from turfworks.sources import files
from turfworks.sources.csv import CsvFormat, read_csv, write_csv
from turfworks.sources.sheets import (
    SheetFormat,
    import_table,
    parse_sheets,
    scan_sheets,
)

NOON = datetime(2019, 8, 1, 12)


def generate_csv_edge_cases(extra_chars: str) -> list[str | None]:
    """Generate a null plus random strings containing CSV special characters."""
    rng = random.Random(4)
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        "\t",
        " ",
        "\\",
        "#",
        "a",
        "é",
        "\x85",
        "\x00",
        *extra_chars,
    ]
    return [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(2_000)),
    ]


@pytest.mark.parametrize(("encoding", "extra"), [("latin-1", "ÿ"), ("utf-8", "東😀")])
def test_csv_round_trip_preserves_text(spark, tmp_path, encoding, extra):
    schema = "text STRING, n INT, again STRING"
    input_df = make_df(
        spark,
        schema,
        [(text, n, text) for n, text in enumerate(generate_csv_edge_cases(extra))],
    )
    write_csv(input_df, str(tmp_path / "out"), encoding)
    (tmp_path / "out" / "empty.csv").touch()
    assert rows(
        read_csv(spark, str(tmp_path / "out"), schema, CsvFormat(encoding))
    ) == rows(input_df)

    scan = scan_sheets(
        spark, str(tmp_path / "out"), SheetFormat(encoding, quoted_blank_is_text=True)
    )
    sheets = parse_sheets(
        scan, {name: name for name in input_df.columns}, input_df.columns
    )
    assert rows(
        sheets.rows.withColumn("n", col("n").cast("int")), *input_df.columns
    ) == rows(input_df)


def test_read_csv_includes_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"n\n1\n"))
    (tmp_path / "b.csv").write_text("n\n2\n")
    assert rows(read_csv(spark, str(tmp_path), "n INT")) == [(1,), (2,)]


def test_read_csv_raises_on_swapped_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), "a INT, b INT").collect()


def test_column_order_is_resolved_per_sheet(spark, tmp_path):
    (tmp_path / "one + 1%.csv").write_text(
        'Zip,,Town\r\n007,x,"a,\nb"\r\n,,\r\n"",, c', "utf-8-sig"
    )
    (tmp_path / "two.CSV").write_text("town, Zip ,Note\nd,8,hello\n")
    (tmp_path / "lacking.csv").write_text("Zip\n9\n")
    (tmp_path / "header only.csv").write_text("Zip,Town\n")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "notes.txt").write_text("Zip,Town\n1,2\n")
    headers = {"zip": "Zip", "town": "Town", "note": "Note"}
    sheets = parse_sheets(
        scan_sheets(spark, str(tmp_path)), headers, required=["zip", "town"]
    )
    assert rows(sheets.rows.drop("path")) == [
        ("one + 1%.csv", 1, "007", "a,\nb", None),
        ("one + 1%.csv", 2, None, None, None),
        ("one + 1%.csv", 3, None, " c", None),
        ("two.CSV", 1, "8", "d", "hello"),
    ]
    assert rows(sheets.rejected(), "file_name", "reason") == [
        ("lacking.csv", "lacks Town")
    ]


def test_import_table_handles_wide_sheets_and_ragged_rows(spark, tmp_path):
    filler = ",".join(f"c{n}" for n in range(298))
    (tmp_path / "wide.csv").write_text(
        f'{filler},Child,Parent\n{filler},a,"b,c"\n\nshort\n{filler},5" disk,d,e\n'
    )
    imported, _ = import_table(
        spark,
        str(tmp_path),
        "role_edges",
        {"child_role": "Child", "parent_role": "Parent"},
    )
    assert rows(imported) == [(1, "a", "b,c"), (2, None, None), (3, '5" disk', "d")]


def test_large_sheets_and_cells_are_not_truncated(spark, tmp_path):
    records = [
        (str(n), "x,\n" * (500_000 if n == 7 else n % 50 + 1)) for n in range(40_000)
    ]
    (tmp_path / "a.csv").write_text(
        "n,text\r\n" + "".join(f'{n},"{text}"\r\n' for n, text in records)
    )
    sheets = parse_sheets(
        scan_sheets(spark, str(tmp_path)), {"n": "n", "text": "text"}, ["n"]
    )
    assert rows(sheets.rows, "n", "text") == sorted(records)


def test_csv_without_multiline_values_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,text\n" + "".join(f'{n},"a,b"\n' for n in range(5_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        multiline_df, split_df = (
            read_csv(
                spark,
                str(tmp_path),
                "n INT, text STRING",
                CsvFormat(line_breaks=multiline),
            )
            for multiline in (True, False)
        )
        assert rows(multiline_df) == rows(split_df)
        assert split_df.select(spark_partition_id()).distinct().count() > 4


def test_line_numbers_are_contiguous_across_part_files(spark, tmp_path):
    records = [("big/é.csv", n) for n in range(1, 900)] + [("_small", 1), ("", 1)]
    folder = str(tmp_path / "drops")
    input_df = make_df(spark, "file_name STRING, n INT", records).coalesce(4)
    write_csv(input_df, folder, partition_by=["file_name"])
    sheets = parse_sheets(scan_sheets(spark, folder), {"n": "n"}, ["n"])
    assert sheets.files.count() > 3
    assert rows(sheets.rows.drop("path")) == sorted(
        (name, n, str(n)) for name, n in records
    )


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    (tmp_path / "big.csv").mkdir()
    for part_no in (9, 10):
        (tmp_path / "big.csv" / f"part-{part_no}.csv").write_text(f"n\n{part_no}\n")
    sheets = parse_sheets(scan_sheets(spark, str(tmp_path)), {"n": "n"}, ["n"])
    assert rows(sheets.rows.drop("path")) == [("big.csv", 1, "9"), ("big.csv", 2, "10")]


def test_import_table_loads_sheets_in_file_and_line_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text("Pay,Name\nmuch,Zoë\n", "latin-1")
    (tmp_path / "a.csv").write_text("Name,Pay\nAl,3500\nBo,4000\n")
    headers = {"nickname": "Name", "salary": "Pay"}
    imported, invalid_cells = import_table(
        spark, str(tmp_path), "slate_salaries", headers, SheetFormat("latin-1")
    )
    assert rows(invalid_cells) == [("b.csv", 1, "Pay", "much", "not of type int")]
    assert rows(imported, "seq", "nickname", "salary", "team") == [
        (1, "Al", 3500, None),
        (2, "Bo", 4000, None),
        (3, "Zoë", None, None),
    ]
    assert imported.select("slate_id").distinct().count() == 2
    with pytest.raises(ValueError, match="lacks Club"):
        import_table(spark, str(tmp_path), "slate_salaries", {"team": "Club"})


def test_run_writes_are_idempotent_and_prior_snapshot_is_stable(spark, store):
    first_run = store.run("job", NOON)
    second_run = store.run("job", NOON - timedelta(days=1))
    assert first_run.before("t") is None
    first_run.write("t", spark.range(1))
    second_run.write("t", spark.range(1, 2))
    retry = store.run(
        "job", (NOON + timedelta(hours=2)).replace(tzinfo=timezone(timedelta(hours=2)))
    )
    assert rows(retry.write("t", spark.range(9))) == [(0,)]
    assert retry.before("t") is None
    assert rows(second_run.before("t")) == [(0,)]
    assert rows(store.latest("t")) == [(1,)]
    assert rows(store.history("t")) == [(0,), (1,)]


def test_failed_write_commits_no_data(spark, store):
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("lost")).otherwise(1)
    )
    with pytest.raises(Exception, match="lost"):
        store.run("job", NOON).write("t", failing_df)
    assert store.latest("t") is None
    assert rows(store.run("job", NOON).write("t", spark.range(1))) == [(0,)]


def test_write_apart_creates_readable_accepted_and_rejected_tables(spark, store):
    accepted, rejected = store.run("job").write_apart(
        "t", spark.range(3), col("id") < 9
    )
    assert (accepted.count(), rejected.count()) == (3, 0)
    assert store.history("t_rejected").columns == ["id"]


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    written_files = materialise(spark.range(3)).inputFiles()
    assert written_files and all(
        f"/{Path(checkpoint_dir).name}/" in path for path in written_files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "step")
