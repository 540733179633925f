"""Tests for CSV files, named tables, batch tables and the shared checkpoint directory."""

import csv
import gzip
import random
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rxsieve import workspace
from rxsieve.functions.csv_fields import HEADER
from rxsieve.schema import CLAIM_COLUMNS, TEXT_COLUMNS
from rxsieve.session import session_settings
from rxsieve.sources import claims_csv, deliveries
from rxsieve.sources.batch_tables import BatchTable, UpsertTable
from rxsieve.sources.tables import scan_claims, write_named_table, write_table
from tests.compare import sorted_rows
from tests.made_up import claim, csv_line, file_lines, create_df


def _garbled_claims(characters: str) -> list[dict]:
    """Generate claims with random text from the given characters to fuzz CSV parsing."""
    rng = random.Random(3)

    def make_text():
        return "".join(rng.choices(characters, k=rng.randrange(5))) or None

    return [claim(**{name: make_text() for name in TEXT_COLUMNS}) for _ in range(1500)]


def test_export_round_trips_special_characters(spark, tmp_path):
    rows = _garbled_claims('a0", \\\t\n\r\0#é\N{LINE SEPARATOR}\N{BYTE ORDER MARK}')
    claims = create_df(spark, [*rows, dict.fromkeys(CLAIM_COLUMNS)])
    assert sorted_rows(
        claims_csv.export_claims_csv(claims, str(tmp_path / "csv"))
    ) == sorted_rows(claims)


def test_export_overwrites_previous_output_with_standard_csv(spark, tmp_path):
    claims_csv.write_claims_csv(
        create_df(spark, [claim(claim_id="old")]), str(tmp_path / "csv")
    )
    rows = [claim(drug_name=' say "when", \nplease', prescriber_npi="")] * 5
    claims_csv.write_claims_csv(
        create_df(spark, rows).coalesce(1), str(tmp_path / "csv"), 2
    )

    contents = [path.read_text() for path in (tmp_path / "csv").glob("*.csv")]
    line = csv_line(drug_name='" say ""when"", \nplease"', prescriber_npi="")
    assert sorted(contents) == [
        f"{HEADER}\n" + f"{line}\n" * count for count in (1, 2, 2)
    ]
    assert (
        next(csv.DictReader(contents[0].splitlines(True)))["drug_name"]
        == rows[0]["drug_name"]
    )


@pytest.mark.parametrize(
    "foreign",
    [
        "notes.txt",
        "part-00000.parquet",
        "id=1/part-00000.parquet",
        "_delivery.csv",
        ".git/config",
        "_delta_log/0.json",
        "id=1/.notes",
    ],
)
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("not ours")
    writes = [
        lambda: claims_csv.write_claims_csv(create_df(spark, [claim()]), str(tmp_path)),
        lambda: write_table(spark.range(3), str(tmp_path)),
        lambda: write_table(spark.range(3), str(tmp_path / foreign)),
        lambda: write_table(
            spark.range(3).withColumn("n", F.lit(0)), str(tmp_path), "id"
        ),
        lambda: write_named_table(spark.range(3), "refused", str(tmp_path)),
    ]
    for write in writes:
        with pytest.raises(FileExistsError):
            write()
    assert (tmp_path / foreign).read_text() == "not ours"


@pytest.mark.parametrize("partition_by", [None, "id"])
def test_interrupted_write_is_overwritten(spark, tmp_path, partition_by):
    df = spark.range(3).withColumn("n", F.lit(0))
    write_table(df, str(tmp_path), partition_by)
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    assert sorted_rows(
        write_table(df.filter("id = 1"), str(tmp_path), partition_by), "id"
    ) == [(1,)]


def test_managed_table_is_not_overwritten(spark, tmp_path):
    spark.range(5).write.saveAsTable("someone_elses")
    with pytest.raises(FileExistsError):
        write_named_table(spark.range(3), "someone_elses", str(tmp_path))
    assert spark.table("someone_elses").count() == 5


def test_unrelated_external_table_keeps_its_location(spark, tmp_path):
    spark.range(5).write.saveAsTable("foreign_claims", path=f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        write_named_table(spark.range(3), "foreign_claims", f"{tmp_path}/ours")
    assert (
        spark.table("foreign_claims").count() == 5 and not (tmp_path / "ours").exists()
    )


def test_large_csv_without_multiline_fields_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(f"{HEADER}\n" + f"{csv_line()}\n" * 300)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        claims = claims_csv.read_claims_csv(spark, str(tmp_path), line_breaks=False)
        assert sorted_rows(claims) == sorted_rows(create_df(spark, [claim()] * 300))
        assert claims.select(F.spark_partition_id()).distinct().count() > 5


@pytest.fixture
def as_if_long(spark):
    settings = {
        "spark.rxsieve.wholeFileBytes": "9000",
        "spark.sql.files.maxPartitionBytes": "9000",
    }
    with session_settings(spark, settings):
        yield


def _write_csv(path, rows, **dialect):
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, CLAIM_COLUMNS, **dialect)
        writer.writeheader()
        writer.writerows(rows)


@pytest.mark.parametrize(
    ("more_characters", "dialect"),
    [
        ("\r", {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"}),
        ("", {"lineterminator": "\r\n"}),
    ],
)
def test_large_multiline_csv_is_read_in_parallel(
    spark, tmp_path, as_if_long, more_characters, dialect
):
    rows = _garbled_claims(
        'a0", \\\t\n\0#é\N{LINE SEPARATOR}\N{BYTE ORDER MARK}' + more_characters
    )
    _write_csv(tmp_path / "long.csv", rows, **dialect)
    _write_csv(tmp_path / "short.csv", rows[:5], **dialect)
    claims = claims_csv.read_claims_csv(spark, str(tmp_path))
    assert sorted_rows(claims) == sorted_rows(create_df(spark, rows + rows[:5]))
    assert max(sorted_rows(claims.groupBy(F.spark_partition_id()).count(), "count")) < (
        len(rows),
    )


@pytest.mark.parametrize(
    "drug_name", [f'"a\n{csv_line()}\nb"', f'"a\n{HEADER}\n\nb"', '5" pen', '"5" pen"']
)
def test_ambiguous_lines_parse_identically_at_any_file_size(
    spark, tmp_path, request, drug_name
):
    lines = [HEADER, *[csv_line(), csv_line(drug_name=drug_name), "", HEADER] * 40]
    (tmp_path / "sender=a").mkdir()
    (tmp_path / "sender=a" / "claims 1.csv").write_text("\n".join(lines))
    expected = sorted_rows(claims_csv.read_csv_fields(spark, str(tmp_path)))
    request.getfixturevalue("as_if_long")
    assert sorted_rows(claims_csv.read_csv_fields(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("first", "last", "complaint"),
    [(HEADER[1:], "", "header does not conform"), (HEADER, 'torn,"off', "MALFORMED")],
)
def test_read_fails_on_large_malformed_csv(
    spark, tmp_path, as_if_long, first, last, complaint
):
    # The file is deliberately corrupted for this test.
    (tmp_path / "claims.csv").write_text("\n".join([first, *[csv_line()] * 100, last]))
    with pytest.raises(Exception, match=complaint):
        claims_csv.read_claims_csv(spark, str(tmp_path)).collect()


def test_read_fails_on_swapped_columns(spark, tmp_path):
    swapped_header = HEADER.replace("claim_id,member_id", "member_id,claim_id")
    (tmp_path / "claims.csv").write_text(f"{swapped_header}\n{csv_line()}\n")
    with pytest.raises(Exception, match="header does not conform"):
        claims_csv.read_claims_csv(spark, str(tmp_path)).collect()


def test_table_missing_quality_flag_column_is_rejected(spark):
    unlabelled_df = create_df(spark, [claim()]).drop("data_quality_flag")
    unlabelled_df.createOrReplaceTempView("unlabelled")
    with pytest.raises(ValueError, match="data_quality_flag"):
        scan_claims(spark, "unlabelled")
    with pytest.raises(ValueError, match="data_quality_flag"):
        claims_csv.conform_claims(unlabelled_df)


def _classify_lines(spark, *lines):
    archive = create_df(
        spark, file_lines({"a.csv": [HEADER, *lines]}), "claim_file_lines"
    )
    return deliveries.classify_archive_lines(archive)


@pytest.mark.parametrize(
    ("column", "readable", "unreadable"),
    [
        (
            "dispensing_date",
            {"2024-02-29": date(2024, 2, 29), '"1500-01-01"': date(1500, 1, 1)},
            [
                "2025-02-29",
                "2025-1-05",
                "2025-01-05 ",
                "2025-01-05T10:00",
                "0000-01-01",
                "2025",
            ],
        ),
        (
            "days_supply",
            {"007": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1},
            ["+7", " 7", "7.0", "７", "2147483648", "30 ea", "-", '""'],
        ),
        (
            "paid_amount",
            {
                "12.5": Decimal("12.50"),
                "-99999999.99": Decimal("-99999999.99"),
                "0" * 50: 0,
            },
            ["1.", ".5", "1.234", "1e3", "$5", "100000000", '"1,000"', "NaN", "9" * 50],
        ),
    ],
)
def test_only_strictly_formatted_values_are_cast(spark, column, readable, unreadable):
    raw_values = [*readable, *unreadable]
    lines = [
        csv_line(claim_id=f"C{n:02}", **{column: text})
        for n, text in enumerate(raw_values)
    ]
    parsed = sorted_rows(
        deliveries.typed_claims(_classify_lines(spark, *lines)), "claim_id", column
    )
    assert [value for _, value in parsed] == [readable.get(text) for text in raw_values]


def test_delivery_round_trips_special_characters(spark, tmp_path):
    rows = _garbled_claims('a0", \\\t\r\0#é\N{LINE SEPARATOR}\N{BYTE ORDER MARK}')
    rows.append(claim(drug_name='very "long", ' * 20_000))

    def format_field(value):
        text = str(value or "")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or text[:1] == '"'
            else text
        )

    lines = [",".join(map(format_field, row.values())) for row in rows]
    archive = create_df(
        spark, file_lines({"a.csv": [HEADER, *lines]}), "claim_file_lines"
    )
    deliveries.restore_files(archive, str(tmp_path), lines_per_segment=40)
    loaded_df = deliveries.typed_claims(deliveries.read_files(spark, str(tmp_path)))
    assert sorted_rows(loaded_df.drop("file_name")) == sorted_rows(
        create_df(spark, rows)
    )


def test_every_line_is_classified(spark):
    expected = {
        csv_line(drug_name='5/8" needle'): "CLAIM",
        HEADER: "CLAIM",
        "": "EMPTY",
        " ": "WRONG_FIELD_COUNT",
        csv_line() + ",": "WRONG_FIELD_COUNT",
        csv_line(drug_name='"cut short'): "BROKEN_QUOTES",
        csv_line(drug_name='"a"b'): "BROKEN_QUOTES",
    }
    data_lines = _classify_lines(spark, *expected).filter("line_no > 1")
    assert dict(sorted_rows(data_lines, "line_text", "verdict")) == expected


def test_line_numbers_are_preserved_across_blocks_and_segments(spark, tmp_path):
    lines = [HEADER, *(csv_line(claim_id=f"C{n}") if n % 9 else "" for n in range(900))]
    landing_dir = tmp_path / "in box [1]"
    archive = create_df(
        spark, file_lines({"in segments.csv": lines, "": lines}), "claim_file_lines"
    )
    deliveries.restore_files(
        archive.orderBy(F.rand(1)), str(landing_dir), lines_per_segment=70
    )
    (landing_dir / "monday").mkdir()
    (landing_dir / "monday" / "windows+.csv").write_bytes(
        "\r\n".join(lines).encode("utf-8-sig")
    )
    (landing_dir / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines_df = deliveries.read_files(spark, str(landing_dir))
    names = ["", "in segments.csv", "monday/windows+.csv", "packed.csv.gz"]
    expected = [
        tuple(line.values()) for line in file_lines(dict.fromkeys(names, lines))
    ]
    assert sorted_rows(lines_df.drop("verdict")) == expected
    assert sorted_rows(lines_df.filter("verdict = 'HEADER'"), "file_name") == [
        (name,) for name in names
    ]
    files_df = (
        deliveries.list_files(spark, str(landing_dir)).select("file_name").distinct()
    )
    assert sorted_rows(files_df) == [(name,) for name in names]


def test_uncommitted_batch_is_ignored_and_can_be_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().count() == 0
    table.write(spark.range(2), 0)
    table.write(spark.range(9), 1)
    (tmp_path / "batch-00000001" / "_SUCCESS").unlink()
    next((tmp_path / "batch-00000001").glob("*.parquet")).write_text("torn")
    assert sorted_rows(table.read()) == [(0, 0), (1, 0)]
    table.write(spark.range(5, 6), 1)
    assert sorted_rows(table.read()) == [(0, 0), (1, 0), (5, 1)]


def test_upserts_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key INT, value INT", ["key"], snapshot_every=3
    )
    rng, current, history = random.Random(2), {}, []
    for batch_no in range(8):
        history.append(dict(current))
        updates = dict.fromkeys(rng.sample([None, *range(6)], 2), batch_no)
        table.write(
            spark.createDataFrame(list(updates.items()), "key INT, value INT"), batch_no
        )
        current |= updates
    for before_batch, expected in [(None, current), *enumerate(history)]:
        rows = sorted_rows(table.read(before_batch))
        assert dict(rows) == expected and len(rows) == len(expected)
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 3


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in workspace.scratch_table(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
