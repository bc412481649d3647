"""Tests that parsing CSV records across file splits matches a sequential parser."""

import random
import re

import pytest

from assayframe import cli
from assayframe.sources.csv_records import read_records
from assayframe.sources.dump import HEADER

FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'


def parse_records_sequentially(content, fields):
    pattern = re.compile(
        rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{fields - 1}}})\n|(.*)\n"
    )
    offset = 0
    line_number = 1
    while match := pattern.match(content, offset):
        yield line_number, match[0].count("\n"), match[0][:-1]
        offset = match.end()
        line_number = line_number + match[0].count("\n")


@pytest.mark.parametrize("split_bytes", [257, 10**8])
def test_records_are_independent_of_split_size(spark, configure, tmp_path, split_bytes):
    # Synthetic lines, both valid and malformed, that open, continue and close quoted fields.
    fragments = [
        "a,b,c",
        "",
        "text",
        'a,"b',
        'b",c',
        '",x,"',
        '"',
        '","',
        '""',
        'a"b',
        ",,\r",
        '"\r',
    ]
    rng, expected = random.Random(1), []
    for name, size in {"one.csv": 3000, "two.csv": 300, "empty.csv": 0}.items():
        lines = [
            f"{rng.choice(fragments)}\n" * rng.choice([1, 1, 1, 5]) for _ in range(size)
        ]
        content = "".join(lines)
        (tmp_path / name).write_bytes(content.encode())
        expected += [
            (name, *record) for record in parse_records_sequentially(content, fields=3)
        ]

    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", split_bytes)
    actual = read_records(spark, str(tmp_path), fields=3).collect()
    assert sorted((path.rpartition("/")[2], *rest) for path, *rest in actual) == sorted(
        expected
    )
    assert sum(line_count > 2 for _, _, line_count, _ in expected) > 20


def test_loads_crlf_file_and_quarantines_malformed_records(spark, tmp_path):
    # Synthetic records, in order: valid, too few fields, unmatched quote, missing ID.
    valid_record = '7,1,"two\r\nlines",,,IC50,NaN,,,6.5' + "," * 17 + "9"
    lines = [HEADER, valid_record, "8" + "," * 24, '9,"stray' + "," * 25, "," * 26, ""]
    (tmp_path / "dump.csv").write_bytes("\r\n".join(lines).encode())
    cli.main(
        f"load --csv {tmp_path}/dump.csv --crlf --output-path {tmp_path}/out".split()
    )

    loaded_df = spark.read.parquet(f"{tmp_path}/out/measurements")
    columns = (
        "first_line",
        "line_count",
        "registry_id",
        "standard_value",
        "confidence_score",
    )
    assert loaded_df[columns].collect() == [(2, 2, "two\r\nlines", None, 9)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert dict(quarantine_df["first_line", "reason"].collect()) == {
        4: "wrong_field_count",
        5: "bad_quoting",
        6: "no_activity_id",
    }
