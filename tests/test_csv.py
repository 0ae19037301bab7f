"""Tests for reading, splitting and writing CSV. All malformed input is synthetic."""

import csv
import io
import random

import pytest
from airlattice.functions.text import format_plain_number, format_two_decimals
from airlattice.sinks.bulk_csv import write_bulk_csv
from tests.brute_force import csv_rows
from tests.comparing import assert_rows, to_tuples
from tests.samples import make_frame, read_tree


@pytest.mark.parametrize(
    "texts",
    [[None, "", " a ", 'b"c', "d,e", "f\\", "é😀", "g\rh"], ["i\nj", "\r\n", '"\n"']],
)
def test_bulk_csv_round_trip(spark, tmp_path, texts):
    lines = write_bulk_csv(
        make_frame(spark, "id int, Text string", enumerate(texts)), str(tmp_path)
    )
    expected = [(str(i), text or "") for i, text in enumerate(texts)]
    files = read_tree(tmp_path)
    assert (
        sorted(
            tuple(row)
            for path in files
            if "/part-" in path
            for row in csv_rows(files[path])
        )
        == expected
    )
    assert (
        sorted(tuple(row) for row in csv.reader(line for (line,) in to_tuples(lines)))
        == expected
    )
    assert files["columns.txt"] == b'"id", "Text"\n'


def test_numbers_are_formatted_without_scientific_notation(spark):
    cases = [
        (12.0, "12.0", "12.0"),
        (5.5, "5.5", "5.5"),
        (484.02, "484.02", "484.02"),
        (-0.07, "-0.07", "-0.07"),
        (-0.0005, "0.0", "-0.0005"),
        (0.999, "1.0", "0.999"),
        (25_000_000.01, "25000000.01", "25000000.01"),
        (-2e15, "-2000000000000000.0", "-2000000000000000.0"),
        (None, None, None),
    ]
    df = make_frame(spark, "value double", cases)
    assert_rows(
        df.select(
            "value", format_two_decimals(df.value), format_plain_number(df.value)
        ),
        cases,
    )
