"""Deliveries read from real files: line numbers, split sizes, and files that cannot be read."""

from __future__ import annotations

import pytest

from meterline.plans.file_loading import load_files
from meterline.plans.loading import load, text_input
from meterline.sources.csv_files import DeliveryFile, read_lines
from meterline.sources.fact_table import FactTable
from tests.builders import WORKED_FILE, batch, deliveries


@pytest.fixture
def tiny_splits(spark):
    """Files of a few lines are read in several splits."""
    settings = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def written(folder, name: str, content: bytes) -> str:
    path = folder / name
    path.write_bytes(content)
    return str(path)


def test_lines_are_numbered_across_splits(spark, tmp_path, tiny_splits):
    # Made-up lines, with a byte-order mark and both kinds of line ends.
    lines = ["\ufefffirst", "", *[f"line {n}" * (n % 7) for n in range(200)], "last"]
    files = [
        DeliveryFile(7, written(tmp_path, "a b%20[1].csv", "\r\n".join(lines).encode())),
        DeliveryFile(3, written(tmp_path, "é#.csv", "\n".join(lines[1:]).encode() + b"\n")),
        DeliveryFile(5, written(tmp_path, "empty.csv", b"")),
    ]
    got = read_lines(spark, files).orderBy("batch_id", "line_no").collect()
    assert [tuple(row) for row in got] == [(3, n, line) for n, line in enumerate(lines[1:], 1)] + [
        (7, n, line) for n, line in enumerate(lines, 1)
    ]


def test_a_missing_file_is_an_error_when_read(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        read_lines(spark, [DeliveryFile(1, str(tmp_path / "nowhere.csv"))])


def test_files_load_like_the_same_lines_in_a_table(spark, tmp_path, tiny_splits):
    text = "\n".join(WORKED_FILE).encode()
    paths = [
        (4, written(tmp_path, "4.csv", text.replace(b"\n", b"\r\n"))),
        (2, str(tmp_path / "2.csv")),
        (3, written(tmp_path, "3.csv", text + b"\n\xff")),
        (1, written(tmp_path, "1.csv", text + b"\n9,2024-08-31T08:00:00Z,VOICE,10,0,1,60,0.5,2024-08\n")),
        (5, written(tmp_path, "5.csv", b"\xef\xbb\xbf" + text)),
    ]
    table = FactTable.create(spark)
    got = {row["batch_id"]: tuple(row)[1:] for row in load_files(table, [DeliveryFile(*file) for file in paths]).collect()}

    lines = [(4, n, line) for n, line in enumerate(WORKED_FILE, 1)]
    reference = FactTable.create(spark)
    days = [batch(4, "text", "2024-09-01T00:00:00Z")]
    (wanted,) = load(reference, text_input(deliveries(spark, days, lines=lines))).collect()
    assert got[4] == tuple(wanted[name] for name in ("status", "lines", "malformed", "staged", "inserted"))
    assert got[2] == ("missing", 0, 0, 0, 0) and got[3] == ("not_utf8", 0, 0, 0, 0)
    # The added record is the only new event, as file 4 came first.
    assert (got[1][0], got[1][4]) == ("loaded", 1)
    assert (got[5][0], got[5][4]) == ("rejected", 0)
    assert sorted(map(tuple, table.rows().where("customer_id != 9").collect())) == sorted(map(tuple, reference.rows().collect()))
