"""CSV records across block borders, against Python's csv reader."""

from __future__ import annotations

import csv
import io
import random

import pytest

from saldo.sources import large_files


def expected(text: str) -> dict[int, list[str]]:
    """Fields of every record by the line it starts on."""
    found, reader, line = {}, csv.reader(io.StringIO(text, newline=""), delimiter=";" if ";" in text.split("\n")[0] else ","), 1
    for fields in reader:
        if fields:
            found[line] = fields
        line = reader.line_num + 1
    return found


@pytest.fixture
def small_blocks(spark):
    """Files are dealt out in blocks of 40 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "40", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_records_equal_the_csv_reader(spark, tmp_path, small_blocks):
    rng = random.Random(4)
    scraps = ['plain', '5" pipe', 'a;b', 'x,y', 'two\r\nlines', 'say ""', "\n\n\n", '"', "", "long " * 15, 'żółw', ' "edge']
    texts = {}
    for name in range(6):
        out = io.StringIO(newline="")
        writer = csv.writer(out, delimiter=";,"[name % 2], lineterminator="\r\n")
        writer.writerow(["head", "of", "file"])
        for _ in range(25):
            if rng.random() < 0.1:
                out.write("\r\n")
            elif rng.random() < 0.2:
                out.write(f'a"b{";,"[name % 2]}c"\r\n')  # quotes within unquoted fields
            else:
                writer.writerow([rng.choice(scraps) for _ in range(3)])
        texts[f"{name}.csv"] = out.getvalue()
        (tmp_path / f"{name}.csv").write_bytes(out.getvalue().encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    records = large_files.csv_records(spark, str(tmp_path))
    assert spark.read.option("lineSep", "\n").text(str(tmp_path)).rdd.getNumPartitions() > 50
    got: dict = {name: {} for name in texts}
    for r in records.collect():
        fields = next(csv.reader(io.StringIO(bytes(r.record).decode(), newline=""), delimiter=r.delimiter))
        got[r.path.rsplit("/", 1)[1]][r.line_no] = fields
    assert got == {name: expected(text) for name, text in texts.items()}
