"""Byte positions of text lines, whatever pieces the files are read in; the files are made up for the tests."""

from __future__ import annotations

import random

import pytest

from weathervane.sources import files


def plain_lines(data: bytes):
    """Position and text of each line, found a byte at a time."""
    out, start, i = [], 0, 0
    while i < len(data):
        if data[i:i + 1] in b"\r\n":
            out.append((start, data[start:i].decode()))
            i += 1 + (data[i:i + 2] == b"\r\n")
            start = i
        else:
            i += 1
    return out + [(start, data[start:].decode())] * (start < len(data))


@pytest.mark.parametrize("piece", ["128m", "7b", "1b"])
def test_offsets_equal_the_plain_reading(spark, tmp_path, piece):
    rng = random.Random(4)
    parts = ["a", "été", "漢", "\r\n", "\n", "\r", "\n\n", "\r\r\n", "long line ", "﻿", ""]
    contents = ["".join(rng.choices(parts, k=rng.randint(0, 40))).encode() for _ in range(12)]
    contents += [b"", b"\n", b"\r", b"a", b"a\r", b"\xef\xbb\xbfa\nb", b"\xef\xbb\xbf\n", b"\xef\xbb\xbfa\rb\r\n"]
    for i, data in enumerate(contents):
        (tmp_path / f"{i}.txt").write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        rows = files.read_lines_with_offsets(spark, str(tmp_path)).collect()
        landed = files.read_observation_text(spark, str(tmp_path), with_offsets=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {i: [] for i in range(len(contents))}
    for r in rows:
        got[int(r.file_path.rsplit("/", 1)[1][:-4])].append((r.byte_offset, r.line))
    for i, data in enumerate(contents):
        assert sorted(got[i]) == (plain_lines(data) if data != b"\xef\xbb\xbf" else []), data
    assert len(landed) == len(rows) and not any(r.byte_offset == 0 and r.line.startswith("﻿") for r in landed
                                                if not contents[int(r.file_path.rsplit("/", 1)[1][:-4])].startswith(b"\xef\xbb\xbf" * 2))
