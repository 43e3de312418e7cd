"""Changes between sheet exports, compared with counting records by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from shearline.sources.export_changes import export_changes

# Invented exports of one tab, in download order: copies, missing cells, an empty export and a web page.
EXPORTS = {
    7: ["a,b", "1,x", "1,x", "2,NA", "3,y"],
    3: ["a,b", "1,x", "2,", "3,z", "3,z", ""],
    5: ["<!DOCTYPE html>", "3,z"],
    4: ["a,b"],
    9: ["a,b", "2,NA", "5,w"],
}


def _records(lines):
    return Counter(tuple(None if cell in ("", "NA") else cell for cell in line.split(",")) for line in lines[1:] if line)


def test_matches_counting_by_hand(spark):
    rows, expected, before = [], Counter(), None
    for day, (export, lines) in enumerate(EXPORTS.items(), 1):
        downloaded = dt.datetime(2026, 1, day)
        rows += [(export * 100 + n, export, "vendas", downloaded, n, line) for n, line in enumerate(lines, 1)]
        if lines[0].startswith("<"):
            continue
        if before is not None:
            now, then = _records(lines), _records(EXPORTS[before])
            for change, gone in (("added", now - then), ("removed", then - now)):
                expected.update({("vendas", export, before, change, record): n for record, n in gone.items()})
        before = export
    schema = "line_id long, export_id long, tab string, exported_at timestamp, line_no int, line string"
    found = export_changes(spark.createDataFrame(rows, schema)).collect()
    assert Counter((*row[:4], tuple(row["fields"])) for row in found) == expected
