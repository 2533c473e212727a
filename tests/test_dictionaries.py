import csv
import html as htmllib
import os
import random
import re
import tracemalloc

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodlens.operators.html_tables import _Cell, extract_first_table, lay_out, page_tables


def _rows(found):
    return [entry["cells"] for entry in found["rows"] for _ in range(entry["copies"])]


@pytest.mark.parametrize(
    "page,names,rows",
    [
        ("<table><tr><td>a</td></tr></table><table><tr><td>b</td></tr></table>", ["0"], [["a"]]),
        (
            "<table><tr><th rowspan=2>Field</th><th colspan=2>Rate</th></tr><tr><th>Basic</th><th>Extra</th></tr>"
            "<tr><td>x</td><td>1</td><td>2</td></tr></table>",
            ["Field_Field", "Rate_Basic", "Rate_Extra"],
            [["x", "1", "2"]],
        ),
        ("<table><tr><td>a</td><td>b</td></tr></table>", ["0", "1"], [["a", "b"]]),
        ("<table><tr><th>a</th><th>a</th><th></th></tr><tr><td>1</td></tr></table>", ["a", "a.1", "Unnamed: 2"], [["1", None, None]]),
        ("<table style='display: none'><tr><td>h</td></tr></table><table><tr><td>v</td></tr></table>", ["0"], [["v"]]),
        ("<table><tr><td>a<br>b</td><td> x \t\t y </td></tr></table>", ["0", "1"], [["a b", "x y"]]),
        ("<table><tr><td>o<table><tr><td>in</td><td>ner</td></tr></table></td></tr></table>", ["0"], [["oinner"]]),
        (
            "<table><thead><tr><th>A<th>B</thead><tbody><tr><td>1<td>2<tr><td>3</tbody><tfoot><tr><td>t</tfoot></table>",
            ["A", "B"],
            [["1", "2"], ["3", None], ["t", None]],
        ),
        ("<table><tr><td><span style='display:none'>gone</span>kept<style>p{}</style></td></tr></table>", ["0"], [["kept"]]),
    ],
)
def test_extraction_cases(page, names, rows):
    got = extract_first_table(page)
    assert got["status"] == "ok"
    assert got["names"] == names and _rows(got) == rows


def test_no_table_and_wide_row_error():
    assert extract_first_table("<p>nothing</p>")["status"] == "no_table"
    wide = "<table><tr><th>a<th>b<tr><td>1<td rowspan=2>2<tr><td>3<td>4</table>"
    assert extract_first_table(wide)["status"] == "error"


_cell_text = st.text(alphabet=st.characters(whitelist_categories=("L", "N"), whitelist_characters="-_.&<>"), min_size=1, max_size=8)


@settings(max_examples=30, deadline=None)
@given(st.integers(1, 4).flatmap(lambda w: st.tuples(st.lists(_cell_text, min_size=w, max_size=w, unique=True),
                                                     st.lists(st.lists(_cell_text, min_size=w, max_size=w), max_size=5))))
def test_render_then_extract_round_trip(table):
    header, rows = table
    head = "".join(f"<th>{htmllib.escape(h)}</th>" for h in header)
    body = "".join("<tr>" + "".join(f"<td>{htmllib.escape(c)}</td>" for c in r) + "</tr>" for r in rows)
    got = extract_first_table(f"<html><body><table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table></body></html>")
    assert got["status"] == "ok"
    assert _rows(got) == rows
    expected = list(pd.Index(header))
    assert got["names"] == expected


def test_tables_of_irregular_pages():
    def names_and_rows(html):
        found = extract_first_table(html)
        return found["names"], _rows(found)

    assert names_and_rows("<table><tr><th>a<th>a.1<th>a<tbody><tr><td>1<td>2<td>3</table>") == (["a", "a.1", "a.2"], [["1", "2", "3"]])
    assert names_and_rows("<table><tr></tr><tr><th>a</th></tr><tr><td>1</table>") == (["a"], [["1"]])
    hidden = "<table><tr><td><p style='display:none'>x<p>kept<td colspan=0>y</table>"
    assert names_and_rows(hidden) == (["0", "1"], [["kept", "y"]])
    assert names_and_rows("<table><tr><td>" + "<p>" * 5000 + "deep</table>") == (["0"], [["deep"]])
    assert extract_first_table("<table><tr><td colspan=1200>wide</table>")["n_cols"] == 1200


def _pages(spark, found):
    rows = [(f"/data/dictionaries/{stem}.html", html, None) for stem, html in found.items()]
    return spark.createDataFrame(rows, "path string, html string, modificationTime timestamp_ntz")


def test_spans_lay_out_like_a_filled_grid():
    def filled(rows):
        grid = [{} for _ in rows]
        for r, cells in enumerate(rows):
            column = 0
            for cell in cells:
                while column in grid[r]:
                    column += 1
                grid += [{} for _ in range(r + cell.rows - len(grid))]
                for covered in grid[r : r + cell.rows]:
                    for c in range(column, column + cell.columns):
                        covered.setdefault(c, cell.text())
                column += cell.columns
        return [[row.get(c) for c in range(max(row, default=-1) + 1)] for row in grid]

    draw = random.Random(3)
    for _ in range(400):
        rows = [
            [_Cell(False, draw.choice([1, 1, 2, 3]), draw.choice([1, 1, 2, 4]), [f"{r}.{k}"]) for k in range(draw.randint(0, 4))]
            for r in range(draw.randint(1, 5))
        ]
        assert [row for row, copies in lay_out(rows) for _ in range(copies)] == filled(rows)


def test_memory_does_not_grow_with_the_pages_of_a_batch():
    page = "<table><tr><th>a<th>b" + "<tr><td>1<td>2" * 50 + "</table>"

    def peak(count):
        batch = pa.RecordBatch.from_pydict({"path": ["p"] * count, "stem": ["s"] * count, "html": [page] * count})
        tracemalloc.start()
        found = sum(part.num_rows for part in page_tables(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found == count
        return most

    peak(50)
    assert peak(1000) < 2 * peak(50)


def test_long_pages_are_passed_on_before_the_next_are_read():
    short = "<table><tr><td>1</table>"
    html = [short] * 20 + [short + " " * 600_000] * 3 + [None, short]
    paths = [str(i) for i in range(len(html))]
    parts = list(page_tables(iter([pa.RecordBatch.from_pydict({"path": paths, "stem": paths, "html": html})])))
    assert [part.num_rows for part in parts] == [16, 5, 1, 1, 2]
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["path"] for row in rows] == [row["stem"] for row in rows] == paths
    assert [row["t"]["status"] for row in rows] == ["ok"] * 23 + ["error", "ok"]
