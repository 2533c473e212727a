"""Fill-in-the-middle texts against a direct cut at a list of units, and round trips."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from floodlens.llm import fill_in_middle as fim
from tests.llm.conftest import prose

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _expected(doc, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    head, inner, tail = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(head), len(inner), f"<S>{tail}<P>{head}<M>{inner}"
    return len(units), "psm", len(head), len(inner), f"<P>{head}<S>{tail}<M>{inner}"


@pytest.mark.parametrize("block", [1, 3, 7, 64])
@pytest.mark.parametrize("text", ["", " ", "a", " a", "a ", "ä 日本\x0b\n x  ", "one two\nthree " * 9, "é" * 70, " \t" * 40])
def test_every_cut_is_found(text, block):
    index, units = fim.UnitIndex(text.encode(), block), UNIT.findall(text)
    assert index.n_units == len(units)
    for k in range(len(units) + 1):
        head = "".join(units[:k])
        assert index.find(k) == (len(head.encode()), len(head))


def test_rearranged_texts_and_their_originals(spark, texts):
    odd = ["has <P> in it", "<<P", "x<S", "tail <", " \n ", "ß 日本 \t", prose(3, 20_000) + " \n", None]
    rows = [tuple(row) for row in texts.select("doc_id", "text").collect()]
    rows += [(100 * k + i, text) for k in range(1, 30) for i, text in enumerate(odd)] + [(None, "no id at all"), (None, None)]
    docs = spark.createDataFrame([(*row, "f", 1) for row in rows], "doc_id long, text string, form string, n int")
    result = fim.fill_in_middle(docs)
    assert result.columns == [*docs.columns, "fim"]
    found = result.select("doc_id", "text", "fim", fim.restored_text(F.col("fim.output"), F.col("fim.form")).alias("back")).collect()
    assert len(found) == len(rows)
    assert {row.fim.form for row in found} == {"plain", "psm", "spm"}
    for row in found:
        assert tuple(row.fim) == _expected(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert fim.fill_in_middle(docs.where("false")).count() == 0


def test_shares_and_markers_can_be_chosen():
    markers = fim.Markers("<pre>", "<suf>", "<mid>")
    assert {fim.rearrange(f"1:{k}", "a b c", 100, 0, markers)[1] for k in range(30)} == {"psm"}
    assert fim.rearrange("1:1", "a <mid> c", 100, 0, markers)[1] == "plain"
    assert {fim.rearrange(f"1:{k}", "a b c", 0)[1] for k in range(30)} == {"plain"}
