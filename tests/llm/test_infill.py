"""The fill-in-the-middle transformation against string slicing, and its exact round trip."""

import re
from hashlib import sha256

from starforge.llm import infill
from starforge.llm.infill import infilled, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id, text):
    """The expected (n, form, prefix_chars, middle_chars, output)."""
    text = text or ""
    units = UNIT.findall(text)
    key = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, cut, order = (int(key[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or cut % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slicing_and_restores_every_text(spark, documents, monkeypatch):
    texts = [
        None, "", " ", "one", "two words", " edge  space \n", "größe 漢字 und 🙂 mehr", "a <P> inside", "half <P", "> other half", "<S", "P><M",
        " no break space", "x\x00y z", "word " * 3000, "\t\n\r\x0b\x0c", "<", "a<P b>S <M",
    ]
    monkeypatch.setattr(infill, "SLICE_BYTES", 1000)
    rows = [(i, texts[i % len(texts)], "s") for i in range(40 * len(texts))] + [(None, "a b c d", "s"), (7, texts[7], "s")]
    table = infilled(documents(rows))
    got = table.select("*", restored("output", "form").alias("text")).collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    expected = sorted(((i, *plain(i, text), text or "") for i, text, _ in rows), key=key)
    assert sorted((tuple(r) for r in got), key=key) == expected
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(documents):
    assert infilled(documents([])).select(restored("output", "form")).collect() == []
