import pytest

from filmflow.llm import lines


def plain(docs, min_chars=10):
    """Drop lines by definition: one pass to find each key's smallest document, one to filter."""

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))

    first = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= min_chars:
                first[key(line)] = min(doc, first.get(key(line), doc))
    out = []
    for doc, text in docs:
        every = (text or "").split("\n")
        kept = [x for x in every if doc is None or first.get(key(x), doc) == doc]
        out.append((doc or -1, len(every), len(every) - len(kept), "\n".join(kept)))
    return sorted(out)


ROWS = [
    (1, "First shared line\nshort\nown line of one\n  FIRST SHARED LINE\t"),
    (2, "first shared line\nshort\nown line of two\nown line of two"),
    (3, "Éclair partout ici\r\nfirst shared line \x0b\n\n"),
    (4, "éclair partout ici\nÉCLAIR partout ici\nÉclair PARTOUT ici"),
    (5, "first shared line"),
    (6, None),
    (7, ""),
    (8, "\n".join(["first shared line" if i % 3 else f"number {i} of many" for i in range(1000)])),
    (9, "\n".join(f"number {i} of many" for i in range(0, 1000, 3))),
    (None, "first shared line\nwithout an id"),
    (5, "another text, same id\nfirst shared line"),
    (5, "first shared line"),
    (10, "123456789\n1234567890"),
    (11, "123456789\n1234567890"),
    (12, "漢字漢字漢字漢字漢字\nx"),
    (13, "漢字漢字漢字漢字漢字\ny"),
]


@pytest.mark.parametrize("hot", [100_000, 3])
def test_keeps_the_first_documents_lines(spark, monkeypatch, hot):
    monkeypatch.setattr(lines, "HOT_LINES", hot)
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in ROWS], "doc_id long, text string, pos string, n_lines int").repartition(5)
    out = lines.drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "pos", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or -1, r.n_lines, r.n_dropped, r.text or "") for r in out.collect()) == plain(ROWS)


def test_empty_table(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_without_python(spark, capsys):
    lines.drop_repeated_lines(spark.createDataFrame([(1, "a")], "doc_id long, text string")).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_a_text_of_many_lines(spark):
    text = "\n".join(f"line number {i}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, text + "\nand one more line")], "doc_id long, text string")
    assert {r.doc_id: (r.n_dropped, r.text) for r in lines.drop_repeated_lines(docs).collect()} == {1: (0, text), 2: (100_000, "and one more line")}
