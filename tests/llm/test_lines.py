"""Line deduplication against a plain pass over all documents."""

from plexus.llm.lines import drop_repeated_lines
from tests.llm.rows import ODD_TEXTS, documents, prose

SPACE = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def expected_texts(texts, min_chars=10):
    owners = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            owners.setdefault(key_of(line), i)
    kept = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key_of(x)) < min_chars or owners[key_of(x)] == i]
        kept.append(("\n".join(stay), len(lines), len(lines) - len(stay)))
    return kept


def test_equals_plain_pass(spark):
    shared = ["A line that many documents share.", "  another SHARED line, padded\t", "short", "ÉTÉ et hiver, toujours"]
    texts = ODD_TEXTS + [prose(i % 17, 40) + "\n" + shared[i % 4].upper() + "\n" + shared[i % 3] for i in range(60)]
    texts += ["Twice in one text only.\nTwice in one text only.", "\n".join(shared * 2), "étÉ et hiver, toujours"]
    got = drop_repeated_lines(documents(spark, texts, extra={"n_dropped": "x", "place": 1, "h1": 2})).collect()
    assert len(got) == len(texts)
    expected = expected_texts(texts)
    for r in got:
        assert (r.text, r.n_lines, r.n_dropped) == expected[r.doc_id]
        assert r.n_chars == len(r.text)


def test_repeated_rows_and_null_ids(spark):
    line = "this line stands in every document"
    rows = [(1, line, "en", "a", 1), (1, line, "en", "a", 1), (None, line, None, None, None), (1, "other text " + line, "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = sorted((r.doc_id or -1, r.text) for r in drop_repeated_lines(docs).collect())
    assert got == [(-1, ""), (1, "other text " + line), (1, line), (1, line)]


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
