"""Personal data against plain regular expressions; revealing terms on a planted corpus.

All addresses and numbers are made up for the tests.
"""

import re

from pyspark.sql import functions as F

from plexus.llm import personal_data
from plexus.llm.personal_data import _written, find_personal_data, redact
from tests.llm.rows import ODD_TEXTS, documents, prose

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(s for *_, s in sorted(found))


def test_base_spans(spark):
    texts = ODD_TEXTS + [
        "a@b.c_d@e.f.g mail: x.y+z@host-1.example.org, (q@w.e)", "@@a@b a@b. .@-.-", "é日 né@ex.com 10.0.0.1",
        "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.255 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112 5500005555555559",
        "+49 (30) 1234-5678-9 +1 2 ++12345678901 +123456789012345678", "9" * 30000, "a" * 30000, "+1" + " " * 20000,
        "1.1.1.1@a.b +1.1.1.1.1.1.1.1.1.1 4111111111111111@x.y", "1 " * 3000, "u@v.w " * 300]
    got = find_personal_data(documents(spark, texts, extra={"spans": 1, "term": 2})).select(
        "doc_id", _written(F.col("spans")).alias("spans")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.spans == plain_spans(texts[r.doc_id]), texts[r.doc_id][:50]


def test_revealing_terms(spark):
    texts = [prose(i, 40) + f"\nPlease write to Zanthor at z{i % 2}@mail.test soon. " + prose(i + 99, 9) for i in range(0, 12, 2)]
    texts += ["copy of one text with Quibble near q@mail.test"] * 5 + [prose(i, 50) for i in range(200, 260)]
    docs = documents(spark, texts, extra={"share": 0.5})
    got = {r.doc_id: r.text for r in redact(docs).collect()}
    assert len(got) == len(texts)
    for i in range(6):
        assert "Zanthor" not in got[i] and "mail.test" not in got[i] and "[EMAIL]" in got[i]
    # Copies of a single passage are no evidence, and texts without personal data stay as they are.
    assert got[6] == "copy of one text with Quibble near [EMAIL]"
    assert all(got[i] == texts[i] for i in range(11, len(texts)))


def test_revealing_terms_far_from_the_entity(spark):
    letters = [f"Dear İlvarion,\n{prose(i, 80)} ILVARION {prose(i + 50, 80)}\nwrite to me@far.test" for i in range(6)]
    copied = prose(400, 150) + " Quibble " + prose(401, 150)
    texts = [t.replace("İ", "I") if i % 2 else t for i, t in enumerate(letters)]
    texts += [copied + f" {prose(i, 2)} q@far.test" for i in range(500, 506)] + [prose(i, 50) for i in range(200, 260)]
    got = {r.doc_id: r.text for r in redact(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i in range(6):
        assert "lvarion" not in got[i].lower() and "river" in got[i]
    # Near copies of one text are no evidence.
    assert all("Quibble" in got[i] for i in range(6, 12))


def test_many_matches_in_one_text(spark):
    text = "10.0.0.1 x " * 9000
    row = find_personal_data(documents(spark, [text])).select(_written(F.col("spans")).alias("spans")).first()
    assert row.spans == plain_spans(text)


def test_other_columns_stay(spark):
    docs = documents(spark, ["to a@b.c", "no address"]).withColumn("text_key", F.lit("mine")).withColumn("_doc", F.lit(7))
    got = redact(docs)
    assert got.columns == docs.columns
    assert {(r.text, r.text_key, r._doc) for r in got.select("text", "text_key", F.col("_doc")).collect()} == {
        ("to [EMAIL]", "mine", 7), ("no address", "mine", 7)}


def test_empty_and_repeated(spark):
    assert redact(documents(spark, [])).count() == 0
    rows = [(1, "to a@b.c"), (1, "to a@b.c"), (None, "to a@b.c"), (None, None)]
    got = redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.text) for r in got) == ["None", "to [EMAIL]", "to [EMAIL]", "to [EMAIL]"]


def test_words_are_counted_before_they_meet_the_terms(spark):
    texts = spark.createDataFrame([("quartz river quartz",), ("River bend",)], "text string")
    wanted = spark.sql("SELECT * FROM VALUES ('river'), ('river'), ('bend') AS t(term)")  # known to be small
    counts = personal_data._term_counts(texts, wanted)
    assert sorted(map(tuple, counts.collect())) == [("bend", 1), ("river", 2)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
