import re

from pyspark.sql import functions as F

from starhouse.llm import pii

# All personal data below is made up for the test.
TEXTS = [
    "call +1 (017) 555-7713, mail und.34@mail7.example.com or É.x1@a-b.de",
    "mail und.34@mail7.example.com from 97.51.17.173; not 300.1.2.3 or 1.2.3.4.5",
    "card 4952935900253052 4952-9359-0025-3052 but not 4952935900253053",
    "born 2001-02-03, 31/12/1999 and 03.04.2010; never 2001-02-30 or 99/99/1999",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962", commit 04dbebab91ab85687d33eeaaf9ac699e1188f962',
    "version 2.0 of 1,000 plain words", "", None,
]


def luhn(digits):
    turned = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in turned) % 10 == 0


def form(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def test_values_keep_their_form_and_stay_linked(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in pii.pseudonymise(docs).collect()}
    out = [rows[i]["text"] for i in range(len(TEXTS))]
    assert [rows[i]["n_pseudonyms"] for i in range(len(TEXTS))] == [3, 2, 2, 3, 1, 0, 0, 0]
    assert out[5:] == TEXTS[5:]
    assert form(out[2]) == form(TEXTS[2]) and form(out[3]) == form(TEXTS[3])
    mail = re.search(r"\S+@mail7.example.com", out[0]).group()
    assert mail in out[1] and mail != "und.34@mail7.example.com"
    assert "300.1.2.3 or 1.2.3.4.5" in out[1] and all(int(o) < 256 for o in re.search(r"from ([\d.]+);", out[1])[1].split("."))
    plain, grouped, kept = re.findall(r"\d[\d-]{15,}", out[2])
    assert plain == grouped.replace("-", "") and luhn(plain) and kept == "4952935900253053"
    assert "never 2001-02-30 or 99/99/1999" in out[3]
    assert out[4].endswith("commit 04dbebab91ab85687d33eeaaf9ac699e1188f962") and "04db" not in out[4][:20]
    other = pii.pseudonymise(docs, "another key").where("doc_id = 2").first()["text"]
    assert other != out[2]


def test_credentials_in_either_case_and_in_json(spark):
    """Made-up credentials."""
    secret = "9233a8ec04dbebab91ab85687d33eeaa"
    texts = [f'token = "{secret}"', f'TOKEN = "{secret.upper()}"', f'{{"token": "{secret}"}}', f"Password: {secret.title()}"]
    rows = pii.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["n_pseudonyms"] for r in rows] == [1] * 4
    lower, upper, json, mixed = (re.search("[0-9a-fA-F]{32}", r["text"]).group() for r in rows)
    assert lower == json == mixed != secret and upper == lower.upper()


def test_national_telephone_numbers(spark):
    """Made-up numbers; the last text has none."""
    texts = ["415-555-0123", "020 7946 0958", "06 12 34 56 78", "030 12345678", "1-415-555-0123",
             "2001-02-30, 1980 1990 2000, 100 200 3000, 1.2.3.4.5 and 4952-9359-0025-3053"]
    rows = pii.pseudonymise(spark.createDataFrame([(i, f"call {t}.") for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = rows.orderBy("doc_id").collect()
    assert [r["n_pseudonyms"] for r in rows] == [1] * 5 + [0]
    assert [form(r["text"]) for r in rows] == [form(f"call {t}.") for t in texts]


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in pii.pseudonymise(docs).orderBy("doc_id").collect()]


def test_notation_does_not_break_links(spark):
    """Made-up numbers and names."""
    phones = replaced(spark, ["415-555-0123", "(415) 555-0123", "415 555 0123", "+1 415 555 0123", "+14155550123", "1-415-555-0123"])
    digits = {re.sub(r"\D", "", p)[-10:] for p in phones}
    assert len(digits) == 1 and digits != {"4155550123"}
    abroad = replaced(spark, ["020 7946 0958", "+44 20 7946 0958", "+44 (0)20 7946 0958"])
    assert len({re.sub(r"\D", "", p)[-10:] for p in abroad[:2]}) == 1
    mails = replaced(spark, ["ann.lee@mail.test", "Ann.Lee@mail.test", "ANN.LEE@mail.test", "иван@mail.test", "Éva@mail.test"])
    assert mails[0] == mails[1].lower() == mails[2].lower() != "ann.lee@mail.test" and mails[2][:7].isupper() and mails[1][0].isupper()
    assert "иван" not in mails[3] and mails[3].endswith("@mail.test") and mails[4][0].isupper() and "va@" not in mails[4]


def test_other_personal_numbers(spark):
    """Made-up numbers; those after the word "not" are not valid."""
    texts = ["665-01-0001 667-99-9999 not 666-12-3456 000-12-3456", "GB82 WEST 1234 5698 7654 32 GB82WEST12345698765432 not GB83 WEST 1234 5698 7654 32",
             "2001:db8:0:1:1:0:0:1 and 2001:db8::8a2e:370:7334 at 12:30:45", "3782 822463 10005", "5/3/1990, 1899-05-05 and 2150-01-31"]
    out = replaced(spark, texts)
    for old, new in zip(texts[:4], out, strict=False):
        assert form(old) == form(new) or ":" in old
        assert [x for x in old.split(" not ")[0].split() if len(x) > 8 and x in new] == []
        assert old.split(" not ")[1:] == new.split(" not ")[1:]
    a, b = re.match(r"(GB\d\d(?: \w{4}){4} \w\w) (GB\w+)", out[1]).groups()
    assert a.replace(" ", "") == b and int("".join(str(int(c, 36)) for c in b[4:] + b[:4])) % 97 == 1
    assert out[2].endswith("at 12:30:45") and luhn(out[3].replace(" ", ""))
    assert re.fullmatch(r"\d+/\d+/(19|20)\d\d, (17|18)\d\d-\d\d-\d\d and 2[12]\d\d-\d\d-\d\d", out[4]) and "1899-05-05" not in out[4]


def test_long_runs_of_labels(spark):
    """A megabyte of labels after an @ is no domain, but is searched without harm."""
    run = "x@" + "a." * 500_000
    out = replaced(spark, [run, run + "com", "1.2" * 300_000, "a:" * 400_000, "b@" + "c-" * 400_000, "12 " * 300_000])
    assert out[0] == run and len(out) == 6


def test_columns_of_any_name(spark):
    row = spark.createDataFrame([("1999-01-02", 1, 2, 3, 4)], "text string, _text int, found int, row int, `a.b` int")
    out = pii.pseudonymise(row).first()
    assert tuple(out[1:]) == (1, 2, 3, 4, 1) and out["text"] != "1999-01-02"


def test_numbers_and_texts_are_permuted(spark):
    numbers = spark.range(35).select(pii.permuted_number(F.col("id"), 5, 7, "k", "test").alias("n"))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(35))
    texts = spark.range(1000).select(pii.permuted_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "test", (pii.DIGITS,)).alias("t"))
    assert sorted(r["t"] for r in texts.collect()) == [f"{i:03}" for i in range(1000)]


def test_odd_rows_keep_all_columns(odd_docs, no_docs):
    out = pii.pseudonymise(odd_docs)
    assert out.columns == [*odd_docs.columns, "n_pseudonyms"]
    assert sorted(map(str, out.drop("n_pseudonyms").collect())) == sorted(map(str, odd_docs.collect()))
    assert pii.pseudonymise(no_docs).count() == 0
