"""Personal data against plain regular expressions, on texts made up for the test."""

import hashlib
import re

from airgrid.llm.personal_data import KINDS, personal_data, redact

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

# Invented identifiers, well formed and broken.
TEXTS = [
    "", None, "nothing here", "mail a.b@c.example.org_x@y.org, and é@x.org or q@q or @@x@y.z.", "a@b.c@d.e.f",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 then 010.0.0.255 12.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "4111111111111111 4111111111111111", "x4111  1111 1111 1111 1111x 5", "é +1 (017) 555-7713 +12 34 +1+12345678) +",
    "10.0.0.1" * 3, "9" * 60_000, "a" * 60_000 + "@", "+1" + " (" * 20_000, "no@tld. yes@a-b.c- x" * 500,
]


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def valid(kind, value):
    n = sum(c.isdigit() for c in value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= n <= 19 and luhn(value), "phone": 8 <= n <= 15}[kind]


def plain_spans(text):
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PLAIN[k], text or "") if valid(k, m[0])]


def test_spans_equal_plain_patterns(spark):
    texts = [t if t is None or len(t) < 60_000 else t for t in TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        slow = text is not None and len(text) >= 60_000 and "@" in text  # the plain pattern needs quadratic time here
        spans = [] if slow else plain_spans(text)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert got[i].spans == joined, text[:60]
        assert got[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]


def test_context_finds_identifiers_in_another_notation(spark):
    """Made-up phone numbers: most are written with a plus sign, one is not."""
    rows = [(i, f"text {i} please call me at +1 555 01000{i} today") for i in range(30)]
    rows += [(100, "so call me at 555-010-0099 today"), (101, "it cost 20000 in total 1234567")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    assert got[100].spans == "phone:14:26" and got[100].n_phone == 0
    assert got[101].spans == "" and all(got[i].n_phone == 1 for i in range(30))


def found_by_context(spark, texts):
    """Values found in each of `texts`, beside seeds of made-up phone numbers and addresses."""
    seeds = [f"text {i} please call me at +1 555 01000{i} today" for i in range(30)]
    seeds += [f"w{i} x{i} Tel: +1 555 02000{i}" for i in range(10)]
    seeds += [f"{i} or write to me{i}@example.org for more" for i in range(10)]
    seeds += [f"w{i} the +1 555 03000{i} x{i}" for i in range(10)] + ["the one and the other the"] * 20
    seeds += [f"v{i} u{i} +1 555 04000{i} is mine" for i in range(10)]
    # Half of what follows these words is no phone number.
    seeds += [f"room or phone +1 555 0500{i}{i}" for i in range(10)] + [f"room or phone {i}7654321" for i in range(10)]
    docs = spark.createDataFrame([*enumerate(seeds, 1000), *enumerate(texts)], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data(docs).collect()}
    assert all(spans[i + 1000] == "" for i, t in enumerate(seeds) if t.startswith("room") and "+" not in t)
    return [[(k, t[int(a):int(b)]) for k, a, b in (x.split(":") for x in spans[i].split(",") if x)]
            for i, t in enumerate(texts)]


def test_values_are_found_only_beside_trusted_words(spark):
    texts = ["so call me at 2024 today", "it was in 2024 that", "since 2024 or so", "call me at 555-010-0099 today",
             "part number 555-010-0099 again", "it is the 7654321 again"]
    assert found_by_context(spark, texts) == [[], [], [], [("phone", "555-010-0099")], [], []]


def test_other_notations_and_single_cues(spark):
    texts = ["call me at (555) 010-0199", "call me at 555 010 0199, please", "or write to name(at)example.org for more",
             "or write to some.name at example dot org for more", "Tel: 555-0177", "changing words Tel: 0555 0177 12",
             "new words 555 0188 is mine"]
    assert found_by_context(spark, texts) == [
        [("phone", "(555) 010-0199")], [("phone", "555 010 0199")], [("email", "name(at)example.org")],
        [("email", "some.name at example dot org")], [("phone", "555-0177")], [("phone", "0555 0177 12")],
        [("phone", "555 0188")]]


def test_redaction(spark):
    rows = [(1, "hi é a@b.org, +1 555 0100 200.", 5, "x"), (2, "clean", 99, None), (3, None, None, "y"),
            (4, "10.0.0.1", 8, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    got = redact(docs)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {
        (1, "hi é <EMAIL>, <PHONE>.", 22, "x"), rows[1], rows[2], (4, "<IP>", 4, "z")}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data(docs).count() == 0 and redact(docs).count() == 0
