"""Personal data against plain patterns and checks. All addresses and numbers are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from cachelens.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split("."))
                    or kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            found.append((m.start(), rank, m.end(), kind))
    return [f"{k}:{s}:{e}" for s, _, e, k in sorted(found)]


def spans(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, found int")
    return {r.doc_id: r.found for r in pii.personal_data(docs).collect()}


def test_base_spans_match_plain_patterns(spark):
    rng = random.Random(4)
    pieces = ["a.b@c.d", "x@y@z.com", "a@b.c_d@e.f", "@", ".", "-", " ", "+", "1.2.3.4", "999.1.2.3.4", "1.2.3.4.5.6.7.8", "010.0.0.255", "256",
              "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "12", "0", "(", ")", "+1 (456) 555-2186",
              "+49 30 1234567", "é", "😀", "word", "\n", "378282246310005", "  "]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(1500)]
    texts += [None, "", "1 " * 30_000, "a" * 200_000 + " @", "a.b@c.d " * 1000, "x@a" + ".b" * 30_000, "+" * 5000 + "1" * 5000]
    for i, found in spans(spark, texts).items():
        assert [f"{s.kind}:{s.start}:{s.end}" for s in found if s.kind in pii.BASE] == plain_spans(texts[i]), texts[i][:200]


def test_checks_and_context_decide_on_further_kinds(spark):
    texts = ["iban GB82 WEST 1234 5698 7654 32", "iban GB83 WEST 1234 5698 7654 32", "social security 123-45-6789", "part 123-45-6789",
             "call +49 30 1234567", "at +49 30 1234567"]
    found = spans(spark, texts)
    assert [[s.kind for s in found[i]] for i in range(4)] == [["iban"], [], ["ssn"], []]
    assert found[4][0].score > found[5][0].score


def test_a_word_behind_an_iban_is_no_part_of_it(spark):
    ibans = ["AT611904300234573201", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "NO9386011117947", "DE89 3704 0044 0532 0130 00"]
    found = spans(spark, [f"{iban} {word}" for iban in ibans for word in ("BIC OPSKATWW", "BIC", "EUR 5", "")])
    assert [[(s.kind, s.start, s.end) for s in found[i] if s.kind == "iban"] for i in range(20)] == [
        [("iban", 0, len(iban))] for iban in ibans for _ in range(4)]


def test_time_grows_with_the_matches_not_their_square(spark):
    # addresses made up for the test
    docs = spark.createDataFrame([(1, " ".join(f"a{i}@b.org" for i in range(100_000)))], "doc_id int, text string")
    begun = time.monotonic()
    found = pii.personal_data(docs).select(F.size("found"), F.element_at("found", -1)).first()
    assert found[0] == 100_000 and found[1].end == sum(len(f"a{i}@b.org") + 1 for i in range(100_000)) - 1
    assert time.monotonic() - begun < 60
