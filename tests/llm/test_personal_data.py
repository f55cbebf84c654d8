"""Personal data spans against plain regular expressions, on made-up addresses and numbers."""

import random
import re

from encore.llm.personal_data import find_personal_data


def luhn(digits):
    doubled = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}
PARTS = ["a@b.c_d@e.f", "x.a@b@c.d ", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "+1 (771) 555-1655",
         "é😀", ".", "..", " ", "-", "1", "255.255.255.256", "0010.2.3.4", "@", "+", "\n",
         "+49 30 1234567 ", "4111111111111111", "Z9", "%"]


def plain(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, good) in PLAIN.items()
            for m in re.finditer(pattern, text or "") if good(m.group())]


def spans(spark, texts):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)],
                               "row long, text string, kind string")
    got = find_personal_data(df).orderBy("row").collect()
    assert all(r.kind == "own" for r in got)
    return [[(s.kind, s.start, s.end) for s in r.spans] for r in got]


def test_plain_kinds_equal_regular_expressions(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(12))) for _ in range(500)]
    texts += [None, "", "1.2.3.4 a@b.cd 😀" * 3000, texts[0], texts[0]]
    for text, found in zip(texts, spans(spark, texts), strict=True):
        assert [s for s in found if s[0] in PLAIN] == plain(text)


def test_long_runs_take_no_quadratic_time(spark):
    found = spans(spark, ["a" * 500_000 + "1", "1 " * 100_000, "a@" + "b." * 100_000 + "c"])
    assert [len(f) for f in found] == [0, 0, 1]


def test_checksums_and_context_decide(spark):
    texts = ["DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "GB82WEST12345698765432",
             "call 555-123-4567", "part 555-123-4567", "my SSN: 123-45-6789", "code 123-45-6789",
             "phone +1 555 123 4567"]
    assert spans(spark, texts) == [
        [("iban", 0, 27)], [], [("iban", 0, 22)], [("local_phone", 5, 17)], [],
        [("social_security", 8, 19)], [], [("phone", 6, 21)]]


def test_an_empty_table_gives_nothing(spark):
    assert find_personal_data(spark.createDataFrame([], "text string")).count() == 0
