"""Personal data and secrets against plain patterns."""

import hashlib
import random
import re

from adpulse.llm import personal_data, secret_scan


def luhn(value):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", value))]
    return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m[0])) <= 15),
}
PLAIN_SECRETS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def plain_spans(kinds, text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, ok)) in enumerate(kinds.items()) for m in re.finditer(pattern, text, re.ASCII) if ok(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_checksums_and_context_confirm_further_kinds(spark):
    # Made-up account and identity numbers.
    rows = [(1, "iban DE89 3704 0044 0532 0130 00 ok"), (2, "iban DE89 3704 0044 0532 0130 01 bad"), (3, "ssn 078-05-1120"), (4, "part 078-05-1120")]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "iban:5:32" in got[1] and "iban" not in got[2] and got[3] == "ssn:4:15" and got[4] == ""


def test_account_numbers_end_where_their_country_ends_them(spark):
    # Published example numbers with made-up words around them.
    spanish, belgian, german = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00"
    rows = [(1, f"{spanish} BIC CAIXESBB"), (2, f"{belgian} CODE 2024 AB"), (3, f"{spanish} {belgian} {german} BIC"),
            (4, f"{spanish.replace(' ', '')} BIC"), (5, f"{spanish}, BIC"), (6, f"{spanish}7 BIC")]
    got = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == "<IBAN> BIC CAIXESBB" and got[2] == "<IBAN> CODE 2024 AB" and got[3] == "<IBAN> <IBAN> <IBAN> BIC"
    assert got[4] == "<IBAN> BIC" and got[5] == "<IBAN>, BIC" and "IBAN" not in got[6]


def test_redaction_keeps_byte_order_marks(spark):
    # Made-up addresses; U+FEFF at the start of the text and of the part after a span.
    rows = [(1, "\ufeffwrite to a@b.example\ufeff\ufeff or c@d.example")]
    got = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).first()
    assert got.text == "\ufeffwrite to <EMAIL>\ufeff\ufeff or <EMAIL>"


def test_chance_tells_random_strings_from_words():
    # Made-up strings.
    assert secret_scan.chance_as_text("q8Zr2LkX9vTn4WbYc7MdPs1GhJf6Ue3A") < 1e-6
    for ordinary in ("configuration_value_name", "abcdefghijklmnopqrstuvwxyz0123", "12345678901234567890", "UPPERCASEWORDSONLYHERE", "a" * 19 + "1"):
        assert secret_scan.chance_as_text(ordinary) > 1e-3


def test_random_strings_of_one_case_or_of_digits():
    # Strings made up by a random generator, and ordinary letters and digits of the same length.
    draw = random.Random(4)
    for alphabet, plain in (("abcdefghijklmnopqrstuvwxyz", "thequickbrownfoxjumpsoverthelazydogandthenitsleepsinthewarmafternoonsun"),
                            ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ALLUSERSHAVETOREADTHESETERMSBEFORETHEYSTARTTOUSETHESERVICEATTHEIRHOMES"),
                            ("0123456789", "20240101000020240102000020240103000020240104000020240105000020240106")):
        chances = sorted(secret_scan.chance_as_text("".join(draw.choices(alphabet, k=128))) for _ in range(101))
        assert chances[50] < 1e-3 < secret_scan.chance_as_text(plain)


def test_limits_accept_few_false_discoveries(spark):
    """The largest bin whose expected false share among the reported strings is small, per length class."""
    rows = [(0, 10.0 ** -6)] * 50 + [(0, 0.5)] * 950 + [(1, (i + 1) / 1000) for i in range(1000)]
    got = secret_scan.limits(spark.createDataFrame(rows, "class int, chance double"))
    assert got == {0: 10.0 ** -6}
