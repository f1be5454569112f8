"""Every credential below is invented for these tests."""

import random

from pyspark.sql import functions as F

from tests.llm.rows import documents
from tripstack.llm.secret_scan import EntropyLimits, entropy_stretch, find_secrets, redact_secrets, secret_spans

NOISE = "q7Rk2ZpX9vLt4WmB8sYc3NdF6hJg"


def test_known_patterns():
    text = f'é password = "hunter22" API-key AKIA{"Q7" * 10} {"0a1b" * 7}'
    spans = find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", 'password = "hunter22'), ("access", "AKIA" + "Q7" * 10), ("hex", "0a1b" * 7)]


def test_failing_matches_use_up_their_text():
    assert find_secrets("secret: token: abcdefgh") == []
    assert [s[0] for s in find_secrets("API_KEY=abcdef")] == ["assign"]
    assert find_secrets("AKIA1234") == find_secrets("0a1b2c") == find_secrets("token = abcde") == []


def test_entropy_finds_noise_and_lets_ordinary_strings_through():
    assert find_secrets(f"see {NOISE} here") == [("entropy", 4, 32)]
    for fine in ("Donaudampfschifffahrtsgesellschaft", "123e4567-e89b-12d3-a456-426614174000", "2024-01-01-2024-12-31-0000",
                 "images/2024/holiday/beach/large", "x" * 40, f"{NOISE}EXAMPLE"):
        assert find_secrets(fine) == [], fine


def test_letters_in_random_case_are_noise_but_words_are_not():
    assert find_secrets("key qZRktPXvlTWMbsyCNdfHjgALe") == [("entropy", 4, 29)]
    for fine in ("getElementsByTagNameAndClassName", "docs/USA/LongRoadToTheHarbour/index", "a-b-c-d-e-f-g-h-i-j-k-l-m", "internationalisation_of_XML"):
        assert find_secrets(fine) == [], fine


def test_noise_beside_a_known_key_is_found():
    key = "AKIA" + "Q7" * 10
    assert find_secrets(f"{key}/{NOISE}") == [("access", 0, 24), ("entropy", 24, 53)]
    assert find_secrets(f"{NOISE}/{key}/{NOISE}") == [("entropy", 0, 29), ("access", 29, 53), ("entropy", 53, 82)]
    assert find_secrets(f"name={key}") == [("access", 5, 29)]


def test_long_hex_is_found_whatever_the_window():
    assert find_secrets("0a1b" * 6, EntropyLimits(window=32)) == [("hex", 0, 24)]


def test_patterns_equal_plain_searches():
    """Against each pattern on its own, over made-up pieces of credentials."""
    import re
    chooser = random.Random(9)
    pieces = ["password", "API_KEY", "token", "'", '"', " ", ":", "=", "AKIA", "Q7Z1" * 5, "0a1b" * 6, "secret", "abc", "x-y.z", "é", "\n"]
    assign = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for _ in range(3000):
        text = "".join(chooser.choices(pieces, k=chooser.randint(1, 14)))
        want = [("assign", *m.span()) for m in re.finditer(assign, text, re.ASCII) if len(m[1]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(s for s in find_secrets(text) if s[0] != "entropy") == sorted(want), text


def test_window_counts_equal_a_fresh_count():
    from collections import Counter
    from math import log2
    limits = EntropyLimits(alphanumeric=3.2)
    letters = random.Random(3)
    for _ in range(50):
        run = "".join(letters.choice("abcdefgh12345") for _ in range(45)) + "Z"
        good = [i for i in range(len(run) - 19)
                if -sum(n / 20 * log2(n / 20) for n in Counter(run[i:i + 20]).values()) >= 3.2 - 1e-9]
        assert entropy_stretch(run, limits) == ((good[0], good[-1] + 20) if good else None)


def test_columns_over_odd_rows(spark):
    docs = documents(spark, [None, "", f"a {NOISE} b", "token=abcdefgh token=abcdefgh", "plain"])
    rows = docs.select(F.size(secret_spans("text")), redact_secrets("text", "*")).collect()
    assert [tuple(r) for r in rows] == [(0, None), (0, ""), (1, "a * b"), (2, "* *"), (0, "plain")]
    assert docs.limit(0).select(secret_spans("text")).count() == 0
