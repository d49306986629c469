"""Exact spans against the plain patterns, on texts made up for the tests; no real data."""

import random
import re
import time

import pytest

from featureworks.llm.personal_data import PersonalDataTagger, exact_spans, labelled_table, luhn

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            good = {"email": lambda: True, "ip": lambda: all(int(p[-4:]) <= 255 and not p[:-4].strip("0")
                                                             for p in match.group().split(".")),
                    "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}
            if good[kind]():
                found.append((kind, *match.span()))
    return found


@pytest.fixture(scope="module")
def tagger():
    return PersonalDataTagger(labelled_table())


def test_exact_spans_equal_the_plain_patterns(tagger):
    pick = random.Random(8)
    parts = ["@", "@", ".", ".", "-", "+", " ", "(", ")", "a", "b.c", "x@y.z", "1", "22", "255", "256", "000", "4111111111111111",
             "10.0.0.1", "+1 555 010 9999", "é", "\n", "4111 1111 1111 1111"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(40))) for _ in range(1500)]
    assert [exact_spans(text) for text in texts] == [plain_spans(text) for text in texts]
    for text, spans in zip(texts, tagger.spans(texts)):
        assert [s[:3] for s in spans if s[3]] == plain_spans(text)
        added = [s for s in spans if not s[3]]
        assert all(a[2] <= b[1] or b[2] <= a[1] for a in added for b in spans if a is not b)


def test_long_runs_of_digits_are_read(tagger):
    for text in ("x " + "0" * 6000 + ".1.2.3", "9" * 6000 + ".1.2.3", "1.2.3." + "0" * 6000 + "4 y"):
        assert [s[:3] for s in tagger.spans([text])[0] if s[3]] == plain_spans(text)


def test_time_grows_with_the_length_of_a_text(tagger):
    def seconds(times):
        text = "write to ann.lee22@mail.example.com or call 269-555-3296 now, " * times
        start = time.process_time()
        assert len(tagger.spans([text])[0]) >= times
        return time.process_time() - start
    seconds(100)
    assert seconds(16000) < 12 * max(seconds(4000), 0.2)
