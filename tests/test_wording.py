"""Replacing phrases, splitting and correcting words and finding compounds, against plain versions."""

import itertools
import math
import os
import random
from collections import Counter
from fractions import Fraction

import pytest
import regex

from featureworks.operators import words
from featureworks.operators.replacing import replace_phrases
from featureworks.plans import text, wording

WORD = r"\p{L}+(?:'\p{L}+)*"


def plain_replace(rules, s):
    """Try every rule at every place."""
    def fits(at):
        inside = at and at < len(s) and s[at - 1].isalnum() and s[at].isalnum()
        return not inside and not any(0 < c < len(s) - 1 and s[c] == "," and s[c - 1].isdigit() and s[c + 1].isdigit()
                                      for c in (at - 1, at))
    out, at, n = "", 0, 0
    while at < len(s):
        fitting = [old for old in rules if s.startswith(old, at) and fits(at) and fits(at + len(old))]
        if fitting:
            old = max(fitting, key=len)
            out, at, n = out + rules[old], at + len(old), n + 1
        else:
            out, at = out + s[at], at + 1
    return out, n


@pytest.mark.parametrize("shared", [10**6, 0])
def test_phrases_are_replaced_in_one_pass(spark, shared):
    pick = random.Random(6)
    parts = ["12", "km", " ", " ", "&", ",", "5", "00", "a", "twelve", "é", "²", "."]
    rules = {"12": "twelve", "12 km": "twelve kilometers", "&": "and", "twelve": "12", "a": "", "5,00": "x", ",": " comma"}
    rules |= {"".join(pick.choice(parts) for _ in range(3)): str(i) for i in range(300)}
    texts = ["12 km & 120 or 12, not 12,500", "", None, *["".join(pick.choice(parts) for _ in range(pick.randrange(30)))
                                                       for _ in range(1000)]]
    df = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "id long, text string")
    found = replace_phrases(df, "text", spark.createDataFrame(list(rules.items()), "old string, new string"), shared=shared)
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        source = texts[row.id]
        assert (row.text, row.n_replaced) == ((None, 0) if source is None else plain_replace(rules, source)), source


def test_longer_text_stays_the_same_without_rules(spark):
    df = spark.createDataFrame([("a b",)], "text string")
    assert replace_phrases(df, "text", spark.createDataFrame([], "old string, new string")).first()[:] == ("a b", 0)


def likeliest(word, counts, total):
    """All cuts of a word, the best one first."""
    options = []
    for n in range(len(word)):
        for cuts in itertools.combinations(range(1, len(word)), n):
            pieces = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
            if all(counts[p] for p in pieces):
                options.append((math.prod(Fraction(counts[p], total) for p in pieces), -len(pieces), [*map(len, pieces)]))
    return max(options)[2]


def test_glued_words_are_cut_like_by_full_enumeration(spark):
    pick = random.Random(2)
    short = ["a", "b", "ab", "ba", "aba", "c", "ca"]
    counts = Counter({w: pick.randrange(20, 400) for w in short})
    counts.update("".join(pick.choice(short) for _ in range(pick.randrange(2, 5))) for _ in range(300))
    found = words.glued_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    total = sum(counts.values())
    wanted = {w: likeliest(w, counts, total) for w in counts}
    assert {r.word: r["cut"] for r in found} == {w: cut for w, cut in wanted.items() if len(cut) > 1}


def test_equally_likely_cuts_prefer_few_and_long_pieces(spark):
    found = words.glued_words(spark.createDataFrame([("aab", 1), ("aa", 20), ("b", 20), ("a", 20), ("ab", 20), ("c", 19)],
                                                    "word string, n long")).collect()
    assert [(r.word, r["cut"]) for r in found] == [("aab", [2, 1])]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_words_equal_all_pairs(spark):
    pick = random.Random(9)
    frequent = ["people", "question", "government", "would", "world", "because", "different", "differing", "can't"]
    counts = Counter({w: pick.choice([150, 300, 300, 2000]) for w in frequent})
    for _ in range(600):
        word = list(pick.choice(frequent))
        for _ in range(pick.randrange(1, 4)):
            at = pick.randrange(len(word))
            word[at:at + pick.randrange(2)] = pick.choice(["", "e", "x", word[at]])
        counts["".join(word) or "x"] += 1
    wanted = {}
    for word, n in counts.items():
        reach = 0 if len(word) < 5 else 1 if len(word) < 9 else 2
        near = [(edits(word, w), -m, w) for w, m in counts.items() if w != word and m >= 100 * n]
        near = [c for c in near if c[0] <= reach]
        if near:
            wanted[word] = min(near)[2]
    found = words.misspelt_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: r.correction for r in found} == wanted and len(wanted) > 100


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_questions_keep_all_but_their_glued_words(spark, root):
    before = sorted((r.qid, r.text) for r in text.normalize_unicode(spark, root).collect())
    after = sorted((r.qid, r.text, r.n_split) for r in wording.split_joined_words(spark, root).collect())
    counts = Counter(w for _, t in before for w in regex.findall(WORD, t.lower()))
    total = sum(counts.values())
    assert len(before) == len(after)
    best = {w: likeliest(w, counts, total) for w in counts if len(w) < 11}
    for (qid, old), (same, new, n) in zip(before, after):
        assert qid == same and old.replace(" ", "") == new.replace(" ", "") and len(new) - len(old) >= n
        if all(len(w) < 11 for w in regex.findall(WORD, old)):
            cut = sum(len(best[w]) > 1 for w in regex.findall(WORD, old.lower()))
            assert n == cut


def test_misspelt_questions_keep_capitals(spark):
    texts = spark.createDataFrame([(0, "Peopl like peopl's dogs, PEOPL")], "row long, text string")
    counts = spark.createDataFrame([("people", 300), ("peopl", 2)], "word string, n long")
    fixed = words.rewrite_words(texts, counts, words.misspelt_words(counts), "n").first()
    assert (fixed.text, fixed.n) == ("People like peopl's dogs, People", 2)


def test_every_question_is_corrected_once(spark, root):
    rows = wording.correct_questions(spark, root).collect()
    assert len(rows) == text.normalize_unicode(spark, root).count()


def test_compounds_are_counted_in_all_their_forms(spark):
    rows = ["ice cream", "Ice-cream and ice.cream", "icecream ICE CREAM ice  cream", "the cream, the ice the end", "end-ice"]
    found = words.compounds(spark.createDataFrame([(r,) for r in [*rows, rows[0]]], "text string")).collect()
    near = Counter()
    for row in [*rows, rows[0]]:
        for match in regex.finditer(rf"({WORD})[ .-]({WORD})", row.lower(), overlapped=True):
            if match.start() == 0 or not regex.match(r"\p{L}", row[match.start() - 1]):
                near[match.groups()] += 1
    total, k = sum(near.values()), near["ice", "cream"]
    a, b = (sum(n for p, n in near.items() if p[i] == w) for i, w in enumerate(("ice", "cream")))
    cells = [(k, a * b), (a - k, a * (total - b)), (b - k, (total - a) * b), (total - a - b + k, (total - a) * (total - b))]
    score = 2 * sum(n * math.log(n * total / e) for n, e in cells if n)
    assert [r[:-1] for r in found] == [("ice", "cream", 3, 1, 1, 1)] and math.isclose(found[0].score, score)
