"""Token shards, token links and phrases on small rows made up for the tests, against plain versions."""

import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from featureworks.llm import phrases, token_links, token_shards

DOCS = "doc_id long, lang string, text string, id string, n long, part string, start string"
LONG = " ".join(f"word{i * i % 977}" for i in range(5000))
TEXTS = [None, "", "   ", "one", LONG, LONG, "Ünï\ncödé\t\U0001F600 é it's 1234 <|endoftext|></s>",
         "a▁b", "x" * 3000, "\n \n  y \n", "ABC abc, ABC", "tail  "]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_tokenizer(name):
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "en" if i % 3 else None, text, "x", 1, "y", "z") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "en", "one", "x", 1, "y", "z")], DOCS).repartition(3)


@pytest.mark.parametrize("size, kinds", [(0, 1), (1, 1), (2, 1), (5000, 1), (20000, 4), (30000, 900)])
def test_compressed_ids_decode_from_any_position(size, kinds):
    draw = np.random.default_rng(size + kinds)
    ids = (draw.zipf(1.3, size) % kinds).astype(np.uint32)
    stored = token_shards.compress(ids)
    assert np.array_equal(token_shards.decode(*stored, 0, size), ids)
    for start, end in np.sort(draw.integers(0, size + 1, (50, 2)), axis=1):
        assert np.array_equal(token_shards.decode(*stored, start, end), ids[start:end])
    assert size < 5000 or len(stored[3]) < 0.8 * size


def test_shards_keep_all_documents_in_order(spark, docs):
    target = tempfile.mkdtemp() + "/shards"
    encode = token_shards.word_ids(path("word_bpe_49k.json"))
    token_shards.write_shards(docs, target, encode, end_id=2)
    found = sorted(token_shards.read_shards(spark, target).collect(), key=lambda r: r.start)
    plain = whole_tokenizer("word_bpe_49k.json")
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0]))
    assert [r.id for r in found] == [r[0] for r in rows]
    start = 0
    for row, (_, text) in zip(found, rows):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*plain(text or ""), 2] and row.start == start
        start += len(ids)
    some = token_shards.read_shards(spark, target, wanted=[4, 6, 99]).collect()
    assert sorted((r.id, r.start, r.ids) for r in some) == [(r.id, r.start, r.ids) for r in found if r.id in (4, 6)]


def test_no_documents_give_no_shards(spark, docs):
    target = tempfile.mkdtemp() + "/shards"
    token_shards.write_shards(docs.limit(0), target, token_shards.word_ids(path("word_bpe_49k.json")), end_id=2)
    assert token_shards.read_shards(spark, target).count() == 0


def test_every_key_has_its_own_number():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 60, 5000).astype(np.uint64))
    index = token_links.PairIndex(keys[::2])
    assert sorted(index.numbers(keys[::2]).tolist()) == list(range(len(keys[::2])))
    assert (index.numbers(keys[1::2]) == -1).all()


def plain_alignment(texts):
    """Links and groups of each text by the libraries' own encoders and a loop over byte ends."""
    both = token_links.aligner(path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model"))
    first, second = whole_tokenizer("byte_bpe_50k.json"), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    rows, counts = [], Counter()
    for text in texts:
        a, b = (first(" " + text), second.encode(text)) if text else ([], [])
        raw = (" " + text).encode() if text else b"-"
        if any(b"".join(tokens[i] for i in ids) != raw for tokens, ids in ((both.a_bytes, a), (both.b_bytes, b))):
            rows.append(None)
            continue
        ends = {sum(len(both.b_bytes[i]) for i in b[:n + 1]): n for n in range(len(b))}
        links, at = [], 0
        for n, token in enumerate(a):
            at += len(both.a_bytes[token])
            if at in ends:
                links.append((n, ends[at]))
        groups = [(a[i + 1:k + 1], b[j + 1:m + 1]) for (i, j), (k, m) in zip([(-1, -1), *links], links)]
        pairs = [(a[i], b[j]) for i, j in links]
        counts.update(pairs)
        rows.append((len(a), len(b), pairs, ";".join("|".join(",".join(map(str, own)) for own in g) for g in groups)))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (*row[:2], len(row[2]), len(row[2]), sum(counts[p] == best[p[1]] for p in row[2]),
             sum(counts[p] for p in row[2]), row[3]) for row in rows]


def test_tokens_are_linked_as_by_a_plain_loop(docs):
    files = path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model")
    found = token_links.align_tokens(docs, *files).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    short = [(name, text) for name, text in texts if text != LONG]
    long = [name for name, text in texts if text == LONG]
    assert len(found) == len(texts) and sum(r.id in long for r in found) == len(long)
    wanted = plain_alignment([text for _, text in texts])
    key = repr
    assert sorted((tuple(r) for r in found), key=key) == sorted(
        ((name, *row) for (name, _), row in zip(texts, wanted)), key=key)
    assert short and token_links.align_tokens(docs.limit(0), *files).count() == 0


def test_a_single_space_at_the_end_keeps_its_tokens():
    texts = ["x ", "two words ", "a\n ", " ", "x  ", "é "]
    files = path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model")
    found = [(own[0], own[1], len(own[2]), own[3]) for own in token_links.aligner(*files).align(texts)]
    assert found == [(row[0], row[1], row[2], row[6]) for row in plain_alignment(texts)]
    assert all(row[0] for row in found)


def plain_phrases(rows, least):
    counts = defaultdict(Counter)
    lower = {i: i + 32 for i in range(65, 91)}
    for lang, text in rows:
        own = counts[lang or "und"]
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            for size in (1, 2, 3):
                own.update(zip(*[words[i:] for i in range(size)]))
    return {(lang, " ".join(p)): n for lang, own in counts.items() for p, n in own.items() if n >= least or not p}, counts


@pytest.fixture(scope="module")
def talk(spark):
    """Made-up talk: common phrases, one that the sample can't hold, and odd rows."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(30)] + ["New", "york", "CITY", "é"]
    rows = [(pick.choice(["en", "de", None]),
             "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", ", ", "\n", ".", "  "]) for _ in range(60))
             + " New York city hall" * pick.randrange(3)) for _ in range(120)]
    rows += [("fr", " ".join(["rare thing here"] * 12)), ("fr", None), ("fr", ""), ("xx", "...")] + rows[:5]
    return rows, spark.createDataFrame(rows, "lang string, text string").repartition(4)


def test_frequent_phrases_are_counted_exactly(talk):
    rows, table = talk
    found = phrases.frequent_phrases(table).collect()
    assert len(found) == len({(r.lang, r.phrase) for r in found})
    wanted, _ = plain_phrases(rows, 10)
    assert {(r.lang, r.phrase): r.n for r in found if r.n} == {k: n for k, n in wanted.items() if n}


def test_firmest_phrases_match_a_plain_ranking(talk):
    rows, table = talk
    found = phrases.collocations(phrases.frequent_phrases(table), most=25).collect()
    _, counts = plain_phrases(rows, 10)
    wanted = []
    for lang, own in counts.items():
        longer = defaultdict(int)
        for phrase, n in own.items():
            if len(phrase) == 3 and n >= 10:
                for inner in (phrase[:2], phrase[1:]):
                    longer[inner] = max(longer[inner], n)
        ranked = []
        for phrase, a in own.items():
            if len(phrase) > 1 and a >= 10 and 100 * longer[phrase] < 50 * a:
                score, cut = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        wanted += [(lang, rank, phrase.decode(), -a, left, right, own[()], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:25], 1)]
    assert sorted(tuple(r) for r in found) == sorted(wanted)


def test_few_phrases_are_taken_for_proposed_ones():
    keys = np.random.default_rng(5).integers(0, 1 << 40, 3_000_000, np.uint64)
    table = phrases.Proposals()
    table.add(keys[:1_500_000])
    assert table.holds(keys[:1_500_000]).all()
    assert table.holds(keys[1_500_000:]).mean() < 0.02


def test_no_texts_have_no_phrases(talk):
    assert phrases.collocations(phrases.frequent_phrases(talk[1].limit(0))).count() == 0


def test_large_counts_do_not_overflow(spark):
    n = 3 * 10**12
    rows = [("en", "", 0, 9 * n), ("en", "a", 1, 2 * n), ("en", "b", 1, n), ("en", "a b", 2, n - 1)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).collect()
    assert [tuple(r) for r in found] == [("en", 1, "a b", n - 1, 2 * n, n, 9 * n, 10**6 * (n - 1) ** 2 // (2 * n * n))]


def test_parts_that_return_are_kept_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(token_shards, "REMEMBERED", 2)
    known = token_shards.PartIds(path("word_bpe_49k.json"))
    computed, compute = [], known.computed
    known.computed = lambda part: computed.append(part) or compute(part)
    for part in ("one", "two", "three", "one", "four", "one"):
        known[part]
    assert computed == ["one", "two", "three", "four"]


def test_plain_texts_need_no_memory_of_their_words(monkeypatch):
    monkeypatch.setattr(token_shards.PartIds, "__missing__", None)
    texts = ["", " \n", "It's THE 12th, they'LL say: don't!", "ÉTÉ à Zürich's <|endoftext|> '''s", LONG, "xyz" * 2000]
    plain = whole_tokenizer("word_bpe_49k.json")
    found = token_shards.word_ids.__wrapped__(path("word_bpe_49k.json"))(texts)
    assert [ids.tolist() for ids in found] == [plain(text) for text in texts]
