"""Each operator on small rows made up for the tests, against brute force or an exact round trip."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.llm import (byte_pairs, chat, components, extraction, packing, personal_data, recurrent_lm,
                              simhash, tokens, toxicity, vector_links)
from featureworks.llm.order_minhash import fingerprint, likeness

DOCS = "doc_id long, text string, component_id string, fingerprint string"
LONG = " ".join(f"word{i * i % 977}" for i in range(5000))
TEXTS = [None, "", "   ", "one", LONG, LONG, LONG + " more", "a b c d e f g", "\U0001F600 é ñ"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "one", "x", "y"), (7, "a b c d e f g", "x", "y")], DOCS)


def vocabulary(name="byte_bpe_50k.tiktoken"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_match_a_walk(spark):
    pick = random.Random(5)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)] + [(0, i) for i in range(300, 400)]
    root = {n: n for edge in edges for n in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame([*edges, (None, 1)], "a long, b long")).collect()
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == {n: root[n] for n in linked}


def test_near_fingerprints_are_all_found():
    draw = np.random.default_rng(2)
    base = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = base[:500] ^ (np.uint64(1) << draw.integers(0, 64, 500, dtype=np.uint64))
    points = np.unique(np.concatenate((base, near)))
    tree, pairs = simhash.grow_tree(points[::4], 3), set()
    for _, rows, lives in simhash.shards(points, tree, 4):
        own = rows[lives]
        a, b = np.nonzero(simhash.distance(points[own][:, None], points[rows]) <= 4)
        pairs |= {tuple(sorted(p)) for p in zip(own[a].tolist(), rows[b].tolist())}
    a, b = np.nonzero(simhash.distance(points[:, None], points) <= 4)
    assert pairs == {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())}


def test_near_duplicates_of_odd_rows(docs):
    found = simhash.near_duplicates(docs).collect()
    group = {r.id: r.component_id for r in found}
    assert len(found) == len(TEXTS) + 2 and group[0] == group[1] == group[2] == 0
    assert group[4] == group[5] == group[6] == 4 and group[None] is None and group[3] == 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 8))
    rows = [*base, *(base[:30] + draw.normal(0, 0.15, (30, 8))), base[0], np.zeros(8)]
    table = [(i, [float(x) for x in v], i % 2 if i < 90 else 0, "x") for i, v in enumerate(rows)]
    table += [(200, None, 1, "x"), (201, [float("nan")] * 8, 1, "x"), (202, table[0][1], None, "x")]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, kept string")
    found = {r.id: r for r in vector_links.link_vectors(frame, 0.93).collect()}
    for i, v, label, _ in table:
        near = [j for j, w, other, _ in table if j != i and label is not None and other == label and v and w
                and np.dot(v, w) >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w) > 0]
        assert found[i].n_links == len(near)
        assert found[i].kept == (found[i].component_id == i) and found[i].component_id <= min([i, *near])


def test_byte_pairs_equal_the_library_encoder():
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    words, encode = byte_pairs.vocabulary(path), tokens.encoding(path).encode_ordinary
    texts = [t or "" for t in TEXTS] + ["a" * 3000, "ab" * 700, " " * 900 + "x", "日本語" * 200, "\x00\x85 it's 12"]
    for text, ids in zip(texts, byte_pairs.PieceTable(words).ids(texts)):
        assert ids.tolist() == encode(text) and words.decode(ids) == text.encode()


def test_packing_keeps_every_token(docs):
    rows = packing.pack_documents(docs, vocabulary(), size=64).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    total = sum(r.length for r in rows)
    assert total == sum(len(tokens.encoding(vocabulary()).encode_ordinary(r.text or "")) + 1 for r in docs.collect())
    assert len(places) <= total / 64 + 2


def test_chat_reads_back():
    pick = random.Random(3)
    parts = [*chat.EVERY, "\\", "[", "<", "/s>", "INST]", "a", "\n"]  # deliberately conflicting text
    for _ in range(2000):
        turns = [(pick.choice(["user", "assistant", "system", "tool", ""]), "".join(pick.choices(parts, k=pick.randint(0, 6))))
                 for _ in range(pick.randint(0, 4))]
        text = chat.format_turns(turns)
        assert [(role, chat.unescape(text[a:b])) for role, a, b in chat.parse(text)] == turns


def test_conversation_digests_with_nulls(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, None, "hi"), (None, None, "user", "x")],
                                 "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    assert found[1].n_turns == 2 and found[1].loss_chars == 0 and found[None].n_turns == 1


def test_extraction_keeps_the_article_only():
    words = "this is a sentence of the text and it is long enough to be judged by its words"
    page = f"""<title>t</title><div class="menu"><a href=x>Home</a></div><h2>Head &amp; line</h2><p>{words}</p><p>Short.
        </p><script>var a = "</p>";</script><div class='comments'><p>{words}</p></div><footer>end</footer>"""
    assert extraction.main_text(page) == f"Head & line\n{words}\nShort."
    assert extraction.main_text(None) == extraction.main_text("") == ""
    assert extraction.main_text("<nav>x</nav><article><h1>T</h1><p>a<aside>b</aside></article><p>c") == "T\na"


def test_extraction_leaves_link_lists_out_of_articles():
    words = "this is a sentence of the text and it is long enough to be judged by its words"
    links = "".join(f"<li><a href={i}>Another page {i}</a></li>" for i in range(4))
    page = f"<main><h1><a href=x>Title</a></h1><ul>{links}</ul><p>{words}</p><p>Short.</p></main>"
    assert extraction.main_text(page) == f"Title\n{words}\nShort."


def test_extraction_finds_articles_in_named_wrappers():
    words = "this is a sentence of the text and it is long enough to be judged by its words"
    assert extraction.main_text(f'<div class="layout has-sidebar"><article><p>{words}</p></article></div>') == words
    page = f"""<article><p>{words}</p></article><div class="related"><article>Teaser</article></div>
        <div class="comments"><article class="comment"><p>{words} {words}</p></article></div>"""
    assert extraction.main_text(page) == words


@pytest.mark.parametrize("attributes, kept", [
    ('class="md:flex hidden lg:block"', True), ('style="overflow: hidden ;"', True), ("class='a hidden b'", True),
    ("hidden", False), ('id="x" hidden class="y"', False), ('hidden=""', False), ('style="color:red; display: none"', False),
    ("style=display:none", False), ('aria-hidden="true"', False)])
def test_extraction_leaves_out_only_hidden_elements(attributes, kept):
    words = "the cat and the dog are in the house of the man and it is good"
    page = f"<article><p>Before {words}</p><div {attributes}><p>{words}</p></div></article>"
    assert extraction.main_text(page) == f"Before {words}" + f"\n{words}" * kept


def test_extraction_keeps_texts_in_other_languages():
    first = "W tym roku lato było bardzo długie i ciepłe, a jesień przyszła dopiero pod koniec października"
    second = "Mieszkańcy wsi zbierali jabłka oraz gruszki, potem suszyli owoce na zimę przy piecu kaflowym"
    assert extraction.main_text(f"<p>{first}</p><p>{second}</p>") == f"{first}\n{second}"


def test_personal_data_beside_other_numbers():
    tagger = personal_data.PersonalDataTagger(personal_data.labelled_table())
    # made-up contact details
    text = "call +1 (269) 555-3296 4524132264652876 or ann@site.example now, version 2.0"
    plain = "ip 10.20.30.40, not 300.1.1.1"
    found = tagger.spans([text, plain, ""])
    assert [(k, text[a:b]) for k, a, b, _ in found[0]] == [
        ("email", "ann@site.example"), ("card", "4524132264652876"), ("phone", "+1 (269) 555-3296")]
    assert [plain[a:b] for _, a, b, _ in found[1]] == ["10.20.30.40"] and found[2] == []


def test_personal_data_finds_phones_without_plus():
    tagger = personal_data.PersonalDataTagger(personal_data.labelled_table())
    # made-up phone numbers
    for phone in ("(269) 555-3296", "269-555-3296", "269.555.3296"):
        text = f"call {phone} today"
        assert [(k, text[a:b], exact) for k, a, b, exact in tagger.spans([text])[0]] == [("phone", phone, False)]
    assert tagger.spans(["on 2024-05-17 10:30 we sold 1,200.50 of 123456789 units"]) == [[]]


def test_toxicity_on_held_out_texts():
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(300)]

    def text(toxic):
        own = pick.choices(words, k=60)
        return " ".join([*own[:30], "zzinsult", *own[30:]] if toxic else own)  # a made-up insult

    labels = [i % 4 == 0 for i in range(400)]
    tagger = toxicity.ToxicTagger([text(y) for y in labels], [int(y) for y in labels])
    score = [tagger.tag([text(y)])[0][0] for y in labels]
    assert all((s >= 0.5) == y for s, y in zip(score, labels)) and tagger.tag([""])[0][0] < 0.5


def test_toxicity_learns_rarer_insults(spark):
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(300)]
    # made-up insults; the rarer one stands in one of 80 toxic texts
    rows = [(i, " ".join([*pick.choices(words, k=9), "qqrare" if i % 160 == 1 else "zzinsult" if i % 2 else "end"]),
             i % 2) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.train_tagger(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert "zzinsult " in tagger.signs and "qqrare " in tagger.signs


def test_language_model_beats_word_counts(spark):
    pick = random.Random(6)
    groups = [[f"{a}{i}{end}" for i in range(40)] for a, end in (("x", "ab"), ("y", "cd"))]
    rows = [(i, " ".join(pick.choices(groups[i % 2], k=80))) for i in range(200)] + [(900, None), (None, "new")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in recurrent_lm.score_documents(frame, frame["doc_id"] % 5 != 1).collect()}
    held_out = [r for i, r in found.items() if i is not None and i % 5 == 1]
    assert len(found) == len(rows) and sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 100
    assert found[900].n_tokens == 1 and found[None].n_known == 1


def test_language_model_learns_from_every_document(spark):
    ids = [r.id for r in spark.range(2400).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, "a common text" if at < 2100 else "tick tock " * 20) for at, i in enumerate(ids)]
    rows += [(5000, "tick tock " * 20), (5001, "tick " * 20 + "tock " * 20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in recurrent_lm.score_documents(frame, frame["doc_id"] < 5000).collect()}
    assert found[5000] > found[5001] + 5


def test_fingerprints_notice_order(spark):
    half = len(LONG) // 2
    rows = [(fingerprint(LONG), fingerprint(other)) for other in
            (LONG, LONG[:-half // 2], "quite another text " * 9, LONG[half:] + LONG[:half])] + [(fingerprint(None), fingerprint(""))]
    frame = spark.createDataFrame(rows, "a string, b string")
    same, near, far, moved, empty = [r[0] for r in frame.select(likeness(frame["a"], frame["b"])).collect()]
    assert same == empty == 1 and far < 0.1 < near < 1 and moved < 1
