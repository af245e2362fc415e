"""Corpus operators against brute force, round trips and held-out labels, on rows made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import (byte_bpe, common, components, language, order_minhash, packing, pivots, repeats, simhash,
                        templates, toxicity, vocabulary, wordpiece)

DOCS = "doc_id bigint, text string"
ODD = [(None, "no id here"), (900, None), (901, ""), (902, "tie tie tie " * 400), (902, "tie tie tie " * 400), (903, "é ü 中文 " * 50)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def invented(seed: int, rows: int) -> list[tuple]:
    """Made-up texts that share passages."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdef") for _ in range(pick.randint(1, 8))) for _ in range(80)]
    passages = [" ".join(pick.choices(words, k=pick.randint(8, 60))) for _ in range(10)]
    return [(3 * i, " ".join(pick.choice(passages) if pick.random() < 0.5 else " ".join(pick.choices(words, k=20))
                             for _ in range(pick.randint(0, 6)))) for i in range(rows)]


def without_repeats(rows: list[tuple], length: int) -> list[tuple]:
    seen: dict[bytes, tuple] = {}
    out = []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if seen.setdefault(data[at:at + length], (key, at)) != (key, at):
                gone[at:at + length] = True
        out.append((key, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


@pytest.mark.parametrize("group_runs", [50_000, 2])
def test_repeats_match_brute_force(spark, group_runs):
    rows = invented(3, 90) + ODD + [(950, "ab" * 300), (951, "x" * 99), (952, "x" * 100), (953, "x" * 101)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], DOCS + ", kept string").repartition(3)
    found = repeats.remove_repeats(docs, 100, group_runs=group_runs)
    assert found.columns == ["doc_id", "text", "kept", "removed"]
    order = lambda pairs: sorted(pairs, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert order((r.doc_id, bytes(r.kept)) for r in found.collect()) == order(without_repeats(rows, 100))


@pytest.mark.parametrize("length", [33, 100, 300, 500])
def test_repeats_of_other_lengths(spark, length):
    pick = random.Random(length)
    shared = "".join(pick.choices("abcdefgh ", k=length + 40))
    rows = [(i, "".join(pick.choices("abcdefgh ", k=pick.randint(0, 300))) + shared[:pick.choice([70, length, length + 40])]
             + "".join(pick.choices("abcdefgh ", k=pick.randint(0, 300)))) for i in range(12)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS), length).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == without_repeats(rows, length)


def test_a_shared_passage_that_is_too_short_stays(spark):
    shared = "this passage of seventy bytes stands in each of the six short documents"[:70]
    rows = [(i, f"{i} begins {i * 7919} {shared} ends {i * 104729} {i}" * (1 + i % 2)) for i in range(6)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == without_repeats(rows, 100)


def test_repeats_reject_lengths_that_do_not_fit(spark):
    for length in (32, 70_000):
        with pytest.raises(ValueError):
            repeats.remove_repeats(spark.createDataFrame([], DOCS), length)


def test_the_token_memory_keeps_frequent_parts(monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED", 10)
    asked = []
    memory = vocabulary.Memory(lambda part: asked.append(part) or part * 2)
    for i in range(100):
        assert memory["often"] == "oftenoften" and memory[str(i)] == str(i) * 2
        memory.trim()
    assert asked.count("often") == 1 and len(memory) + len(memory.older) < 30


def test_packing_remembers_each_word_once():
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    own, known = packing.load_tokenizer(path), Tokenizer.from_file(path)
    for text in ("hello hello, Hello", "", "it's 42's ''s  x", "\u0130\u023a \u0130a\u023ab, \u00c9t\u00e9 \u4e2d\u6587"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
    assert {"hello", "hello,", "Hello", ","} <= own.parts.keys()
    assert sum(isinstance(m, vocabulary.Memory) for m in vars(own).values()) == 1


def test_repeats_in_a_text_longer_than_a_segment(spark):
    pick = random.Random(5)
    text = "".join(pick.choices("abcdefgh ", k=repeats.SEGMENT + 5000))
    docs = spark.createDataFrame([(1, text), (2, text[repeats.SEGMENT - 300:repeats.SEGMENT + 300])], DOCS)
    kept = {r.doc_id: len(r.kept) for r in repeats.remove_repeats(docs, 100).collect()}
    assert kept == {1: len(text), 2: 0}


def test_toxicity_learns_words_from_document_labels():
    pick = random.Random(1)
    plain = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    texts, labels = [], []
    for i in range(600):
        parts = [" ".join(pick.choices(plain, k=8)) for _ in range(5)]
        if i % 5 == 0:
            parts[pick.randrange(5)] += pick.choice([" vilewort", " badness"])  # invented insults
        texts.append(". ".join(parts))
        labels.append(int(i % 5 == 0))
    model = toxicity.fit(texts[:400], labels[:400])
    assert [int(model.document(t)[0] >= 0.3) for t in texts[400:]] == labels[400:]
    score, spans = model.document("waa wab. wac vilewort wad. wae")
    assert score > 0.3 and [("vilewort" in "waa wab. wac vilewort wad. wae"[s["start"]:s["stop"]]) for s in spans] == [True]


def test_toxicity_scores_odd_rows_and_keeps_columns(spark):
    docs = spark.createDataFrame([(*r, 1.5) for r in ODD], DOCS + ", score double")
    rows = toxicity.score(docs, toxicity.Model({"tie": 20.0}, {})).collect()
    assert len(rows) == len(ODD) and {r.score > 0.5 for r in rows if r.doc_id == 902} == {True}
    assert all(r.score < 0.01 for r in rows if r.doc_id != 902)


def test_word_piece_counts_match_cutting_piece_by_piece():
    pieces = [b"a", b"b", b"c", b"ab", b"abc", b"bcab", b"ca", wordpiece.END, b"c" + wordpiece.END]
    automaton, pick = wordpiece.Automaton(pieces), random.Random(2)
    for _ in range(500):
        word = "".join(pick.choices("abc", k=pick.randint(1, 12))).encode() + wordpiece.END
        rest, cut = word, 0
        while rest:
            rest, cut = rest[max(len(p) for p in pieces if rest.startswith(p)):], cut + 1
        assert automaton.count(word) == cut
    assert automaton.count(b"ax" + wordpiece.END) is None


def test_fingerprints_follow_the_order_of_words(spark):
    pick = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    text = " ".join(words)
    near = text.replace("w50 ", "v50 ")
    moved = " ".join(pick.sample(words, 400))
    rows = [(5, text), (4, text), (3, near), (2, moved), *ODD]
    found = {(r.doc_id, r.n_chars): r for r in order_minhash.edited_likeness(spark.createDataFrame(rows, DOCS)).collect()}
    prints = {k[0]: r.fingerprint for k, r in found.items()}
    assert prints[5] == prints[4] and found[5, len(text)].near_next == 1.0
    assert found[4, len(text)].near_next > 0.8 and found[3, len(near)].near_next < 0.1
    assert prints[900] == prints[901] != ""


@pytest.mark.parametrize("letters, between", [("天地玄黄宇宙洪荒日月盈昃辰宿列张", ""), ("กขคงจฉชซญฎฏฐณดตถ", ""), ("abcdefghijkl", ""), ("abcdefgh", "\n"), ("abcdefgh", "\t")])
def test_fingerprints_of_texts_without_spaces(spark, letters, between):
    pick = random.Random(12)
    words = ["".join(pick.choices(letters, k=4)) for _ in range(300)]
    text, edited = between.join(words), between.join(words[:150] + ["".join(pick.choices(letters, k=3))] + words[151:])
    row = order_minhash.signature(order_minhash.signature(
        spark.createDataFrame([(text, edited)], "a string, b string"), "a", "x"), "b", "y")
    assert row.select(order_minhash.likeness(F.col("x"), F.col("y"))).first()[0] > 0.7


def test_next_rows_cross_ranges(spark):
    ids = random.Random(6).sample(range(10_000), 300)
    df = spark.createDataFrame([(i, str(i)) for i in ids], DOCS).repartition(5)
    got = {r.doc_id: int(r.next_text) for r in order_minhash.with_next(df, "doc_id", ["text"], "text").collect()}
    order = sorted(ids, reverse=True)
    assert got == dict(zip(order, order[1:] + order[:1]))


def test_components_match_union_find(spark):
    pick = random.Random(7)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    found = dict(components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {n: root(n) for link in links if link[0] != link[1] for n in link}


def test_near_pairs_are_complete(spark):
    pick = random.Random(8)
    base = [pick.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << i for i in pick.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 3, 4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    pairs = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 3).collect()
    count = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert sorted(map(tuple, pairs)) == sorted((a, b) for a in signed for b in signed if a < b and count(a, b) <= 3)


def test_near_groups_name_the_least_id(spark):
    found = simhash.near_groups(spark.createDataFrame(ODD + [(7, "tie tie tie " * 400)], DOCS), 3).collect()
    groups = {(r.doc_id, r.component_id) for r in found}
    assert len(found) == 7 and {(902, 7), (7, 7), (900, 900), (901, 900)} <= groups


PAGE = """<!DOCTYPE html><html><head><title>no</title><script>var t="</p>";</script></head><body><nav><a>Menu</a></nav>
<div class="ad">Buy</div>{open}<h1>Title &amp; more</h1><p>One<b>two</b>  three<br>four<div class="comments">me too</div>{close}
<footer>&copy; x</footer></body></html>"""  # made up


def test_main_text_of_pages(spark):
    article = PAGE.format(open="<article>", close="</article>")
    plain = PAGE.format(open='<div class="text">', close="</div>")
    rows = [(1, "http://a.org/1", article), (2, "http://b.org/1", plain), (3, "http://b.org/2", plain), (4, None, None), (5, "x", "")]
    found = {r.page_id: r.text for r in templates.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    text = "Title & more Onetwo three four"
    assert found == {1: text, 2: text, 3: text, 4: "", 5: ""}


def page_texts(spark, *pages):
    rows = [(i, f"http://a.org/{i}", html) for i, html in enumerate(pages)]
    found = templates.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_an_article_teaser_does_not_replace_the_text(spark):
    # Made-up pages: the text sits in a div, and some pages also have a short article.
    story = '<body><div class="story"><p>{0} long story of many words</p></div><div class="more">See also</div>{1}</body>'
    teaser = "<article>Read on</article>"
    assert page_texts(spark, story.format("One", teaser), story.format("Two", teaser), story.format("Three", "")) == [
        f"{n} long story of many words" for n in ("One", "Two", "Three")]


@pytest.mark.parametrize("opening, closing", [
    ('<body class="has-sidebar">', "</body>"), ('<body><div class="content no-sidebar">', "</div></body>"), ("<body><form>", "</form></body>"),
    ('<body><p>Slogan</p><form><div class="no-sidebar">', "</div></form></body>")])
@pytest.mark.parametrize("tag", ["article", "div", ""])
def test_marks_around_the_text_do_not_drop_it(spark, opening, closing, tag):
    # Made-up pages, one with long comments.
    start, end = (f"<{tag}>", f"</{tag}>") if tag else ("", "")
    page = opening + "<nav>Menu</nav>" + start + "<p>{} long story of many words</p>" + end + '<div class="comments">{}</div>' + closing
    assert page_texts(spark, page.format("One", "Yes"), page.format("Two", "No"), page.format("Three", "So true")) == [
        f"{n} long story of many words" for n in ("One", "Two", "Three")]


def test_adverts_within_every_article_are_template_text(spark, monkeypatch):
    # Made-up pages: an advert under a name that says nothing stands in the text of each page.
    pages = [f"<body><article><p>Story {n} of some length {n * n}</p><div class='x7'>Buy <b>our</b> soap</div><p>and its end {n}</p></article></body>" for n in range(12)]
    texts = [f"Story {n} of some length {n * n} and its end {n}" for n in range(12)]
    assert page_texts(spark, *pages) == texts
    monkeypatch.setattr(templates, "LEAST_PAGES", 100)  # no template text is deduced
    assert page_texts(spark, *pages) == [t.replace(" and its", " Buy our soap and its") for t in texts]


def test_copies_of_an_article_are_no_template(spark):
    page = "<body><article><p>One story</p><p>that a host has many times</p></article></body>"  # made up
    assert page_texts(spark, *[page] * 9, page.replace("One", "Another")) == ["One story that a host has many times"] * 9 + ["Another story that a host has many times"]


def test_menus_and_adverts_alone_are_no_text(spark):
    page = '<body><nav><ul>Menu</ul></nav><div class="ad">Buy</div><article></article><footer>Imprint</footer></body>'  # made up
    assert page_texts(spark, page) == [""]


def test_long_comments_do_not_replace_a_short_text(spark):
    # Made-up pages.
    page = '<body><article>{} short story</article><div class="comments">' + "Me too. " * 3 + "</div></body>"
    assert page_texts(spark, page.format("One"), page.format("Two"), page.format("Three").replace("Me too. ", "Me too. " * 50)) == [
        f"{n} short story" for n in ("One", "Two", "Three")]


def test_byte_bpe_matches_a_known_encoder_and_decodes(spark):
    import tiktoken

    codec = byte_bpe.load(tokenizer_file("byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("known", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    pick = random.Random(9)
    texts = ["".join(pick.choices("ab  \n\t'sté1²Ⅷ\x1c\x85　中.-!", k=pick.randint(0, 40))) for _ in range(800)]
    for text in [*texts, "ab" * 3000, "=" * 900, " " * 300, "<|endoftext|>"]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    rows = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(ODD, DOCS), codec), codec).collect()
    assert all(bytes(r.data).decode() == (r.text or "") for r in rows)


def test_language_of_unseen_texts(spark, data_dir):
    docs = common.documents(spark, os.path.join(data_dir, "sf0.01"))
    held_out = common.crc_remainder("doc_id", 4) == 2
    found = language.identify(docs.where(held_out), language.train(docs.where(~held_out)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 %%")], DOCS), language.fit(["abc"], ["xx"]))
    assert {tuple(r)[2:] for r in odd.collect()} == {("und", 0.0)}
    assert [p[0] for p in language.fit(["abc"], ["xx"]).predict(["½ ²", "Ⅷ", "é"])] == ["und", "und", "xx"]


def test_documents_without_language_labels_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 %%", None), (3, None, None), (4, "中文", None)], DOCS + ", lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_missing_languages_are_filled_in(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, "mots français", "fr"), (3, "some more words", None), (4, "½", "en")], DOCS + ", lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, "en"), (2, "fr"), (3, "en")]


def test_one_document_of_each_near_group_stays(spark):
    text = "a long enough text of many words that all stand in the same order in each copy of it"
    rows = [(5, text, 1), (3, text, 2), (3, "another text under the same id", 3), (None, text, 4), (None, "a text without an id", 5), (7, None, 6), (8, "", 7), (9, text, 8), (9, text, 8)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS + ", n int"), "")
    assert kept.columns == ["doc_id", "text", "n"] and sorted(r.n for r in kept.collect()) == [2, 3, 5, 6]


def test_short_texts_are_no_copies_of_each_other():
    texts = ["you are bad", "hi there", "hi there", "be nice", ""]
    assert toxicity.without_copies(texts, [1, 0, 0, 0, 0]) == [0, 1, 3, 4]
    assert toxicity.without_copies(["seventy lengthy wording"] * 3, [0, 1, 0]) == [0, 1]


def test_top_matches_equal_brute_force(spark):
    pick = np.random.default_rng(10)
    vectors = pick.integers(-60, 60, (500, 8)).astype(float)
    vectors[40:60] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [1.0])]
    got = pivots.top_matches(spark.createDataFrame(rows, "vec_id bigint, vector array<double>"), F.col("vec_id") % 20 == 0, 5, 8, 7)
    expected = set()
    for q in range(0, 500, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:5]
        expected |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == expected


def test_best_of_block_with_ties_repeated_ids_and_few_rows():
    pick = np.random.default_rng(11)
    for rows in (1, 3, 7, 40):
        for _ in range(20):
            vectors, queries = (pick.integers(-3, 4, (n, 3)).astype(float) for n in (rows, 20))
            ids, query_ids = pick.integers(0, 30, rows), np.arange(20)
            expected = [(q, int(ids[i]), int(vectors[i] @ queries[q])) for q in range(20)
                        for i in [i for i in np.lexsort((ids, -vectors @ queries[q])) if ids[i] != q][:5]]
            assert pivots.best_of_block(ids, vectors, query_ids, queries, vectors[:4], 5, likely=6) == expected


def test_queries_share_products():
    class Counted(np.ndarray):
        products = 0

        def __array_ufunc__(self, ufunc, method, *inputs, **options):
            Counted.products += ufunc is np.matmul
            return getattr(ufunc, method)(*(x.view(np.ndarray) if isinstance(x, Counted) else x for x in inputs), **options)

    vectors = np.random.default_rng(12).integers(-60, 60, (1000, 64)).astype(float).view(Counted)  # pivots rule out few of these
    assert len(pivots.best_of_block(np.arange(1000), vectors, np.arange(40), vectors[:40], vectors[:8], 5)) == 200
    assert Counted.products <= 20


def test_packing_places_every_piece_once(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    rows = invented(11, 200) + ODD + [(990, "one two " * 700)]
    size = 256
    found = packing.pack(spark.createDataFrame(rows, DOCS), packing.load_tokenizer(path), size, keep_ids=True).collect()
    texts: dict = {}
    for r in sorted(found, key=lambda r: r.start):
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(bytes(r.ids), "<u4").tolist())
    assert all(texts[i] == [*known.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows if i != 902)
    sequences: dict = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= size
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / size + 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    codec = byte_bpe.Codec({bytes([b]): b for b in range(256)})
    results = [repeats.remove_repeats(empty), toxicity.score(empty, toxicity.Model({}, {})), order_minhash.edited_likeness(empty),
               simhash.near_groups(empty), byte_bpe.encode(empty, codec), language.identify(empty, language.train(empty.withColumn("lang", F.lit("x")))),
               packing.pack(empty, packing.load_tokenizer(tokenizer_file("word_bpe_49k.json"))),
               wordpiece.count_pieces(empty, wordpiece.Counter([b"a"])),
               pivots.top_matches(spark.createDataFrame([], "vec_id bigint, vector array<double>"), F.lit(True)),
               templates.extract(spark.createDataFrame([], "page_id bigint, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_spaces_never_join_words():
    assert vocabulary.BETWEEN.split("a b  c \n d") == ["a", "b  c \n d"]
