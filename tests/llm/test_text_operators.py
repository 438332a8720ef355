"""Each text operator against a brute-force version, a library or a round trip, on small rows made up for the test."""

import collections
import hashlib
import os
import re
import sys
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from marketbars.llm import bloom, components, exact_duplicates, frames, language, mixing, page_text, pseudonyms, repeated_passages, sentencepieces, similar_texts, spelling, token_alignment, token_counts, toxicity, vector_search

WORDS = "the river ran over old stones while seven grey herons stood and watched small fish turn in the slow green water below".split()
ODD = [None, "", " \n\t ", "a", "é ß 日本 x", "x" * 5000, "one two three four five " * 400]
SCHEMA = "doc_id long, text string, size string, source string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def story(seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n)) + f" {seed}"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, some rows twice, with a column whose name an operator also makes."""
    rows = [(k, t, "clash", None if k % 2 else "s") for k, t in enumerate(ODD)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(spark, odd, empty):
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_file(vocabulary(name))
        texts = [*ODD, "Don't  stop<|endoftext|> now　 \x1c end ", "a\r\n\r\n b"]
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r.doc_id: r for r in token_counts.count_tokens(df, vocabulary(name)).collect()}
        for k, text in enumerate(texts):
            assert found[k].n_tokens == len(library.encode(text or "", add_special_tokens=False)), (name, text)
            assert found[k].n_bytes == len((text or "").encode())
    assert token_counts.count_tokens(odd, vocabulary(name)).count() == odd.count()
    assert token_counts.count_tokens(empty, vocabulary(name)).count() == 0


def test_pieces_equal_the_library_and_decode_again(spark, odd):
    model = vocabulary("piece_bpe_32k.model")
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model)
    texts = [*ODD, story(1, 300), "nospaceatall" * 60, " " * 300, "3.14159" * 50 + "  a\n\nb", "▁a▁▁b ▁ c▁" * 40, "▁"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = sentencepieces.encode_pieces(df, model, chunk_chars=100)
    for r in sentencepieces.decode_pieces(pieces, model, into="back").collect():
        assert list(r.pieces) == library.encode(r.text or "")
        assert r.back == (r.text or "").replace("▁", " ")
    assert sentencepieces.encode_pieces(df.limit(0), model).count() == 0
    assert sentencepieces.encode_pieces(odd, model).count() == odd.count()


def test_pseudonyms_keep_formats_and_can_be_undone(spark, odd, empty):
    # invented personal data
    text = "jo.doe7@mail.example.com 4111 1111 1111 1111 (not 4111111111111112) 2019-02-28 10.20.30.40 +1 (017) 555-7713 2019-02-30"
    df = spark.createDataFrame([(1, text), (2, "again: jo.doe7@mail.example.com."), (3, None)], "doc_id long, text string")
    made = pseudonyms.pseudonymise(df, "a key")
    one, two, three = (r for r in made.orderBy("doc_id").collect())
    assert one.n_replaced == 5 and three.text is None and three.n_replaced == 0
    assert re.fullmatch(
        r"[a-z]{2}\.[a-z]{3}\d@mail\.example\.com (\d{4} ){3}\d{4} \(not 4111111111111112\) (19|20)\d\d-\d\d-\d\d (\d+\.){3}\d+ \+1 \(\d{3}\) \d{3}-\d{4} 2019-02-30", one.text
    )
    assert two.text == f"again: {one.text.split()[0]}."
    for part in ("jo.doe7", "4111 1111", "2019-02-28", "10.20.30.40", "555-7713"):
        assert part not in one.text
    assert [r.text for r in pseudonyms.pseudonymise(made, "a key", undo=True).orderBy("doc_id").collect()] == [text, "again: jo.doe7@mail.example.com.", None]
    assert pseudonyms.pseudonymise(odd, "k").where("n_replaced > 0").count() == 0 == pseudonyms.pseudonymise(empty, "k").count()


def _alone(spark, texts):
    """For each text its pseudonymised form, and that form undone."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = pseudonyms.pseudonymise(df, "a key")
    return [[r.text for r in d.orderBy("doc_id").collect()] for d in (made, pseudonyms.pseudonymise(made, "a key", undo=True))]


def test_each_kind_of_personal_value_alone_in_a_text(spark):
    # invented personal data
    values = ["10.20.30.40", "+33 6 12 34 56 78", "jo@mail.example.com", "2019-02-28", "212-555-7713", "123-45-6789", "4111111111111111"]
    made, back = _alone(spark, [f"it is {v} here" for v in values])
    assert all(v not in m for v, m in zip(values, made)) and back == [f"it is {v} here" for v in values]


def test_card_numbers_beside_other_numbers(spark):
    # invented card numbers, as used in payment tests
    plain, grouped, short, odd_groups = "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005", "41111 11111 111111"
    texts = [f"{plain} 12/27", f"{grouped} 12/27 123", f"{grouped} 737", f"3 {grouped}", f"2024 {grouped}", f"{grouped} 2019-02-28", f"{plain} 10.20.30.40"]
    texts += [f"{short} 12/27", f"{grouped} {plain}", odd_groups, "1234 212-555-7713"]
    made, _ = _alone(spark, texts)
    for text, now in zip(texts, made):
        assert re.sub(r"\d", "0", text.split(" 10.20")[0]) == re.sub(r"\d", "0", now)[: len(text.split(" 10.20")[0])]
        assert not any(v in now for v in (plain, grouped, short, odd_groups, "2019-02-28", "10.20.30.40", "212-555")), (text, now)
    alone = _alone(spark, [grouped])[0][0]
    assert made[1] == f"{alone} 12/27 123" and made[2] == f"{alone} 737" and made[3] == f"3 {alone}" and made[4] == f"2024 {alone}"


def test_spellings_of_one_value_stay_linked(spark):
    # invented numbers; the account numbers are common documentation examples
    same = [
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"], ["212-555-7713", "(212) 555-7713", "212.555.7713", "+1 212-555-7713", "1-212-555-7713", "+12125557713"],
        ["+33 6 12 34 56 78", "+33612345678", "+33 612 345 678"], ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"], ["GB29 NWBK 6016 1331 9268 19", "GB29NWBK60161331926819"],
    ]
    values = [v for group in same for v in group] + ["1984-02-28", "28.02.1984"]
    made, back = _alone(spark, [f"it is {v}, yes" for v in values])
    assert back == [f"it is {v}, yes" for v in values]
    now = dict(zip(values, (m[6:-5] for m in made)))
    for v, m in now.items():
        assert m != v and re.sub("[A-Z]", "A", re.sub(r"\d", "0", m)) == re.sub("[A-Z]", "A", re.sub(r"\d", "0", v))
    for group in same:
        assert len({re.sub(r"^(\+1|1-)|[^0-9A-Z]", "", now[v]) for v in group}) == 1, group
    assert now["1984-02-28"].split("-") == now["28.02.1984"].split(".")[::-1]
    clear = ["2019 2020 2021 2022", "2016 2017 2018 2019", "1998 1999 2000 2001", "DE88 3704 0044 0532 0130 00", "31.02.1984", "version 1.10.2.1984"]
    assert _alone(spark, clear)[0] == clear


@pytest.mark.parametrize("filter_bytes", [8, 1 << 16])
def test_exact_duplicates_against_groups(spark, odd, filter_bytes):
    texts = [story(k % 37) for k in range(100)] + [None, "", "a", "A"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = collections.defaultdict(list)
    for k, t in enumerate(texts):
        groups[t or ""].append(k)
    found = exact_duplicates.exact_duplicates(df, filter_bytes=filter_bytes).collect()
    want = {(k, max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert set(map(tuple, found)) == want and len(found) == len(texts)
    assert {r.doc_id for r in exact_duplicates.drop_exact_duplicates(df).collect()} == {max(g) for g in groups.values()}
    assert exact_duplicates.drop_exact_duplicates(odd).count() == len(ODD) - 1
    assert exact_duplicates.exact_duplicates(odd.limit(0)).count() == 0


def test_large_blocks_are_copied_few_times(spark):
    rng = np.random.default_rng(5)
    rows = [(k, 80, 80 * 900, [*map(int, rng.integers(0, 10**6, 80))], 1) for k in range(900)]
    found = spark.createDataFrame(rows, "sig long, n long, popularity long, shingles array<long>, block long")
    alone, large = similar_texts._placed(found, 24_000)
    assert alone.count() == 0 and large.first().cells == 3
    placed = similar_texts._dealt(large.withColumn("is_listed", F.lit(True)), "cells", "cells")
    assert placed.count() == 2 * 3 * 900  # not the square of the block
    sizes = [r["count"] for r in placed.groupBy("cell").count().collect()]
    assert len(sizes) == 9 and max(sizes) < 800


@pytest.mark.parametrize("cell_shingles", [300, 1 << 17])
def test_similar_groups_against_all_pairs(spark, odd, cell_shingles):
    texts = ODD + [story(k) for k in range(5)]
    for k in range(40):  # copies of one text with one to twelve words changed
        words = story(99, 120).split()
        for place in range(k % 12 + 1):
            words[(place * 31 + k * 7) % 120] = f"w{k}-{place}"
        texts.append(" ".join(words))
    texts += [story(99, 120).upper(), "A b", "a  B"]

    def shingles(text):
        words = [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    sets, group = list(map(shingles, texts)), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(df, cell_shingles=cell_shingles).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}
    assert similar_texts.similar_groups(odd.limit(0)).count() == 0


def test_a_stored_step_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before = shuffled()
    stored = frames.kept(spark.range(10_000).groupBy(F.col("id") % 1000).count())
    until = time.monotonic() + 20  # Spark deletes the files in the background
    while (left := shuffled() - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert stored.count() == stored.where("count = 10").count() == 1000


def test_form_letters_do_not_meet_in_one_group(spark, monkeypatch):
    largest, search = [], similar_texts._search

    def watched(cells):
        largest.append(cells.groupBy("block", "cell").count().agg(F.max("count")).first()[0])
        return search(cells)

    monkeypatch.setattr(similar_texts, "_search", watched)
    letter = story(7, 80)
    df = spark.createDataFrame([(k, f"{letter} number{k}") for k in range(400)], "doc_id long, text string")
    assert {r.component_id for r in similar_texts.similar_groups(df, cell_shingles=2000).collect()} == {0}
    assert max(n or 0 for n in largest) < 60


def test_shingles_that_agree_in_half_of_their_hash_all_count(spark):
    one = np.array([7 << 24, (7 << 24) + 1, 9 << 24], np.int64)
    sets = [(1, 3, one), (1, 3, one), (2, 2, one[:2].copy()), (3, 1, np.array([5 << 24], np.int64))]
    packs = list(similar_texts._packed(iter(sets), 1))
    assert sum(len(x) for b in packs for x in b.column("shingles").to_pylist()) == 4 * 9  # bytes
    found = similar_texts._shared_counts(spark.createDataFrame(pa.Table.from_batches(packs)))
    assert {(r.sig, r.n, r.shared) for r in found.collect()} == {(1, 3, 2), (2, 2, 2)}


def test_only_rows_that_may_go_are_shuffled(spark):
    df = spark.createDataFrame([(k, story(k)) for k in range(20)] + [(99, story(3) + " more")], "doc_id long, text string")
    left = similar_texts.drop_similar(df)
    assert sorted(r.doc_id for r in left.collect()) == list(range(20))
    plan = left._jdf.queryExecution().optimizedPlan().children()
    assert plan.size() == 2 and "Join" not in plan.head().toString()


def test_near_copies_go_row_by_row(spark):
    near = story(5, 100)
    rows = [(1, near), (None, near + " more"), (None, story(6)), (None, story(8)), (2, near + " again"), (2, story(9)), (1, near + " too")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in similar_texts.drop_similar(df).collect()]
    assert len(left) == 4 and {(None, story(6)), (None, story(8)), (2, story(9))} < set(left)
    assert [k for k, t in left if t.startswith(near)] == [1]


@pytest.mark.parametrize("links_a_task", [0, components.LINKS_A_TASK])
def test_components_of_a_long_chain_and_a_star(spark, links_a_task):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long"), links_a_task).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 130)}


def test_page_text_keeps_the_article_only(spark):
    html = """<html><body class="with-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use cookies, yes.</div>
    <article><h1>Fish &amp; stones</h1><p>A first paragraph, with commas, long enough to count.<p>Second&nbsp;one<br>goes <a href=x>on</a>.
    <ul><li>item one<li>item two</ul></article><section class="comments"><p>Nice article, thanks, I liked it very much.</p></section>
    <form><p>Sign up, now</p></form><script>var a = "<p>no</p>";</script><footer>c</footer>"""
    rows = [(1, "u", html), (2, "u", None), (3, "u", ""), (4, "u", "<nav><a href=a>x</a></nav>"), (5, "u", "<div>" * 3000 + "deep")]
    found = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Fish & stones\nA first paragraph, with commas, long enough to count.\nSecond one goes on.\nitem one\nitem two"
    assert {k: r.text for k, r in found.items()} == {1: article, 2: "", 3: "", 4: "", 5: "deep"}
    assert found[1].n_chars == len(article)


LONG = [f"Paragraph {k} of the story, with commas, is long enough to count as text of its own." for k in range(10)]


def test_page_text_keeps_short_parts_of_an_article():
    many = "".join(f"<p>{t}</p>" for t in LONG)
    parts = f"<section>{many}</section><section><p>A short end.</p></section><blockquote>Quoted.</blockquote><pre>x = 1</pre>"
    for holder in ("article", "main", "div"):
        page = f"<body><nav>Menu</nav><{holder}>{parts}</{holder}></body>"
        assert page_text.main_text(page).split("\n") == [*LONG, "A short end.", "Quoted.", "x = 1"], holder


def test_page_text_keeps_articles_about_what_pages_hide():
    many = "".join(f"<p>{t}</p>" for t in LONG)
    mine = "<h1 id='cookie-recipes'>Cookies</h1><h2 id='related-work'>Others</h2><section id='advertising'><p>Posters, and how they sold.</p></section>"
    mine += "<p class='share-price'>It fell.</p><ul><li><a href=a>One source</a><li><a href=b>Another source</a><li><a href=c>A third source</a></ul>"
    other = "<div class='cookie-notice'>We use cookies.</div><section class='comments'><p>Nice.</p></section><div class='ad'>Buy now.</div>"
    want = ["Cookies", "Others", "Posters, and how they sold.", "It fell.", "One source", "Another source", "A third source", *LONG]
    assert page_text.main_text(f"<body><article>{mine}{many}{other}</article><!-- never closed <p>no</p>").split("\n") == want


def test_page_text_inside_layout_wrappers_and_forms():
    many = "".join(f"<p>{t}</p>" for t in LONG)
    extra = '<div class="sidebar"><p>Other news, in short.</p></div><div class="comments"><article class="comment"><p>Nice.</p></article></div>'
    for start, end in (("<div class='page has-sidebar'>", "</div>"), ("<form action='/'>", "</form>")):
        for inner in (f"<article>{many}</article>", f"<div>{many}</div>"):
            assert page_text.main_text(f"<body>{start}{inner}{extra}{end}</body>").split("\n") == LONG, (start, inner[:5])


def test_nearest_vectors_against_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-20, 20, (300, 10)).astype(float)
    vectors[50:60] = vectors[40]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 10), (903, [1.0])]
    found = collections.defaultdict(list)
    for r in vector_search.nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:5]
        assert found[q] == [(k, -s) for s, k in best]
    assert len(found) == 15


def test_toxicity_finds_marked_passages(spark, odd):
    insults = ["zorp", "blick", "fnord"]  # made-up insults
    texts = [(k, story(k) + (" " + " ".join(insults) + " " + story(k, 20) if k % 4 == 0 else "")) for k in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels)
    found = toxicity.find_passages(docs, model).where("doc_id >= 300").collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in found)
    passage = next(r for r in found if r.doc_id == 300).passages[0]
    assert (passage.first_word, passage.end_word) == (61, 64)
    assert toxicity.find_passages(odd, model).where("toxicity < 0.5").count() == odd.count()


def test_segments_are_all_maximal_ones():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])
    assert toxicity.segments(scores) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


def test_mix_reaches_targets(spark, odd, empty):
    rows = [(k, "w " * (k % 9 + 1), "abcd"[min(3, k % 7)] if k % 50 else None) for k in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(df, (1, 2, 3)).toPandas()
    sizes = mix.groupby("source", dropna=False)["size"].sum()
    assert mix["copies"].max() <= 3 and mix.drop_duplicates("source")["target"].sum() == pytest.approx(mix["size"].sum())
    for source, part in mix.groupby("source", dropna=False):
        assert part["target"].iloc[0] <= 3 * part["size"].sum() + 1e-6
        assert (part["size"] * part["copies"]).sum() == pytest.approx(part["target"].iloc[0], rel=0.1)
    free = {s: g["target"].iloc[0] for s, g in mix.groupby("source")}
    assert free["b"] == pytest.approx(2 * free["a"]) and len(sizes) == 5
    assert mixing.mix_sources(odd, (1, 2)).count() == odd.count() and mixing.mix_sources(empty, (1, 2)).count() == 0
    copies = mixing.mix_sources(df, (1, 2, 3))
    assert mixing.repeat_rows(df, copies).count() == mix["copies"].sum()


def test_rows_without_or_with_shared_ids_are_repeated_by_themselves(spark):
    rows = [(k if k > 20 else None if k % 2 else 7, f"text {k}", "ab"[k % 3 == 0]) for k in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = mixing.mix_sources(df, (1, 3))
    repeated = mixing.repeat_rows(df, copies)
    assert repeated.count() == copies.agg(F.sum("copies")).first()[0]
    assert repeated.groupBy("text").count().agg(F.max("count")).first()[0] <= 3


def test_language_of_held_out_texts(spark, odd, empty):
    samples = {"aa": "banana mango papaya guava lemon", "bb": "schiff strasse brücke fluss wasser", "cc": "río montaña niño español año"}
    rng = np.random.default_rng(5)
    rows = [(k, " ".join(rng.choice(samples[lang].split(), 12)), lang) for k in range(240) for lang in [sorted(samples)[k % 3]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(df.where("doc_id < 180"), "doc_id")
    found = language.identify_language(df, model).where("doc_id >= 180")
    assert found.where("lang = lang_pred and score > 0.5").count() == 60
    unknown = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(odd, model).collect()}
    assert unknown[0] == unknown[1] == unknown[2] == ("und", 0.0) and unknown[3][0] in samples
    assert language.train_language_model(empty.withColumn("lang", F.lit(None).cast("string")), "doc_id").languages == ["und"]


def test_bloom_filter_never_misses():
    filter, values = bloom.BloomFilter(64), np.arange(1000, dtype=np.int64) * 7919
    filter.add(values)
    assert filter.may_have(values).all() and not bloom.BloomFilter(1 << 16).may_have(values).any()


def all_maximal_segments(scores):
    """The segments by their definition: the best one, then the same to its left and right."""
    if not len(scores) or max(scores) <= 0:
        return []
    sums = {(a, b): sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
    top = max(sums.values())
    a, b = min((k for k, v in sums.items() if v == top), key=lambda k: (k[1] - k[0], k))
    right = [(x + b, y + b, s) for x, y, s in all_maximal_segments(scores[b:])]
    return all_maximal_segments(scores[:a]) + [(a, b, top)] + right


def test_maximal_segments_against_their_definition():
    rng = np.random.default_rng(11)
    for _ in range(150):
        scores = (rng.integers(-40, 40, rng.integers(0, 14)) + rng.random(1) / 7).astype(float)
        found = toxicity.segments(scores)
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in all_maximal_segments(scores.tolist())]


def repeated_bytes(texts, length):
    """(spans, remaining bytes) of each text, from all of its windows."""
    seen = collections.Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [any(seen[t[k : k + length]] > 1 for k in range(max(0, i - length + 1), min(i, len(t) - length) + 1)) for i in range(len(t))]
        edges = [i for i in range(len(t) + 1) if (gone[i] if i < len(t) else False) != (gone[i - 1] if i else False)]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(c for c, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("length,crowd", [(20, 1 << 14), (20, 3), (41, 1 << 14)])
def test_repeated_passages_against_all_windows(spark, odd, length, crowd):
    rng = np.random.default_rng(length)
    base = "".join(rng.choice(list("abcdefgh é"), 300))
    texts = [None, "", "a", "x" * 300, "ab" * 100, "xyz" * 30]
    for _ in range(120):
        (a, b), (n, m) = rng.integers(0, 250, 2), rng.integers(5, 60, 2)
        texts.append(base[a : a + n] + "".join(rng.choice(list("abcd"), rng.integers(0, 40))) + base[b : b + m])
    texts += texts[3:20]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in repeated_passages.repeated_passages(df, length, crowd=crowd).collect()}
    assert found == dict(enumerate(repeated_bytes([(t or "").encode() for t in texts], length)))
    assert repeated_passages.repeated_passages(odd, length).count() == odd.count() and repeated_passages.repeated_passages(odd.limit(0), length).count() == 0


def test_spelling_variants_against_all_pairs(spark, odd):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("aeinrsté"), rng.integers(6, 9))) for _ in range(60)]
    words += [w[:k] + w[k + 1 :] for w in words for k in (0, 3)] + [w[:2] + "ü" + w[3:] for w in words] + [words[0][:-1] + "x"]
    text = [w for w in words for _ in range(int(rng.choice([1, 5, 6, 30, 200])))]
    rows = [(k, ", ".join(text[k::7]).upper() if k == 3 else "1".join(text[k::7])) for k in range(7)] + [(8, None), (9, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    n = {w: c for w, c in collections.Counter(re.findall("[a-zÀ-ÿ]+", " ".join(spelling.lower_ascii(t or "") for _, t in rows))).items() if len(w) >= 6 and c >= 5}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(a == b[:k] + b[k + 1 :] for k in range(len(b)))

    others = {w: [o for o in n if o != w and abs(len(o) - len(w)) < 2 and near(o, w)] for w in n}
    best = {w: min(o, key=lambda x: (-n[x], x), default=None) for w, o in others.items()}
    form = {w: b if b and n[b] >= 5 * n[w] else None for w, b in best.items()}
    root = lambda w: root(form[w]) if form[w] else w
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(df).collect()}
    assert found == {w: (form[w], root(w), n[w], len(others[w]), n.get(form[w])) for w in n} and any(form.values())
    assert {r.word for r in spelling.spelling_variants(odd).collect()} == set() == {r.word for r in spelling.spelling_variants(odd.limit(0)).collect()}


def aligned_by_hand(texts):
    """Token counts, groups and id pair counts of each text, from the libraries' own tokens and offsets."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    rows = []
    for text in texts:
        groups = []
        if text and "▁" not in text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            sizes = [len(a.id_to_token(i)) for i in ids_a], [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
            ends = [np.cumsum(s).tolist() for s in sizes]
            cuts = sorted(set(ends[0]) & set(ends[1]))
            groups = [([i for i, e in zip(ids_a, ends[0]) if low < e <= cut], [i for i, e in zip(ids_b, ends[1]) if low < e <= cut]) for low, cut in zip([0, *cuts], cuts)]
        rows.append(groups)
    pairs = [[(i, j) for x, y in groups for i in x for j in y] for groups in rows]
    docs = collections.Counter(p for ps in pairs for p in set(ps))
    most = {i: max(n for (k, _), n in docs.items() if k == i) for i in {i for i, _ in docs}}
    out = []
    for groups, ps in zip(rows, pairs):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        counts = sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(ps)
        out.append((*counts, hashlib.sha256(written.encode()).hexdigest() if groups else "", sum(docs[p] == most[p[0]] for p in ps), sum(docs[p] for p in ps)))
    return out


def test_token_alignment_against_the_libraries(spark, odd, monkeypatch):
    rng = np.random.default_rng(2)
    texts = [*ODD, "a<|endoftext|>b <s> c", "a▁b", "foo\n  ", " 1234567.89" * 40 + "\t\r\n end", story(4, 900)]
    texts += ["".join(rng.choice(["a", "the", " ", " ", "\n", "\t", "\r", "é", "日", "23", ".", "'s", "😀"], 60)) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = dict(enumerate(aligned_by_hand(texts)))
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    for shared in (token_alignment.PAIRS_SHARED, 150):
        found = token_alignment.align_tokens(df, *files, pairs_shared=shared).collect()
        assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in found} == want
    assert token_alignment.align_tokens(odd, *files).count() == odd.count() and token_alignment.align_tokens(odd.limit(0), *files).count() == 0


def test_long_texts_are_aligned_in_parts(monkeypatch):
    monkeypatch.setattr(token_alignment, "PORTION_CHARS", 50)
    text = story(5, 200) + "  x\n y"
    parts = list(token_alignment._parts(text))
    assert "".join(parts) == " " + text and len(parts) > 5
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f, open(vocabulary("piece_bpe_32k.model"), "rb") as g:
        tokenizers = token_alignment.tokenizers_for(f.read(), g.read())
    doc = token_alignment.Document()
    for part in parts:
        token_alignment.align(tokenizers, [(doc, part)])
    assert doc.result()[:5] == aligned_by_hand([text])[0][:5]


def test_new_words_are_compared_all_at_once():
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f, open(vocabulary("piece_bpe_32k.model"), "rb") as g:
        tokenizers = token_alignment.TwoTokenizers(f.read(), g.read())
    words = [" é", "a▁b", " stone", "日本", "▁", *(f" heron{k}" for k in range(2000))]
    calls = collections.Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        number = tokenizers.numbered(words)
    finally:
        sys.setprofile(None)
    assert tokenizers.same[number].tolist() == ["▁" not in w for w in words]
    assert calls["call"] + calls["c_call"] < 2 * len(words)
