"""Encoding, extraction, filters and classifiers on small made-up rows."""

import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventide.llm import bpe, decontamination, html_text, language_id, quality_classifier, quality_rules, url_filter

ENGLISH = "the cat and the dog went to the river and then they sat down with their friends near the old house".split()
GERMAN = "der hund und die katze gingen zum fluss und dann setzten sie sich mit ihren freunden an das alte haus".split()


def prose(r, words, n):
    return " ".join(r.choice(words) for _ in range(n))


def test_encoding_equals_the_tokenizers_library(spark, vocabulary_path):
    r = random.Random(2)
    texts = [None, "", " \n", "<|endoftext|>a<|startoftext|>", "Don't STOP  it's 1234 ½ ΣΑΣ İstanbul 한국어 \U0001f600", "a" * 3000]
    texts += ["".join(r.choice("aeinrst ho'.,<|>é１\x85́") for _ in range(r.randint(1, 80))) for _ in range(400)]
    known = Tokenizer.from_file(vocabulary_path)
    got = {e.doc_id: (list(np.frombuffer(e.ids, "<u4")), e.decoded) for e in bpe.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary_path).collect()}
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, known.decode(ids, skip_special_tokens=False)), repr(text)


def edits_anywhere(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_are_those_within_the_edit_budget(spark):
    r = random.Random(4)
    items = [(i, "".join(r.choice("abcdefgh ijk lmno") for _ in range(r.randint(60, 200))).strip() + ".") for i in range(6)]
    docs = [(0, None), (1, ""), (2, items[0][1].upper())]
    for i in range(3, 60):
        text = list(r.choice(items)[1])
        for _ in range(r.randint(0, 10)):
            text[r.randrange(len(text))] = r.choice(["", "x", "yz"])
        docs.append((i, prose(r, ENGLISH, r.randint(0, 40)) + "\n" + "".join(text) + "  " + prose(r, ENGLISH, 5)))
    expected = set()
    for d, text in docs:
        for i, item in items:
            item, edits = decontamination.normalised(item), edits_anywhere(decontamination.normalised(item), decontamination.normalised(text))
            if len(item) >= decontamination.GRAM and edits <= (int(len(item) * decontamination.MAX_EDIT_RATE) if len(item) >= decontamination.MIN_CHARS else 0):
                expected.add((d, i, edits))
    frame, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*items, (9, None), (10, "short")], "item_id long, text string")
    assert {(x.doc_id, x.item_id, x.edits) for x in decontamination.find_leaks(frame, benchmark).collect()} == expected
    assert {(x.doc_id, x.item_id, x.edits) for x in decontamination.find_leaks(frame, benchmark, block_bytes=200).collect()} == expected
    assert {x.doc_id for x in decontamination.drop_contaminated(frame, benchmark).collect()} == {d for d, _ in docs} - {d for d, _, _ in expected}
    assert decontamination.find_leaks(frame, benchmark.limit(0)).count() == 0


def test_short_items_must_occur_exactly(spark):
    items = spark.createDataFrame([(1, "Who was it, then?"), (2, "Paris"), (3, ""), (4, " ")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "And who  was it, then? Nobody."), (2, "Who was it then?"), (3, "PARIS "), (4, "Paris in spring"), (5, ""), (6, None)], "doc_id long, text string")
    assert {(x.doc_id, x.item_id) for x in decontamination.find_leaks(docs, items).collect()} == {(1, 1), (3, 2)}


def test_url_trees_learn_what_holds_for_unseen_suffixes(spark):
    """Made-up addresses, each under a suffix of its own, where digits foretell the label nine times in ten."""
    r = random.Random(11)

    def address(i, bad):
        digits = bad if r.random() < 0.9 else not bad
        name = "".join(r.choice("abcdefgh") for _ in range(8))
        return f"http://{name}{r.randrange(10**6) if digits else 'page'}.site{i}.com/a/{name}", int(bad)

    rows = [address(i, i % 2 == 0) for i in range(900)]
    model = url_filter.UrlModel(spark.createDataFrame(rows[:600], "url string, label int"))
    scored = model.bad_probability(spark.createDataFrame(rows[600:], "url string, label int")).collect()
    assert np.mean([(x.bad >= 0.5) == x.label for x in scored]) > 0.82


def page(lang, text):
    return f"<!doctype html><html {lang}><head><style>p {{}}</style><script>the and the and</script></head><body><p>{text}</p></body></html>"


def test_language_of_pages_by_each_kind_of_evidence(spark, scratch):
    """Texts of both languages' words leave the choice to the declaration, then to the host, then to the suffix."""
    r = random.Random(12)
    rows = [(i, f"http://{'uk' if i % 2 else 'at'}{i % 3}.example.{'org' if i % 2 else 'net'}/x", page('lang="en-GB"' if i % 2 else "lang='de'", prose(r, ENGLISH if i % 2 else GERMAN, 60))) for i in range(200)]
    unclear = "zzz"  # letters that no text of either language holds
    rows += [(300, "http://new.example.info/", page('lang="de"', unclear)), (301, "http://new.example.info/", page('lang="en"', unclear))]
    rows += [(302, "http://uk1.example.org/", page("", unclear)), (303, "http://at0.example.net/", page("", unclear))]
    rows += [(304, "http://new.example.org/", page("", unclear)), (305, "http://new.example.net/", page("", unclear))]
    rows += [(306, "http://uk1.example.org/", page('lang="en"', prose(r, GERMAN, 80))), (307, None, None), (308, "http://uk1.example.org/", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {x.page_id: x.language for x in language_id.identified_pages(spark, scratch).collect()}
    assert got == {i: "en" if i % 2 else "de" for i in range(200)} | {300: "de", 301: "en", 302: "en", 303: "de", 304: "en", 305: "de", 306: "de", 307: None, 308: None}


def test_classifier_without_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert quality_classifier.scored_documents(spark, scratch).count() == 0


def test_main_text_without_menus_comments_and_scripts(spark):
    page = """<html><head><title>No</title><script>if (a < b) "</p>"</script></head><body><div class="menu"><ul><li><a href=x>Home</a></ul></div>
    <article><h1>Head &amp;  line</h1><p>One<b>two</b> three<br>four<p>Five &eacute;<aside>Also read</aside><div class='comments'><p>First!</p></div></article>
    <form><label>Mail</label><input></form><footer>&copy; me</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav>only</nav>")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), html_text.trained_labeller()).collect()
    text = "Head & line Onetwo three four Five é"
    assert [tuple(g) for g in sorted(got)] == [(1, "u", text, len(text)), (2, None, "", 0), (3, "u", "", 0), (4, "u", "", 0)]


@pytest.mark.parametrize("tag", ['<svg class="i"/>', "<svg/>", "<svg class=i>", "<button>", "<select name='a'>", "<object data=x>", "<noscript>"])
def test_elements_without_an_end_tag_leave_the_rest_of_the_page(tag):
    name = tag.strip("<>/").split()[0]
    later = f"<{name}><b>no</b><{name}></{name}>no</{name}>" if name in ("svg", "object") else f"<{name}>no</{name}>"
    for rest in ("", later, f"<script>'</{name}>'</script><!-- </{name}> -->"):
        found = html_text.blocks(f"<body>{tag}<article><p>One<p>Two</article>{rest}<p>Three</body>")
        assert [block.text for block in found] == ["One", "Two", "Three"], rest


def test_settings_are_compared_without_held_out_labels(spark):
    """Made-up texts: prose is good, rows of signs are bad. Labels of others are not read."""
    r = random.Random(5)
    rows = [(i, prose(r, ENGLISH, 40) if i % 4 else " ".join(r.choice("#$%&|<>") * r.randrange(1, 4) for _ in range(40)), int(i % 4 > 0)) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    best, other = quality_classifier.cross_validated(docs, docs.where("doc_id < 1200"), [quality_classifier.Settings(discount=0.3), quality_classifier.Settings()])
    assert best[0] > 0.95 and best[0] >= other[0] and best[1] == quality_classifier.Settings()


# A made-up article and the menus around it.
STORY = [
    "River floods village",
    "The river rose for three days before anyone in the village noticed it, and by then the lower road was gone.",
    "Nobody was hurt. The mayor asked people to stay at home, but most of them came to look at the water.",
    "By Friday the level had fallen by a metre, and the first shops near the bridge could open again.",
]


def linked(names, tag):
    return "".join(f"<{tag}><a href='/x'>{name}</a></{tag}>" for name in names.split())


@pytest.mark.parametrize(
    "before, after",
    [
        (f"<div><div>{linked('Home World Sport Contact', 'div')}</div></div><div><div>", f"</div></div><div>{linked('Privacy Terms Jobs', 'p')}<p>© 2021 Valley News</p></div>"),
        (f"<div class=xq><ul>{linked('Home World Sport Contact', 'li')}</ul></div><div class=zkw>", f"</div><div class=bbt><ul>{linked('Privacy Terms Jobs', 'li')}</ul><div>© Valley News. All rights reserved.</div></div>"),
        (f"<section id=one>{linked('Home World Sport Contact', 'p')}</section><section id=two>", f"</section><section id=three>{linked('Privacy Terms Jobs', 'p')}</section>"),
        ("<center><a href=/>Home</a> | <a href=/w>World</a></center>", "<hr><center><a href=/p>Privacy</a> | <a href=/t>Terms</a> | © 2003 Valley News</center>"),
    ],
)
def test_menus_and_footers_without_telling_names(before, after):
    page = html_text.blocks(f"<body>{before}<h1>{STORY[0]}</h1>{''.join(f'<p>{p}</p>' for p in STORY[1:])}{after}")
    kept = html_text.trained_labeller().label([page])[0]
    assert [block.text for block, main in zip(page, kept) if main] == STORY


@pytest.mark.parametrize(
    "page, found",
    [("<a " * 500_000, 0), ("<svg " * 300_000, 0), ("<script>" + "</script " * 300_000, 0), ("<!" * 500_000, 0), ("<svg>" * 300_000, 0), ("<div>x" * 100_000, 100_000), ("".join(f"<b id={i}>" for i in range(100_000)) + "</i>" * 100_000 + "x", 1)],
)
def test_pages_of_unclosed_tags_take_time_by_their_length(page, found):
    """Reading that grows with the square of the length would take hours here."""
    assert len(html_text.blocks(page)) == found


@pytest.mark.parametrize(
    "page, texts",
    [
        ("""<p title="a > b">One<p title=it's>Two<p class='x>y'>Three<a href=cut""", ["One", "Two", "Three"]),
        ("""<p title="open>One<p>Two""", ["One", "Two"]),  # no later quote
        ("""<p title="open>One<p>Two<a href="cut off""", ["One", "Two"]),  # the later quote leaves the tag without an end
    ],
)
def test_quotes_in_tags(page, texts):
    assert [block.text for block in html_text.blocks(page)] == texts


def test_a_long_page_is_labelled_like_a_short_one(monkeypatch):
    page = html_text.blocks(f"<nav><p>Home</nav><article>{'<p>Some text, and more of it.' * 50}</article><footer>© me</footer>")
    whole = html_text.trained_labeller().label([page, page[:7]])
    monkeypatch.setattr(html_text, "BLOCKS_AT_ONCE", 9)
    parts = html_text.trained_labeller().label([page, page[:7]])
    assert [list(x) for x in whole] == [list(x) for x in parts] == [[False] + [True] * 50 + [False], [False] + [True] * 6]


def test_trees_see_the_true_share_of_bad_urls(spark):
    """Nothing but the label tells the bad tenth of these made-up URLs apart; the other suffix is rare."""
    urls = [(f"http://h{i:04}.shop.example/{i:04}", int(i % 10 == 0)) for i in range(2000)] + [(f"http://h{i}.rare.test/", 0) for i in range(3)]
    labelled = spark.createDataFrame(urls, "url string, label int")
    model = url_filter.UrlModel(labelled, max_labelled=100, trees=3, depth=2)
    got = {r.suffix: (r.suffix_share, (r.suffix_bad_urls + 1) / (r.suffix_urls + 2)) for r in model.suffixes.collect()}
    assert got == {"shop.example": (2000 / 2003, 201 / 2002), "rare.test": (3 / 2003, 1 / 5)}
    blocked = model.bad_probability(labelled).where("bad >= 0.5").count()
    assert blocked < 20


def test_url_rules_come_before_the_trees(spark):
    good = [(f"https://www.site{i}.example.com/en/{i}?page={i}", 0) for i in range(80)]
    bad = [(f"http://best-cheap-{i}-pills.example.com/{i}", 1) for i in range(80)]
    model = url_filter.UrlModel(spark.createDataFrame(good + bad, "url string, label int"), trees=3)
    cases = {
        "http://A.Net/x": ("a.net", "/x", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://m.example.net/en/1?q=/de/": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://www.site3.example.com/en/3?page=3": ("www.site3.example.com", "/en/3", None, "allow"),
        "http://best-cheap-7-pills.example.com/7": ("best-cheap-7-pills.example.com", "/7", None, "block"),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    for got, (url, expected) in zip(sorted(url_filter.judge_urls(rows, model).collect()), cases.items(), strict=True):
        assert tuple(got)[1:4] == expected[:3], url
        assert got.verdict == expected[3] or url in (None, "no address", "http://a.net", "http://badexample.com/de/") and got.verdict in ("allow", "block")


def test_counts_behind_the_quality_rules(spark):
    r = random.Random(6)
    texts = [None, "", "\n\n", "a b c a b c", "la " * 70, "x\n x\nx\n\ny #*$", prose(r, ENGLISH, 200), prose(r, list("abcdefghijklmnop"), 90)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ratios string")
    got = sorted(quality_rules.judge(docs, docs.where("doc_id = 6").select("doc_id")).collect())
    for row, text in zip(got, texts, strict=True):
        words = (text or "").split()
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == expected, text
        assert not (row.kept and failed)


def test_language_follows_the_text_over_a_wrong_declaration(spark):
    r = random.Random(7)
    rows = [(i, prose(r, ENGLISH if i % 2 else GERMAN, 60), "en" if i % 2 else "de-AT", f"site{i % 5}") for i in range(100)]
    rows += [(200, prose(r, GERMAN, 80), "en", "site1"), (201, prose(r, ENGLISH, 80), None, None), (202, None, "en", "site1"), (203, "12 34", "de", "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {x.doc_id: (x.language, x.kept) for x in language_id.identify(docs).collect()}
    assert got == {i: ("en" if i % 2 else "de", True) for i in range(100)} | {200: ("de", True), 201: ("en", True), 202: (None, False), 203: (None, False)}
    assert language_id.keep_identified(docs).columns == docs.columns
    assert language_id.identify(docs, declared=None).where("kept").count() == 0


def test_every_declared_language_is_known(spark):
    """Made-up languages with codes from aa on, the last one the rarest, and tags with a region after an underscore."""
    codes = [a + b for a in "abcdefghi" for b in "abcdefghijklmnopqrstuvwxyz"][:210]
    r = random.Random(10)
    words = {c: ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(8)] for c in codes}
    rows = [(i, prose(r, words[c], 40), f"{c}_{c.upper()}", "site") for i, c in enumerate(codes + codes[:-1])]
    got = {x.doc_id: x.language for x in language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert got == {i: tag[:2] for i, _, tag, _ in rows}


def test_documents_without_an_id_are_judged_by_their_own_text(spark):
    r = random.Random(8)
    item = prose(r, ENGLISH, 30)
    rows = [(i, prose(r, ENGLISH, 60), "en", "site") for i in range(20)]
    rows += [(None, prose(r, ENGLISH, 60), "en", "site"), (None, "12 34", "en", "site"), (None, prose(r, ENGLISH, 9) + " " + item, "en", "site"), (3, item, "en", "site")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    known = language_id.keep_identified(docs)
    assert known.schema == docs.schema and sorted(map(tuple, known.collect()), key=str) == sorted((x for x in rows if x[1] != "12 34"), key=str)
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted((x for x in rows if item not in x[1]), key=str)


def test_classifier_on_held_out_labels(spark, data_root):
    scored = quality_classifier.scored_documents(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert all((crc32(str(x.doc_id).encode()) % 4 == 2) for x in rows)
    assert np.mean([x.predicted == x.quality for x in rows]) > 0.9
    empty = quality_classifier.QualityModel(np.zeros((0, 3)), np.zeros((0, 3)))
    assert [x.score for x in quality_classifier.score_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"), empty).collect()] == [0.5]


def test_pipeline_encodes_repeated_rows_once_and_rows_without_an_id(spark, scratch):
    r = random.Random(9)
    rows = [(i or None, prose(r, [w + str(r.randrange(50)) for w in ENGLISH * 9], 70), "en", "site") for i in range(12)]
    spark.createDataFrame(rows + rows[3:6] * 2, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, prose(r, GERMAN, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = [x.doc_id for x in corpus_pipeline.run(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted((x[0] for x in rows), key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pipeline_encodes_what_its_stages_keep(spark, data_root, folder):
    result = corpus_pipeline.run(spark, f"{data_root}/{folder}")
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert 0 < result.count() < docs.count()
    assert result.join(docs, "doc_id", "left_anti").count() == 0
