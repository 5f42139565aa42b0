"""Page texts, benchmark passages, quality rules and shards on small made-up rows."""

from __future__ import annotations

from collections import Counter

from nextword.llm.decontamination import find_benchmark_passages
from nextword.llm.main_text import extract_main_text, main_text
from nextword.llm.quality_rules import apply_quality_rules
from nextword.llm.sharding import assign_shards

LONG = "A sentence of the article, with commas, that goes on for a while. And another one follows it."


def test_article_of_differently_built_pages():
    boxes = f"<nav><a href='/'>Home</a></nav><div class='cookie-notice'>{LONG}</div><aside>{LONG}</aside>"
    comments = f"<section id=comments><article><p>{LONG} Nice!</p></article></section>"
    article = f"<h1>Title</h1><p>{LONG}<p>Short &amp; <b>bo</b>ld.<br>Next\n line"
    expected = f"Title\n{LONG}\nShort & bold. Next line"
    tail = "<form><input>Send</form><script>if (a < b) '<p>no</p>'</script><footer>&copy; me</footer>"
    for start, end in (("<article>", "</article>"), ("<div class='post'>", "</div>"), ("<main><div>", "</div></main>")):
        page = f"<html><head><title>T</title><style>p{{}}</style></head><body>{boxes}{start}{article}{end}{comments}{tail}</body></html>"
        assert main_text(page) == expected


def test_path_ratios_choose_among_articles_and_keep_a_heading():
    teasers = "<article><h3>Other story</h3></article>" * 4
    story = f"<h1>Title</h1><p>{LONG}</p>"
    assert main_text(f"<body><article>{story}</article>{teasers}</body>") == f"Title\n{LONG}"
    assert main_text(f"<body><div><a href='/'>Home</a></div><div>{story}</div></body>") == f"Title\n{LONG}"


def test_article_tags_only_mark_borders():
    story = f"<h1><a href='/s'>Title</a></h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p>"
    links = "<ul><li><a href='/1'>Another story</a></li><li><a href='/2'>One more, also long, with marks.</a></li></ul><div><a href='/buy'>Buy now!</a></div>"
    expected = f"Title\n{LONG}\nShort.\n{LONG}"
    teasers = "<article><h3>Other story</h3><p>Read on.</p></article>" * 4
    assert main_text(f"<body><div>{story}</div><div>{teasers}</div></body>") == expected
    assert main_text(f"<body><div>{story}{teasers}</div></body>") == expected
    assert main_text(f"<body><article>{story}{links}</article></body>") == expected
    assert main_text(f"<body><p><a name='top'>{LONG}</p><p><a href='/x'>unclosed</p><p>{LONG}</p></body>") == f"{LONG}\nunclosed\n{LONG}"


def test_names_do_not_take_the_story():
    story = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p>Short.</p>"
    expected = f"Title\n{LONG}\n{LONG}\nShort."
    tiny = "<div>Tiny.</div>"
    for name in ("layout has-sidebar", "page-with-header", "post no-comments"):
        assert main_text(f"<body><div class='{name}'>{story}</div></body>") == expected
        assert main_text(f"<body><div class='{name}'>{story}</div>{tiny}</body>") == expected
    # A name that says nothing else is passed over only where nearly everything is inside; an advert there still goes.
    assert main_text(f"<body><div class='header'>{story}<div class='ad-box'><p>{LONG}</p></div></div>{tiny}</body>") == expected
    assert main_text(f"<body>{story}<div class='sidebar'><p>{LONG}</p></div></body>") == expected
    price, history = f"<p class='share-price'>{LONG} It fell.</p>", f"<div class='social-history'>{LONG} It was long.</div>"
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        found = main_text(f"<body>{start}{story}{price}{history}<div class='share-buttons'>Share, tweet.</div>{end}</body>")
        assert found == f"{expected}\n{LONG} It fell.\n{LONG} It was long."


def test_odd_pages(spark):
    assert [main_text(h) for h in (None, "", "plain  text", "<p>unclosed <!-- rest", "<div><div></p></div>x", "<script>only")] == ["", "", "plain text", "unclosed", "x", ""]
    assert main_text("<div>" * 5000 + "deep." + "</span>" * 5000) == "deep."
    pages = spark.createDataFrame([(1, "u", "<p>a.</p>", 5), (1, "u", "<p>a.</p>", 5), (None, None, None, None)], "page_id long, url string, html string, text int")
    assert Counter(tuple(r) for r in extract_main_text(pages).collect()) == {(1, "u", "a."): 2, (None, None, ""): 1}


def test_benchmark_passages_in_one_and_in_many_blocks(spark):
    words = [f"w{i}" for i in range(30)]
    items = [("a", " ".join(words[:12])), ("b", " ".join(words[5:20])), ("c", "short ITEM"), ("d", "..."), ("e", None), (None, "w1 w2"), ("c", "short item")]
    docs = [
        (1, " ".join(words), "x"), (2, "A short, item! " + " ".join(words[:9]), "x"), (3, " ".join(words[2:12]).upper(), "x"), (4, None, "x"), (5, "", "x"), (6, "w1 w2", "x"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string, items string")
    items = spark.createDataFrame(items, "item_id string, text string")
    expected = {1: (30, 20, ["a", "b"]), 2: (12, 2, ["c"]), 3: (10, 10, ["a"]), 4: (0, 0, []), 5: (0, 0, []), 6: (2, 0, [])}
    for block in (1_000_000, 100):
        found = find_benchmark_passages(docs, items, block_bytes=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    assert {r.n_hit for r in find_benchmark_passages(docs, items.limit(0)).collect()} == {0}


def test_documents_with_equal_or_no_ids_keep_their_rows(spark):
    items = spark.createDataFrame([("a", "one two three"), ("b", "four five six")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "one two three"), (1, "x four five six"), (None, "one two three"), (None, "nothing")], "doc_id long, text string")
    for block in (1_000_000, 50):
        found = find_benchmark_passages(docs, items, block_bytes=block).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, *r["items"]) for r in found) == Counter([(1, 3, 3, "a"), (1, 4, 3, "b"), (None, 3, 3, "a"), (None, 1, 0)])


def test_quality_rules(spark):
    good = "The cat sat on the mat, and it was a very good day for the cat."
    rows = [(1, good), (2, None), (3, " \n\t"), (4, "a b c d e x a b c d e y"), (5, "# | " * 20 + good), (6, "one\n\none\n" + good), (7, "word " * 12)]
    found = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, kept string")).collect()}
    assert [found[i].kept for i in range(1, 8)] == [True, False, False, False, False, False, False]
    assert (found[2].n_words, found[3].n_words, found[4].n_repeat_words, found[6].n_dup_lines, found[7].n_repeat_words) == (0, 0, 10, 1, 12)
    assert found[5].n_symbols == 40 and "symbols" in found[5].failed_rules


def test_shards_match_the_mixture(spark):
    sources = ["hot"] * 200 + ["b"] * 60 + [None] * 20 + ["c"]
    docs = spark.createDataFrame([(i, s, "x") for i, s in enumerate(sources)] + [(0, "hot", "x")], "doc_id long, source string, shard string")
    rows = assign_shards(docs, 10).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 282 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(10) for i in range(sizes[s])]
    for source, share in (("hot", 20.1), ("b", 6), (None, 2)):
        assert all(abs(sum(r.source == source and r.shard == s for r in rows) - share) <= 2 for s in range(10))
    assert Counter(rows) == Counter(assign_shards(docs, 10).collect())
    assert assign_shards(docs.limit(0), 10).collect() == []
