"""Language identification, toxicity and main-text extraction on small made-up texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm import language_mix, main_text, toxicity
from tessera.llm.frames import SCHEMAS

# Made-up sentences of two languages.
ENGLISH = "the weather is nice and the children play with their friends near the old river house"
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden nahe dem alten haus am fluss"


def documents(spark, texts, langs=None):
    rows = [(i, text, (langs or {}).get(i), None, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMAS["documents"])


def test_languages_and_their_shares(spark):
    model = language_mix.learn_languages(documents(spark, [ENGLISH, GERMAN, None], {0: "en", 1: "de", 2: "en"}))
    texts = ["the children play near the river", "die kinder spielen am fluss", f"{ENGLISH} {GERMAN}" * 20, "", None, "123 !?"]
    found = {r["doc_id"]: r for r in language_mix.identify_languages(documents(spark, texts), model).collect()}
    assert [found[i]["lang_pred"] for i in (0, 1, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert found[2]["lang_mix"].keys() == {"en", "de"} and abs(found[2]["score"] - 0.5) < 0.1
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_no_labels_means_unknown_language(spark):
    model = language_mix.learn_languages(documents(spark, [ENGLISH]))
    assert [r["lang_pred"] for r in language_mix.identify_languages(documents(spark, [ENGLISH]), model).collect()] == ["und"]


def test_toxic_texts_score_high(spark):
    # Made-up insults among ordinary words.
    texts = [f"{ENGLISH} number{i} " + ("you are a stupid idiot" if i % 4 == 0 else "what a fine day") for i in range(160)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(160)], SCHEMAS["labels"])
    model = toxicity.learn_toxicity(docs.where("doc_id < 120"), labels)
    odd = documents(spark, ["you stupid idiot", "a fine day", "", None]).withColumn("toxicity", F.lit("old"))
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(odd, model).collect()}
    assert score[0] >= 0.3 and max(score[1], score[2], score[3]) < 0.3
    held = toxicity.score_toxicity(docs.where("doc_id >= 120"), model).collect()
    assert all((r["toxicity"] >= 0.3) == (r["doc_id"] % 4 == 0) for r in held)


def test_toxicity_without_labels_is_zero(spark):
    docs = documents(spark, [ENGLISH])
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], SCHEMAS["labels"]))
    assert [r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()] == [0.0]


# A made-up page with the kinds of elements that surround an article.
PAGE = (
    '<html><head><title>t</title><script>var a = "</p><p>no";</script></head><body><header><h1>Site</h1></header>'
    '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this page all of the time</div>'
    '<article><header><h1>One</h1></header><p>Hello <b>wor</b>ld &amp; all\n friends.</p><aside>See also</aside>'
    '<form>Sign up</form><p>Bye.</p></article><section id="comments"><p>I liked it very much indeed so much</p></section>'
    "<footer>Imprint</footer></body></html>"
)


def test_main_text_leaves_out_what_surrounds_it(spark):
    pages = spark.createDataFrame([(0, "u", PAGE), (1, "u", None), (2, None, ""), (3, "u", "plain")], SCHEMAS["pages"])
    found = main_text.extract_main_text(pages, main_text.learn_weights(pages)).collect()
    assert [r["text"] for r in sorted(found)] == ["One Hello world & all friends. Bye.", "", "", "plain"]


def test_main_text_keeps_articles_whose_classes_and_ids_hold_any_words():
    # Made-up pages and what their articles say.
    pages = {
        '<article class="post category-search tag-social has-sidebar"><p>A b c.</p></article>': "A b c.",
        '<div class="content-sidebar-wrap"><article id="post-comment-law"><p>A b c.</p></article></div>': "A b c.",
        '<div class="page has-sidebar"><p>A b c.</p></div>': "A b c.",
        '<article><h2 id="related-work">A</h2><p class="social-history">B c.</p></article>': "A B c.",
        '<article><p>A b<p class="ad">buy<p>C d</article>': "A b C d",
        '<article><ul><li>A b<li class="share">tell <b>all</b><li>C d</ul><p>E f</article>': "A b C d E f",
        '<article><pre><span class="token comment"># A</span> b</pre><ol class="comment-list"><li>x</ol></article>': "# A b",
        '<article><p>A b c d.</p></article><article class="comment" id="comment-7"><p>so true</p></article>': "A b c d.",
        '<main><article><p>A b c d.</p></article><div class="article-comments"><p>so true</p></div></main>': "A b c d.",
    }
    weights = main_text.TagWeights({tag: 0.02 for tag in ("article", "p", "li", "ul", "div")})
    assert {page: main_text.extract_text(page, weights) for page in pages} == pages


def test_main_text_ends_with_the_article_and_keeps_lists(spark):
    # Made-up pages and their texts: with one article, with two, without any, and labelled pages to learn from.
    words = "A b c d e f g h i j."
    other = " ".join(["other"] * 40)
    pages = {
        f"<body><article><p>{words}</p></article><div>{other}</div></body>": words,
        f"<body><div>{other}</div><article><p>{words}</p></article><p>{other}</p></body>": words,
        f"<body><article><p>{words}</p></article><div>x</div><article><p>{words}</p></article></body>": f"{words} {words}",
        "<h1>T</h1><p>One two three four five six.</p><ul><li>a<li>b<li>c<li>d</ul><p>End.</p>": "T One two three four five six. a b c d End.",
        f'<ul><li><a href="/">Home</a><li><a href="/b">Old news</a></ul><div><h2>T</h2><p>{words}</p><ol><li>x</ol></div>': f"T {words} x",
        f"<article></article><div><p>{words}</p></div>": words,
    }
    menu = "<nav><ul><li><a>Home</a><li><a>News</a></ul></nav><div>top</div>"
    learned = [(i, "u", f"<body>{menu}<article><p>{words}</p></article>{menu}</body>") for i in range(20)]
    weights = main_text.learn_weights(spark.createDataFrame(learned, SCHEMAS["pages"]))
    assert {page: main_text.extract_text(page, weights) for page in pages} == pages


def test_best_region_is_the_best_of_all():
    import itertools
    import random

    rnd = random.Random(3)
    for _ in range(200):
        scores = [rnd.randint(-3, 3) for _ in range(rnd.randint(0, 9))]
        best = max([0, *(sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2))])
        start, end = main_text.best_region(scores)
        assert sum(scores[start:end]) == best
