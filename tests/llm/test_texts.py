"""Languages, URLs, pages, pieces, quality and benchmark items. All texts are made up for the test."""

from __future__ import annotations

import os
import re
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsflow.llm import queries
from claimsflow.llm.decontamination import drop_leaks, find_leaks
from claimsflow.llm.html_text import main_text
from claimsflow.llm.language_id import BUCKETS as LANGUAGE_BUCKETS
from claimsflow.llm.language_id import SCRIPT_IDS, LanguageModel, _viterbi, find_words, label_texts
from claimsflow.llm.pieces import decode_texts, encode_texts, load_pieces
from claimsflow.llm.quality_model import BUCKETS, RULES, QualityModel, draw_texts, keep_good, score_quality
from claimsflow.llm.url_filter import GlobAutomaton, SiteRule, filter_urls


def test_languages_of_held_out_documents(spark, sf001, odd):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.language_labels(spark, sf001).where("held_out").join(labels, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 0
    blank = spark.read.parquet(f"{odd}/documents.parquet").where("text is null").count()
    assert queries.language_labels(spark, odd).where("lang_pred = 'und' and score = 0").count() >= blank


def best_labels(scores, penalty):
    """The labels of the best path, by trying all of them."""
    def value(path):
        return sum(s[x] for s, x in zip(scores, path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
    return max(product(range(len(scores[0])), repeat=len(scores)), key=value)


def test_spans_are_the_best_of_all_labellings():
    rnd = np.random.default_rng(5)
    sizes = [1, 6, 0, 4, 5]
    scores = rnd.normal(size=(sum(sizes), 3))
    begins = np.concatenate(([0], np.cumsum(sizes)))
    found = _viterbi(scores, begins, 1.0)
    for a, b in zip(begins, begins[1:]):
        assert a == b or tuple(found[a:b]) == best_labels(scores[a:b], 1.0)


def test_letters_scripts_and_many_languages():
    # Language i knows only the trigrams of its own word; all use the Latin script.
    words = ["".join("abcdefghij"[int(d)] for d in f"{i:03}") * 2 for i in range(300)]
    scores = np.full((LANGUAGE_BUCKETS, 300), -20, np.float32)
    for i, word in enumerate(words):
        scores[find_words([word]).buckets, i] = -1
    scripts = np.zeros((256, 300), bool)
    scripts[SCRIPT_IDS["latin"]] = True
    model = LanguageModel([f"l{i:03}" for i in range(300)], scores, scripts)
    texts = [words[280], words[7], "\u2764\ufe0f", "1\ufe0f\u20e3 2", "", "\u0301", "\u03b1\u03b2", "e\u0301"]
    found = label_texts(texts, model, 12.0)
    assert found["lang_pred"].to_pylist()[:6] == ["l280", "l007", *["und"] * 4]
    assert found["score"].to_pylist() == [1, 1, 0, 0, 0, 0, 0, 1]
    assert found["lang_pred"][6].as_py() == "l000"


def test_globs_match_like_regular_expressions():
    globs = ["*.net/**", "*a?c*", "**", ".x" + "y" * 70 + "*", "/*/b"]
    texts = [".a.net/b", ".net.org/", "/abc", "aac", "", ".x" + "y" * 70, "/a/b", "/a/c/b", ".é.net/"]
    wanted = [[bool(re.fullmatch(re.escape(g).replace(r"\*\*", "(?s:.*)").replace(r"\*", "[^/]*").replace(r"\?", "[^/]"), t))
               for g in globs] for t in texts]
    assert GlobAutomaton(globs).matches(texts).tolist() == wanted


def test_url_verdicts(spark):
    rules = [SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/")]
    urls = ["http://A.Example.net/en/1?q", "http://x.net/a.example.net/en/", "notexample.net/en/", None, "http://net"]
    got = filter_urls(spark.createDataFrame([(u, 1) for u in urls], "url string, rule int"), rules).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("x.net", "/a.example.net/en/", "net/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("net", "", None, "allow")]


def test_words_of_hosts_are_matched_whole():
    found = GlobAutomaton(queries.host_word_globs(("pills", "link-farm"))).matches(
        [".oil-spills.org/", ".cheap-pills.org/a", ".pills/", ".www.link-farm.net/", ".a.org/pills.html", ".pillsbury.com/"])
    assert found.any(axis=1).tolist() == [False, True, True, True, False, False]


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<p>", ""), ("a &lt; b", "a < b"),
    ("<nav><a href=x>Home</a></nav><article><h1>T</h1><p>One <b>tw</b>o<br>three<p>4</article><footer>f</footer>",
     "T One two three 4"),
    ("<article><p>Text<form>mail</form><div class='user-comments'>nice</div></article>", "Text"),
    ("<script>if(a<b){'</p>'}</script><main><p>x</p></main>", "x"),
    ("<main><div style='overflow:hidden'>One</div><p title='a hidden class=ad'>two<p hidden>three</main>", "One two"),
    ("<div class='content has-sidebar'><p>All of the text</p></div>", "All of the text"),
    ("<div id=sidebar><p>All of the text</p></div><p class=ad>Buy</p>", "All of the text"),
    ("<div class=ad>Buy this and more of it</div><article><p>Short</p></article>", "Short"),
    ("<main><p>One<b><p>two<ul><li>three<p>four<li>five</ul><div class='with-no-ads'>six</div></main>",
     "One two three four five six"),
    ("<article><header><h1>Site</h1></header><p>Text</p></article>", "Text"),
    ("<main><a title='it's'>One</a><p>two</p></main>", "One two"),
    ("<main><h2 id='related-work'>Related work</h2><h2 class=related>More</h2><p>Text of it</p></main>",
     "Related work More Text of it"),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("name", ["comment-body", "comment_list", "reader-comments", "sidebar-left", "top-banner"])
def test_parts_are_known_by_a_word_of_their_class(name):
    page = f"<article><p>All of the text is here</p><div class='x {name}'>Nice</div></article>"
    assert main_text(page) == "All of the text is here"
    assert main_text(page.replace(name, f"has-{name}")) == "All of the text is here Nice"


def test_deep_and_unclosed_markup_takes_linear_time():
    begin = time.monotonic()
    assert main_text("<div>" * 10_000 + "deep" + "</div>" * 10_000) == "deep"
    assert main_text("<p>a</p>" + "<div><p>much longer text of the page</p>" * 10_000).endswith("text of the page")
    assert main_text("<b>" * 30_000 + "<div>x</div>" * 30_000 + "</i>" * 30_000).count("x") == 30_000
    assert time.monotonic() - begin < 20


def test_density_chooses_the_part_where_no_tag_names_it():
    menu = "<div>" + "".join(f"<span><a href=/{i}>Topic {i}</a></span>" for i in range(40)) + "</div>"
    prose = "".join(f"<p>Paragraph {i} of the story, with enough words to be read as prose.</p>" for i in range(6))
    links = "<div><ul>" + "".join(f"<li><a href=/{i}>More {i}</a></li>" for i in range(20)) + "</ul></div>"
    found = main_text(f"<body>{menu}<div><div>{prose}</div></div>{links}</body>")
    assert found == " ".join(f"Paragraph {i} of the story, with enough words to be read as prose." for i in range(6))


def test_text_split_over_articles_is_kept():
    parts = [f"<article><h2>Part {i}</h2>" + f"<p>Sentence of part {i}, as long as the others.</p>" * 4 + "</article>" for i in range(3)]
    teaser = "<div><article><a href=x>Read more about something else</a></article></div>"
    found = main_text(f"<body><div>{parts[0]}</div><p>Between</p>{parts[1]}{parts[2]}{teaser}</body>")
    assert found == " ".join(f"Part {i}" + f" Sentence of part {i}, as long as the others." * 4 for i in range(3))


def test_pieces_restore_texts_and_score_best():
    model = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello world", "  a  b\n\n x▁y 日本語 \U0001F600 ", "", "the" * 50, "\t\x00"]
    tokens = encode_texts(texts, model)
    assert [t.decode() for t in decode_texts(tokens, model).to_pylist()] == texts
    value = {s.decode(): model.scores[i] for i, s in enumerate(model.spelled.to_pylist()) if i > 258}
    for word in ("international", "unbelievable"):
        best = [0.0]
        for end in range(1, len(word) + 2):
            best.append(max(best[k] + value.get((" " + word)[k:end], -np.inf) for k in range(end)))
        assert sum(model.scores[encode_texts([word], model)[0].as_py()]) == pytest.approx(best[-1])


def test_quality_agrees_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = queries.quality_scores(spark, sf001).join(labels, "doc_id")
    right = found.where(F.col("kept") == (F.col("quality") == 1)).count()
    assert right >= 0.95 * found.count() > 0


def test_a_frequent_text_is_one_example_of_its_weight(spark):
    text = F.when(F.col("id") % 3 == 0, "the same words").otherwise(F.concat(F.lit("text "), F.col("id")))
    found = draw_texts(spark.range(30_000).withColumn("text", text), 0.05).collect()
    copies = {r.text: r.copies for r in found}
    assert len(copies) == len(found) and 850 < len(found) < 1150
    assert 400 < copies.pop("the same words") < 600 and set(copies.values()) == {1}


def test_insults_and_threats_are_toxic_and_dropped(spark):
    # The insults and threats are made up for the test.
    calm = "The committee met on Monday and agreed on the budget for the new bridge. "
    texts = {"You are a pathetic idiot.": True, "So eine Frechheit, du ARSCHLÖCHER!": True, "“Moron”—he wrote": True,
             "One day I will kill\nyou": True, calm: False, calm * 30 + "Someone shouted idiot.": False,
             "Take out the trash on Friday.": False, "The idiotproof kill switch; you know": False, "": False}
    docs = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "doc_id int, text string").coalesce(1)
    even = QualityModel(np.zeros(BUCKETS + len(RULES) + 1), np.ones(len(RULES)), 1.0)
    found = {r.key: r for r in score_quality(docs, even, F.col("doc_id")).collect()}
    assert [found[i].toxic for i in range(len(found))] == [*texts.values(), False]
    assert all(found[i].kept for i in range(len(texts) - 1))
    assert [r.doc_id for r in keep_good(docs, even).collect()] == [4, 5, 6, 7]


def test_benchmark_items_are_found(spark):
    item = " ".join(f"word{i}" for i in range(30))
    docs = [(1, f"before {item} after"), (2, item.upper().replace("WORD0 ", "X ")), (3, " ".join(reversed(item.split()))),
            (4, None), (5, ""), (6, " ".join(item.split()[:12]) + " and more of other things")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id bigint, text string")
    found = {r.doc_id: r for r in find_leaks(frame, items).collect()}
    assert set(found) == {1, 2} and (found[1].item_id, found[1].similarity, found[1].start, found[1].n_words) == (7, 1.0, 1, 30)
    assert sorted(r.doc_id for r in drop_leaks(frame, items).collect()) == [3, 4, 5, 6]
    assert find_leaks(frame, items.limit(0)).count() == 0
