"""Encoding, scoring, page text and quality statistics."""

import base64
import math
import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from loanstar.llm.byte_pairs import SPLIT_PATTERN, decode_tokens, encode_tokens
from loanstar.llm.lattice_scores import Lattice, _by_length, score_documents
from loanstar.llm.main_text import Page, extract_main_text
from loanstar.llm.quality_rules import CORE, FEATURES, LEAST_SPREAD, judge_quality, robust_estimates, text_statistics
from loanstar.llm.vocabulary import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_tokens_are_those_of_the_public_library(spark, made_up_documents):
    odd = [(1000, "x" * 300 + " " * 40 + "\n\n12 don't 　é𝔘<|endoftext|>"), (1001, "  lead"), (None, "a")]
    docs = [*made_up_documents, *odd]
    with open(vocabulary_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = decode_tokens(encode_tokens(spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_tokens", F.lit("old")))).collect()
    assert len(got) == len(docs)
    for row in got:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode() and row.n_tokens == len(row.token_ids) // 4


def test_lattice_sums_over_all_segmentations():
    lattice = Lattice.load({b"a": 0, b"b": 1, b"ab": 2, b"ba": 3}, 1)
    weights = dict(zip([b"a", b"b", b"ab", b"ba"], np.exp(lattice.log_weights[:, 0])))

    def total(word):
        return 1.0 if not word else sum(w * total(word[len(p) :]) for p, w in weights.items() if word.startswith(p))

    for word in (b"a", b"abab", b"babba"):
        found = lattice.forward(np.frombuffer(word, np.uint8)[None, :])[0, 0]
        assert math.isclose(math.exp(found), total(word), rel_tol=1e-5)


def test_long_words_and_pieces_are_whole():
    pieces = [b" ", b"a", b"b", b"ab", b"bab", "日本".encode(), b"ab" * 15, *(bytes([c]) for c in sorted(set("日本語".encode())))]
    lattice = Lattice.load({p: i for i, p in enumerate(pieces)}, 2)
    weights = lattice.log_weights[:, 0]
    words = [b"ab" * 90, "日本語".encode() * 25, b"b" * 63, b"b" * 64, b"ab" * 31, b"a" * 500, b"bab" * 43]
    counts = np.array([[1, 0], [2, 1], [0, 3], [1, 0], [1, 0], [1, 1], [0, 2]])
    scores = np.zeros((len(words), 2))
    for at, table, lengths in _by_length(words):
        scores[at] = lattice.forward(table, lengths)
        used = lattice.expected_counts(table, counts[at], lengths)
        assert math.isclose(sum(used.sum(1) * [len(p) for p in pieces]), counts[at].sum(1) @ lengths, rel_tol=1e-3)
    for word, score in zip(words, scores):
        word, ways = b" " + word, [0.0]
        for end in range(1, len(word) + 1):
            ways.append(np.logaddexp.reduce([ways[end - len(p)] + w for p, w in zip(pieces, weights) if word[:end].endswith(p)]))
        assert np.allclose(score, ways[-1], rtol=1e-5)


def test_base_scores_and_held_out_texts(spark, made_up_documents):
    docs = spark.createDataFrame(made_up_documents, "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 7 == 2).collect()}
    counts, training = Counter(), 0
    tokens = {d: WORD.findall((t or "").lower()) + [None] for d, t in made_up_documents}
    for d, words in tokens.items():
        if d % 7 != 2:
            counts.update(words)
    n, v = sum(counts.values()), len(counts)
    for d, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        assert math.isclose(got[d].base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isfinite(got[d].score) and got[d].score < 0
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0
    assert all(r.n_known == 0 for r in score_documents(docs, F.lit(True)).collect())


def test_lattice_beats_word_counts_on_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    scores = score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.col("lang")).where("held_out")
    score, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


# A made-up page with everything that isn't part of the article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="home"><header>Head</header><nav><a href="/">Menu</a></nav>
<div class="cookie-notice">We use cookies</div><article class="post-%d"><h1>Big &amp; small</h1><div class="ad">Buy</div><p>First <b>bold</b><br>line
of   text that is long enough.<p>Second &eacute;.<script>var t="</p>";</script><ul><li>Item</ul><form><input>Name</form><!-- <p>no</p> -->
<section id="comments"><p>A reader writes a very long comment that has more text than the whole article around it, again and again.</p></section>
</article><aside>Side</aside><footer>Foot</footer></body></html>"""


def test_page_text(spark):
    rows = [(1, "http://a.example/1", PAGE % 1), (2, "http://a.example/2", PAGE % 2), (3, None, None), (4, "bad", ""), (5, "http://b.example", "plain <b>words")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Big & small\n\nFirst bold line of text that is long enough.\n\nSecond é.\n\nItem"
    assert got == {1: article, 2: article, 3: "", 4: "", 5: "plain words"}
    assert Page(PAGE % 1).best_path() == Page(PAGE % 2).best_path()


def _own_text(html):
    page = Page(html)
    return page.text_at(page.best_path())


def test_marked_layout_around_the_text_is_kept():
    # Made-up pages.
    long, reply = "A sentence of the article. " * 9, "<p>" + "What a reader has to say. " * 40 + "</p>"
    article = f"<article><h1>Title</h1><p>{long}</p><div class='share'>Share</div></article>"
    beside = f"<div class='sidebar'>Other things</div><section id='comments'><article class='comment'>{reply}</article></section>"
    related = f"<div class='related'><article><p>{long[:60]}</p></article></div>"
    expected = "Title\n\n" + long.strip()
    for page in (
        f"<div class='site has-sidebar'>{article}{beside}{related}</div>",
        f"<main><div class='content sticky-header'>{article}</div>{beside}</main>",
        f"<div class='post comments-open'>{article}{beside}</div>",
        f"<article><h1>Title</h1><div class='text share-links'><p>{long}</p><div class='ad'>Buy</div></div>{beside}</article>",
        f"<div class='page with-search'><h1>Title</h1><p>{long}</p>{beside}</div>{beside}",
    ):
        assert _own_text(f"<body class='has-header'><div class='cookie'>We use cookies</div>{page}</body>") == expected


def test_forms_headers_and_names_do_not_take_the_text_along():
    # Made-up pages.
    long = ("A sentence of the article. " * 9).strip()
    login = "<form><h2>Log in</h2><label>Your name and password, please</label></form>"
    article = f"<article><header><h1>Title</h1></header><p>{long}</p><section id='related-work'><h2>Related work</h2><p>{long}</p></section></article>"
    links = "<div class='related'>" + "".join(f"<p><a href='/{i}'>Another page</a> {long[:70]}</p>" for i in range(3)) + "</div>"
    expected = f"Title\n\n{long}\n\nRelated work\n\n{long}"
    for page in (
        f"<form action='/'><header><h1>Site</h1></header>{article}</form>",
        f"<header><h1>Site</h1>{login}</header>{article}{login}{links}",
        f"<main><form id='all'>{article}{links}</form></main>",
    ):
        assert _own_text(f"<body>{page}</body>") == expected
    assert _own_text(f"<body><form><div><h1>Title</h1><p>{long}</p></div></form></body>") == f"Title\n\n{long}"


def test_long_malformed_pages_take_little_time():
    start = time.perf_counter()
    for part in ("<a ", '<a "', "<a '\"", '<a ">', "<script ", "<!x", "</", "<div ", "<a b='<c>' ", "&lt", "<p>", "<!-- "):
        Page(part * (1_000_000 // len(part))).best_path()
    assert time.perf_counter() - start < 60
    assert _own_text('<p title="a > b <i>c</i>">Text <b>bold<p>more <x') == "Text bold\n\nmore <x"


def test_pages_with_odd_columns_and_rows(spark):
    # Made-up rows: repeated, without html or address, and with columns that have the operator's own names.
    html = "<p>" + "Some words. " * 9 + "</p>"
    rows = [(1, "http://a.example/", html), (1, "http://a.example/", html), (None, None, html), (2, "http://a.example/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'own' as text", "'own' as path", "'own' as host", "1 as n")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "url", "path", "host", "n", "text"]
    assert sorted(r.text for r in out.collect()) == ["", *["Some words. " * 8 + "Some words."] * 3]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_pages_without_an_article_keep_all_their_text(spark):
    # Made-up pages.
    long, short = "A sentence of the text. " * 20, "A few words before it."
    menu = "<div class='top'><a href='/'>Home</a> | <a href='/a'>About us</a> | <a href='/b'>More</a></div>"
    sources = "<ul><li><a href='/1'>One</a><li><a href='/2'>Two</a><li><a href='/3'>Three</a></ul>"
    assert _own_text(f"<body>{menu}<h1>Title</h1><div class='text'><p>{long}</p>{sources}</div></body>") == f"Title\n\n{long.strip()}\n\nOne\n\nTwo\n\nThree"
    assert _own_text(f"<body>{menu}<div><p>{short}</p><ul><li>{long}</ul></div></body>") == f"{short}\n\n{long.strip()}"
    sections = f"<body>{menu}<div class='a'><section class='x'>{short}</section><section class='y'>{long}</section></div></body>"
    pages = spark.createDataFrame([(i, "http://a.example/", sections) for i in range(3)], "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(pages).collect()} == {f"{short}\n\n{long.strip()}"}


def test_text_statistics_match_a_plain_count(spark, made_up_documents):
    more = [(1000, "a b c a b c\na b c a b c\n\n \n#x# | <y>"), (1001, "a b c b c"), (1002, "q w e r\tq w e")]
    got = {r.doc_id: r for r in text_statistics(spark.createDataFrame([*made_up_documents, *more], "doc_id long, text string")).collect()}
    for d, text in [*made_up_documents, *more]:
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        r = got[d]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


@pytest.mark.parametrize("tables", ["sf0.1"])
def test_quality_verdicts_agree_with_labels(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    verdicts = judge_quality(spark.read.parquet(os.path.join(folder, "documents.parquet"))).where("not base_failed")
    shares = {r.quality: r.kept for r in verdicts.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.05


def test_estimates_have_the_determinant_of_a_search_over_many_random_starts(spark):
    """Made-up statistics that hang together, a fifth of them in a far cluster."""
    rng = np.random.default_rng(4)
    mixing = rng.normal(size=(4, 4))
    x = np.concatenate([rng.normal(size=(800, 4)) @ mixing, rng.normal(size=(200, 4)) * 0.3 + [6, -6, 6, -6]])
    got = robust_estimates(spark.createDataFrame([("g", *map(float, row)) for row in x], ["__group", *FEATURES])).collect()[0]

    def fitted(rows):
        return rows.mean(0), np.cov(rows.T, bias=True) + np.diag(np.square(LEAST_SPREAD))

    best = np.inf
    for _ in range(200):
        mean, cov = fitted(x[rng.choice(len(x), 6, replace=False)])
        for _ in range(20):
            off = x - mean
            near = np.argsort(np.einsum("ij,ij->i", off @ np.linalg.inv(cov), off))[: int(CORE * len(x))]
            mean, cov = fitted(x[near])
        best = min(best, np.linalg.det(cov))
    found = np.prod([got[f"l{i}{i}"] for i in range(4)]) ** 2
    assert found < 1.1 * best
    assert np.abs([got[f"m{i}"] for i in range(4)]).max() < 0.5  # the cluster has no part in it


def test_quality_of_few_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, None, "s"), (1, text, None, "s"), (None, None, "en", None)], "doc_id long, text string, lang string, source string")
    assert sorted((r.doc_id or 0, r.base_failed, r.kept) for r in judge_quality(docs).collect()) == [(0, True, False), (1, False, True), (1, False, True)]
    assert judge_quality(docs.limit(0)).count() == 0


def test_small_sources_are_judged_by_their_whole_language(spark):
    # Made-up texts: ordinary ones, ones full of signs, and ones too short to pass.
    plain, signs = " ".join(f"w{i}" for i in range(60)), " ".join(f"#{i}%&" for i in range(60))
    rows = [(i, plain, "en", "large") for i in range(320)]
    rows += [(1000 + i, signs, "en", "small") for i in range(20)] + [(1100, plain, "en", "small")]
    rows += [(2000 + i, "short", "en", "small") for i in range(320)]
    rows += [(3000, signs, None, "large"), (3001, plain, None, None), (3002, signs, "xx", "alone")]
    verdicts = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in verdicts.where("kept").collect()} == {*range(320), 1100, 3001}


def test_encoder_and_its_pieces_are_kept_between_tasks_of_a_vocabulary():
    from types import SimpleNamespace

    from loanstar.llm.byte_pairs import _kept_coder

    ranks = SimpleNamespace(value={bytes([b]): b for b in range(256)})
    coder = _kept_coder("one", ranks)
    coder.encode(["some words"])
    assert _kept_coder("one", ranks) is coder and " words" in coder.known
    assert _kept_coder("other", ranks) is not coder


def test_python_workers_keep_few_encoded_pieces_after_a_task(spark):
    from sys import getsizeof

    from loanstar.llm import byte_pairs

    def kept(batches):
        for coder in byte_pairs._coders.values():
            held = getsizeof(coder.known) + sum(getsizeof(piece) + getsizeof(ids) for piece, ids in coder.known.items())
            yield pa.RecordBatch.from_pydict({"held": [held]})

    # 300,000 different words, made up for the test.
    words = F.transform(F.sequence(F.col("id") * 1000, F.col("id") * 1000 + 999), lambda i: F.translate(F.hex(i + 1_000_000), "0123456789", "ghijklmnop"))
    docs = spark.range(0, 300, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    assert byte_pairs.encode_tokens(docs).agg(F.sum("n_tokens")).first()[0] > 300_000
    sizes = [r.held for r in spark.range(0, 16, 1, 16).mapInArrow(kept, "held long").collect()]
    assert sizes and max(sizes) < 25_000_000
