"""Page text, personal data and quality: labelled pages, plain patterns and held-out accuracy."""

from __future__ import annotations

import random
import time

from vecsearch.llm import html_text, personal_data, quality
from vecsearch.llm.tagger import Tagger, example


def test_page_text(spark):
    # A made-up page with every kind of text that isn't the article.
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Menu</a></nav><div class=ad>Buy this now</div>"
            "<article><h1>Boats &amp;  tides</h1><p>The harbour\n was <b>qui</b>et.<br>Then it rained.<aside class='related'><p>Read this too</p></aside><p>A second part of it."
            "</article><section class='comments'><p>Thank you for this text</p></section><footer>&copy; paper</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<div"), (5, "u", "<p" * 3000)]
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in html_text.extract_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()}
    want = "Boats & tides\nThe harbour was quiet. Then it rained.\nA second part of it."
    assert got == {1: ("u", want, len(want)), 2: (None, "", 0), 3: ("u", "", 0), 4: ("u", "", 0), 5: ("u", "", 0)}


def test_long_box_does_not_cut_the_article():
    # Made-up pages: a box that outweighs the text before it, after it or both.
    box = "<aside class='related'><svg>" + "<path d='m0 0'/>" * 200 + "</svg><ul>" + "<li><a href='/x'>Another story to read today</a></li>" * 60 + "</ul></aside>"
    lead, long, end = "<h1>Boats</h1><p>A short lead.</p>", "<p>" + "The harbour was quiet. " * 30 + "</p>", "<p>A short end.</p>"
    weights = html_text.fit_weights(html_text.LABELLED_PAGES)
    for parts in ((lead, long), (long, end), (lead, end), (lead, long, end)):
        page = "<body><nav><a href='/'>Menu</a></nav><article>{}</article><footer>Paper</footer></body>"
        assert html_text.main_text(page.format(box.join(parts)), weights) == html_text.main_text(page.format("".join(parts)), weights) != ""


def test_stray_quotes_in_a_tag_take_no_text():
    # Made-up pages with quotes where attribute values neither begin nor end.
    weights = html_text.fit_weights(html_text.LABELLED_PAGES)
    text = "The boats don't leave today. It's the tide that won't turn."
    for tag in ("<img alt='Today's boats' src=x>", '<img alt="5" screen" src=x>', "<img src=it's>", "<br '>", "<img alt='a > b' src = \"c > d\"/>", "<img alt= >", "<img x=a='>"):
        assert html_text.main_text(f"<article><p>{tag}{text}</p><p title='x'>{text}</p></article>", weights) == f"{text}\n{text}"


def test_only_attributes_that_hide_do():
    # Made-up pages whose attribute values speak of hidden things, or that hide a part.
    weights = html_text.fit_weights(html_text.LABELLED_PAGES)
    page = "<article {}><p>The harbour <b {}>was</b> quiet.</p></article>"
    for shown in ('title="The hidden harbour"', "data-title='A hidden gem of the coast'", 'class="flex hidden md:block"', 'title="display: none"', "aria-hidden=false", "title='aria-hidden=true'"):
        assert html_text.main_text(page.format(shown, shown), weights) == "The harbour was quiet."
    for hides in ("hidden", "id=x hidden=''", "HIDDEN", 'aria-hidden="true"', "aria-hidden = true", "style='color: red; display : none'", "style=display:none"):
        assert html_text.main_text(page.format("", hides), weights) == "The harbour quiet."
        assert html_text.main_text(page.format(hides, ""), weights) == ""


def test_time_grows_with_the_page_however_deep_it_nests():
    # A made-up page: every element opens inside the one before, and closing tags match none.
    n = 60_000
    page = "<article>" + "<div>" * n + "<p>The harbour opens at noon.</p></section>" + "</span>" * n
    start = time.process_time()
    assert [text for _, _, text, *_ in html_text.read_page(page)[0]] == ["The harbour opens at noon."]
    assert time.process_time() - start < 20


def test_weights_generalise_to_a_page_left_out():
    pages = html_text.LABELLED_PAGES
    for i in (0, 2, 4):
        runs, _ = html_text.read_page(pages[i])
        want = "".join("".join(r[2] for r in runs if r[4] == {"data-main"}).split())
        got = html_text.main_text(pages[i], html_text.fit_weights(pages[:i] + pages[i + 1:]))
        assert "".join(got.split()) == want


def test_personal_data(spark, docs, no_docs):
    # Made-up addresses and numbers; the card numbers pass their checksum by design.
    text = "ask a.b@mail.example.com or 10.20.30.40, 999.1.1.1, card 4845168114407329, +1 (826) 555-4081 or (017) 555-7713 ok"
    rules, spans = personal_data.find_spans([text], Tagger.load())[0]
    assert [(k, text[a:b]) for a, k, b in rules] == [("email", "a.b@mail.example.com"), ("ip", "10.20.30.40"), ("card", "4845168114407329"), ("phone", "+1 (826) 555-4081")]
    assert [text[a:b] for a, _, b in spans if (a, _, b) not in rules] == ["(017) 555-7713"]
    assert personal_data.masked(text, spans) == "ask <email> or <ip>, 999.1.1.1, card <card>, <phone> or <phone> ok"
    assert {r.spans for r in personal_data.personal_data(docs).collect()} == {""}
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and sorted(masked.collect(), key=lambda r: r.doc_id) == sorted(docs.collect(), key=lambda r: r.doc_id)
    assert personal_data.personal_data(no_docs).count() == 0


def test_tagger_on_held_out_examples():
    r, tagger, hits, told, right = random.Random(99), Tagger.load(), 0, 0, 0
    examples = [example(r) for _ in range(400)]
    for (_, want), got in zip(examples, tagger.spans([t for t, _ in examples])):
        hits, told, right = hits + len({*want} & {*got}), told + len(got), right + len(want)
    assert hits > 0.9 * told and hits > 0.9 * right


def test_quality_on_held_out_documents(spark, sf001, docs, no_docs):
    table, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_ordinal(quality.rated_sample(table, labels.where("doc_id % 4 != 0")))
    assert list(model.thresholds) == sorted(model.thresholds)
    scored = quality.score_quality(table, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    clean = [r.kept for r in scored if r.quality == 1 and r.toxic == 0]
    poor = [r.kept for r in scored if r.quality == 0]
    assert sum(clean) > 0.9 * len(clean) and sum(poor) < 0.3 * len(poor)
    assert all(0 <= r.p_at_least_2 <= r.p_at_least_1 <= 1 for r in scored)
    assert quality.score_quality(docs, model, carry=("text",)).count() == docs.count()
    assert quality.score_quality(no_docs, model).count() == 0
