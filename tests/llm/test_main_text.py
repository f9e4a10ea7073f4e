import time

from centrifuge.llm import main_text
from centrifuge.llm.page_layouts import labelled_pages

STORY = "A long enough sentence about the matter at hand, which goes on for a while so that it counts as text."


def test_held_out_pages():
    model = main_text.train(labelled_pages(seed=1))
    right = total = 0
    for page in labelled_pages(copies=10, seed=99):
        elements, _ = main_text.read_page(page)
        pairs = [(e.label, p > 0.5) for e, p in zip(elements, model.probabilities(elements)) if e.words]
        right, total = right + sum(a == b for a, b in pairs), total + len(pairs)
    assert right / total > 0.97


def test_messages_equal_enumeration():
    model = main_text.train(labelled_pages())
    elements, _ = main_text.read_page("<div class=menu><p>a</p></div><article><p>b c d</p><aside>e</aside></article>")
    weight = [0.0] * len(elements)
    total = 0.0
    for states in range(2 ** len(elements)):
        state = [states >> i & 1 for i in range(len(elements))]
        p = model.first if state[0] else 1 - model.first
        for i, e in enumerate(elements):
            p *= main_text.math.exp(sum(model.evidence.get(x, 0.0) for x in main_text._evidence(e))) if state[i] else 1
            p *= model.follows[main_text._is_marked(e)][state[e.parent]][state[i]] if i else 1
        total += p
        weight = [w + p * s for w, s in zip(weight, state)]
    assert all(abs(w / total - q) < 1e-9 for w, q in zip(weight, model.probabilities(elements)))


def test_pages_of_many_kinds(spark):
    pages = [
        f"<nav><a href=/>Home</a></nav><article><h1>Tom &amp; Ann</h1><p>{STORY}<br>more <b>bo</b>ld<p>{STORY}</article><footer>&copy; x</footer>",
        f"<div class='sidebar'><p>{STORY}</p></div><div id=content><p>{STORY}</p><script>var a='</p>';</script><p>\n  spaced\tout </p></div>",
        f"<article><p>{STORY}</p></article><section class=comments><div class=comment><p>{STORY}</p></div></section>",
        None, "", "<", "<p>" * 3000, "</div></p>",
    ]
    frame = spark.createDataFrame([(i, "u", p, "x") for i, p in enumerate(pages)], "page_id bigint, url string, html string, text string")
    found = [r.text for r in sorted(main_text.extract_main_text(frame).collect(), key=lambda r: r.page_id)]
    assert found[:3] == [f"Tom & Ann {STORY} more bold {STORY}", f"{STORY} spaced out", STORY]
    assert found[3:5] == ["", ""] and found[6:] == ["", ""]
    assert main_text.extract_main_text(frame.limit(0)).count() == 0


def test_simple_pages_keep_their_text():
    model = main_text.train(labelled_pages())
    pages = {f"<html><body><p>{STORY}</p></body></html>": STORY, f"<p>{STORY}</p><p>{STORY}</p>": f"{STORY} {STORY}",
             f"<html><body>{STORY}</body></html>": STORY, STORY: STORY, "Two words": "Two words",
             f"<html><body><article><p>{STORY}</p></article><div id='disqus_thread'><p>{STORY}</p></div></body></html>": STORY}
    assert {page: main_text.main_text(page, model) for page in pages} == pages


def test_deep_pages_take_linear_time():
    model = main_text.train(labelled_pages())
    started = time.process_time()
    for before in ("", "<p><table>", "<ul><li><table>"):
        page = before + "<div>" * 200_000 + STORY + "</div>" * 200_000
        assert main_text.read_page(page)[0][-1].words == len(STORY.split())
        main_text.main_text(page, model)
    assert time.process_time() - started < 90
