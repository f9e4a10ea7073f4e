"""Labelled web pages for training the main-text model: invented layouts filled with invented text.

``data-main`` marks the element that holds the article, ``data-skip`` an element inside it that
does not belong to the article.  ``{p}`` stands for a paragraph, ``{s}`` for a few words.
"""

from __future__ import annotations

import random
import re

_MENU = "".join('<li><a href="/{s}">{s}</a></li>' for _ in range(5))
_COMMENTS = '<div class="comment"><p>{p}</p><a href="#">{s}</a></div>' * 3

LAYOUTS = (
    f'<body><nav><ul>{_MENU}</ul></nav><div class="ad">{{s}} {{s}}</div><article data-main="1"><h1>{{s}}</h1><p>{{p}}</p><p>{{s}}</p>'
    f'<p>{{p}}</p></article><footer>{{s}} {{s}} {{s}}</footer></body>',
    f'<body><header><a href="/">{{s}}</a><nav>{_MENU}</nav></header><main data-main="1"><h1>{{s}}</h1><p>{{p}}</p><h2>{{s}}</h2><p>{{p}}</p>'
    f'<ul><li>{{s}}</li><li>{{p}}</li></ul></main><aside><h3>{{s}}</h3><ul>{_MENU}</ul><p>{{p}}</p></aside><footer><p>{{p}}</p></footer></body>',
    f'<body><div id="header"><div class="logo">{{s}}</div><ul class="menu">{_MENU}</ul></div><div id="content" data-main="1"><h1>{{s}}</h1>'
    f'<div class="text"><p>{{p}}</p><p>{{p}}</p><blockquote>{{p}}</blockquote></div></div><div id="sidebar"><p>{{p}}</p><ul>{_MENU}</ul></div>'
    f'<div id="footer">{{p}}</div></body>',
    f'<body><div class="cookie-notice"><p>{{p}}</p><button>{{s}}</button></div><div class="wrapper"><div class="post" data-main="1"><h2>{{s}}</h2>'
    f'<div class="post-body"><p>{{p}}</p><p>{{s}}</p><div class="advert" data-skip="1"><p>{{p}}</p></div><p>{{p}}</p></div></div>'
    f'<section class="comments" id="comments"><h3>{{s}}</h3>{_COMMENTS}</section></div></body>',
    f'<body><div class="banner notice">{{p}}</div><article data-main="1"><h1>{{s}}</h1><p>{{p}}</p><aside data-skip="1"><p>{{p}}</p></aside><p>{{p}}</p>'
    f'<table><tr><td>{{s}}</td><td>{{s}}</td></tr></table><form class="newsletter" data-skip="1"><p>{{p}}</p><label>{{s}}</label></form></article>'
    f'<div class="related promo"><h3>{{s}}</h3><ul>{_MENU}</ul></div><footer>{{s}}</footer></body>',
    f'<body><form class="search" action="/"><p>{{s}}</p></form><div class="breadcrumb"><a href="/">{{s}}</a></div><div class="entry-content" data-main="1">'
    f'<p>{{p}}</p><h3>{{s}}</h3><p>{{p}}</p><pre>{{s}}</pre></div><div class="sidebar widget"><p>{{p}}</p><p>{{p}}</p></div>'
    f'<ol class="commentlist reader-comments"><li><p>{{p}}</p></li><li><p>{{p}}</p></li></ol><div class="footer copyright">{{s}}</div></body>',
    f'<body><header><h1>{{s}}</h1><p>{{p}}</p></header><section class="story article-body" data-main="1"><h2>{{s}}</h2><p>{{p}}</p><p>{{p}}</p>'
    f'<figure><figcaption>{{s}}</figcaption></figure><dl><dt>{{s}}</dt><dd>{{p}}</dd></dl></section><div class="sponsored ads"><p>{{p}}</p></div>'
    f'<div class="share social"><a href="#">{{s}}</a><a href="#">{{s}}</a></div><div role="contentinfo">{{p}}</div></body>',
    f'<body><div class="alert consent-banner" role="alert"><p>{{p}}</p></div><div role="navigation">{_MENU}</div><div role="main" class="main" data-main="1">'
    f'<h1>{{s}}</h1><div><p>{{p}}</p></div><div><p>{{p}}</p></div></div><div role="complementary"><p>{{p}}</p></div>'
    f'<div class="discussion replies">{_COMMENTS}</div><form class="login subscribe"><p>{{p}}</p></form></body>',
    f'<body><header class="masthead"><h1>{{s}}</h1><p>{{s}}</p></header><article data-main="1"><h2>{{s}}</h2><p>{{p}}</p><p>{{p}}</p></article>'
    f'<section id="comments">{_COMMENTS}</section><footer><p>{{s}}</p></footer></body>',
    f'<body><header><h1>{{s}}</h1><p>{{p}}</p><div>{{s}}</div></header><div class="page"><main data-main="1"><p>{{p}}</p><p>{{p}}</p></main></div>'
    f'<footer><div>{{p}}</div></footer></body>',
    '<body data-main="1"><h1>{s}</h1><p>{p}</p><p>{p}</p><p>{s}</p></body>',
    '<html data-main="1"><head><title>{s}</title></head><body><p>{p}</p></body></html>',
    '<html data-main="1"><body><h1>{s}</h1><div>{p}</div></body></html>',
    '<html data-main="1"><body>{p}</body></html>',
    '<p data-main="1">{p}</p><p data-main="1">{p}</p>',
    '{p}',
    '{s}',
    f'<html><body><article data-main="1"><p>{{p}}</p><p>{{p}}</p></article><div id="disqus_thread"><p>{{p}}</p></div></body></html>',
    f'<body><article data-main="1"><header data-skip="1"><p>{{s}}</p></header><h1>{{s}}</h1><p>{{p}}</p><section><h2>{{s}}</h2><p>{{p}}</p></section>'
    f'<footer data-skip="1"><p>{{s}}</p></footer><section class="comments" data-skip="1">{_COMMENTS}</section></article><nav>{_MENU}</nav></body>',
)


def labelled_pages(copies: int = 6, seed: int = 1) -> list[str]:
    """Every layout ``copies`` times, each time with other text and other numbers of words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeiounrstlmd") for _ in range(rng.randint(2, 8)))
    text = {"{s}": lambda: " ".join(word() for _ in range(rng.randint(1, 5))),
            "{p}": lambda: " ".join(word() for _ in range(rng.choice((4, 12, 30, 80, 200)))) + "."}
    return [re.sub(r"\{[sp]\}", lambda m: text[m[0]](), layout) for layout in LAYOUTS for _ in range(copies)]
