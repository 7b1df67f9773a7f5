"""Labelled example pages for the main-text model.

Pages are put together from common parts of web pages.  An element with the
attribute ``data-main`` holds main text and one with ``data-rest`` anything
else, as in pages labelled by hand; the words stand for text of any language.
"""

from __future__ import annotations

import numpy as np

_ARTICLE = ['<article{c}>{t}</article>', '<main{c}>{t}</main>', '<div class="content{x}"{c}>{t}</div>', '<div id="article-body"{c}>{t}</div>',
            '<main><article class="post entry{x}"{c}>{t}</article></main>', '<section class="story text"{c}>{t}</section>', '<div{c}>{t}</div>']
_BEFORE = ['<header><h1>{s}</h1><p>{s}</p></header>', '<nav><ul>{l}</ul></nav>', '<div class="nav menu"><ul>{l}</ul></div>', '<div id="header" class="banner top">{a}</div>',
           '<div class="cookie notice consent"><p>{m}</p><button>{s}</button></div>', '<div class="ad ads advert">{m}</div>', '<div class="breadcrumb">{a}</div>',
           '<div role="alert" class="notice message banner"><p>{m}</p></div>', '<form class="search"><label>{s}</label><button>{s}</button></form>']
_AFTER = ['<footer><p>{m}</p></footer>', '<aside class="sidebar"><h2>{s}</h2><p>{m}</p><ul>{l}</ul></aside>', '<div class="sidebar widget related"><h3>{s}</h3>{a}</div>',
          '<section class="comments" id="comments"><h2>{s}</h2><div class="comment"><p>{m}</p></div><div class="comment reply"><p>{m}</p></div></section>',
          '<form class="subscribe newsletter"><p>{m}</p><label>{s}</label></form>', '<div class="share social">{a}</div>', '<div class="footer copyright legal">{m}</div>',
          '<div class="promo sponsored advertisement"><p>{m}</p></div>', '<div class="popup modal privacy cookies"><p>{m}</p></div>', '<ol class="comment-list discussion"><li><p>{m}</p></li><li>{m}</li></ol>']


def labelled_pages(n: int = 500, seed: int = 5) -> list[str]:
    """``n`` pages; the same for the same seed."""
    rng = np.random.default_rng(seed)
    words = lambda most: " ".join("w" * int(k) for k in rng.integers(1, 9, rng.integers(1, most + 1))) + ("." if rng.random() < 0.7 else "")
    links = lambda tag: "".join(f"<{tag}><a href='/'>{words(3)}</a></{tag}>" for _ in range(rng.integers(2, 8)))

    def part(options: list[str]) -> str:
        made = options[rng.integers(len(options))].format(s=words(5), m=words(30), l=links("li"), a=links("span"))
        return made.replace(">", " data-rest>", 1)

    def body() -> str:
        blocks = [f"<h1>{words(10)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.integers(1, 9)):
            kind = rng.random()
            if kind < 0.08:
                blocks.append(part(_BEFORE[4:] + _AFTER[1:]))
            elif kind < 0.16:
                blocks.append("<ul>" + "".join(f"<li>{words(12)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.24:
                blocks.append(f"<h2>{words(6)}</h2>")
            elif kind < 0.30:
                blocks.append(f"<table><tr><td>{words(4)}</td><td>{words(4)}</td></tr></table>")
            elif kind < 0.36:
                blocks.append(f"<blockquote><p>{words(30)}</p></blockquote>")
            else:
                blocks.append(f"<p>{words(int(rng.choice([4, 20, 90])))}</p>")
        return "".join(blocks)

    pages = []
    for _ in range(n):
        main = _ARTICLE[rng.integers(len(_ARTICLE))].format(c=" data-main", t=body(), x=rng.choice(["", " main", " page"]))
        before, after = ("".join(part(kinds) for _ in range(rng.integers(1, 4))) for kinds in (_BEFORE, _AFTER))
        inner = before + main + after
        pages.append(f"<html><body>{f'<div class=wrapper>{inner}</div>' if rng.random() < 0.4 else inner}</body></html>")
    return pages
