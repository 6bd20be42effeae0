"""Labelled example pages in common layouts, made from invented words, to train main-text extraction."""

from __future__ import annotations

import random

_SYLLABLES = "ba co di fu ga he ki lo mu na or pe qui ra su ta ve wi xo zu".split()

# Parts around the main text. {s} is a short phrase, {t} a sentence or more, {l} a few links.
_BEFORE = [
    "<nav><ul>{l}</ul></nav>", '<div class="menu"><ul>{l}</ul></div>', "<header><p>{s}</p>{l}</header>",
    '<div id="header"><h2>{s}</h2></div>', '<div class="notice"><p>{t}</p></div>', '<div class="cookie-banner"><p>{t}</p></div>',
    '<div class="ad">{t}</div>', '<div class="breadcrumb">{l}</div>', '<form action="/q"><label>{s}</label><input name="q"></form>']
_AFTER = [
    "<aside><h3>{s}</h3><p>{t}</p></aside>", '<div class="sidebar"><h3>{s}</h3><p>{t}</p><ul>{l}</ul></div>',
    '<section id="comments"><h3>{s}</h3><div class="comment"><p>{t}</p></div><div class="comment"><p>{t}</p></div></section>',
    '<div class="comments"><p>{t}</p><p>{t}</p></div>', '<div class="responses"><h3>{s}</h3><div class="response"><p>{t}</p></div></div>',
    '<div id="replies"><p>{t}</p><p>{t}</p></div>', '<div class="discussion"><ul><li>{t}</li><li>{t}</li></ul></div>',
    '<div class="subscribe-box"><p>{t}</p></div>', '<div class="signup"><h3>{s}</h3><p>{t}</p></div>',
    '<div class="related"><h3>{s}</h3><ul>{l}</ul></div>',
    '<div class="newsletter"><form><p>{t}</p><button>{s}</button></form></div>', '<div class="advert"><p>{t}</p></div>',
    '<div class="share">{l}</div>', "<footer>&copy; {s} &middot; {t}</footer>", '<div id="footer"><p>{t}</p>{l}</div>']
_INSIDE = ['<div class="ad">{t}</div>', '<aside class="promo"><p>{t}</p></aside>', '<div class="share">{l}</div>', "<form><p>{t}</p></form>"]
_WRAPPERS = [
    ("<article {m}>", "</article>"), ("<main {m}>", "</main>"), ('<div id="content" {m}>', "</div>"), ('<div class="post-body" {m}>', "</div>"),
    ('<main><article class="entry" {m}>', "</article></main>"), ('<div class="article-text" {m}>', "</div>"), ("<section {m}>", "</section>"),
    ("<div {m}>", "</div>"), ('<div class="text" {m}>', "</div>")]
_MAIN = ["<p>{t}</p>"] * 8 + ["<h2>{s}</h2>", "<p><b>{s}<br><p>{t}</p>", "<ul><li>{s}</li><li>{t}</li></ul>", "<blockquote>{t}</blockquote>",
                             "<p>{s}</p>", "<pre>{t}</pre>", "<table><tr><td>{s}</td><td>{t}</td></tr></table>"]


def example_pages(n: int = 300, seed: int = 5) -> list[str]:
    """Pages whose main text lies in elements marked data-main="1"."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices(_SYLLABLES, k=rnd.randint(1, 4)))

    def fill(part: str) -> str:
        out = part
        while "{s}" in out:
            out = out.replace("{s}", " ".join(word() for _ in range(rnd.randint(1, 8))).capitalize(), 1)
        while "{t}" in out:
            sentences = [" ".join(word() for _ in range(rnd.randint(1, 25))).capitalize() + "." for _ in range(rnd.choice((1, 1, 2, 4, 9)))]
            out = out.replace("{t}", " ".join(sentences), 1)
        while "{l}" in out:
            out = out.replace("{l}", "".join(f'<li><a href="/{word()}">{word()}</a></li>' for _ in range(rnd.randint(2, 7))), 1)
        return out

    pages = []
    for _ in range(n):
        opening, closing = rnd.choice(_WRAPPERS)
        main = [f"<h1>{fill('{s}')}</h1>", *[fill(rnd.choice(_MAIN)) for _ in range(rnd.randint(1, 12))]]
        if rnd.random() < 0.1:  # all text in the wrapper itself
            main = ["<br><br>".join(fill("{t}") for _ in range(rnd.randint(1, 6)))]
        if rnd.random() < 0.3:
            part = fill(rnd.choice(_INSIDE))
            main.insert(rnd.randint(1, len(main)), part.replace(">", ' data-main="0">', 1))
        pages.append("<html><body>" + "".join(fill(p) for p in rnd.sample(_BEFORE, rnd.randint(1, 4)))
                     + opening.format(m='data-main="1"') + "".join(main) + closing
                     + "".join(fill(p) for p in rnd.sample(_AFTER, rnd.randint(1, 5))) + "</body></html>")
    return pages
