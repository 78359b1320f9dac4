"""Labelled sample pages for training the main-text extractor.

The pages are made up: common layouts of articles and of what surrounds them, filled
with random words.
"""

from __future__ import annotations

import random

SYLLABLES = "ta ne ri so lu ma ke di po va en ar il os un".split()
# Containers of articles, and of text around or within them that is not the article's.
ARTICLES = ("<article>{}</article>", '<main><article class="post">{}</article></main>', '<div id="content" class="main">{}</div>',
            '<div class="article-body">{}</div>', '<main role="main">{}</main>', '<section class="entry-content">{}</section>',
            '<div class="post-content story">{}</div>', "<article><section>{}</section></article>", '<div class="page-text">{}</div>')
MENUS = ('<nav><ul>{}</ul></nav>', '<div class="menu"><ul>{}</ul></div>', '<ul class="nav navbar">{}</ul>', '<div id="navigation">{}</div>',
         '<ol class="breadcrumb">{}</ol>', '<div role="navigation"><ul>{}</ul></div>')
HEADERS = ("<header>{}</header>", '<div id="header" class="site-header">{}</div>', '<div class="masthead banner">{}</div>', '<div class="topbar">{}</div>')
FOOTERS = ("<footer>{}</footer>", '<div id="footer">{}</div>', '<div class="site-footer copyright">{}</div>', '<div role="contentinfo">{}</div>')
SIDES = ("<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div id="sidebar" class="widget">{}</div>', '<div class="related links">{}</div>',
         '<div role="complementary">{}</div>', '<div class="recommended more">{}</div>')
NOTICES = ('<div class="cookie-notice">{}</div>', '<div id="cookie-consent" role="dialog">{}</div>', '<div class="notice alert">{}</div>',
           '<div class="newsletter subscribe">{}</div>', '<div class="popup modal overlay">{}</div>', '<div class="gdpr privacy">{}</div>',
           '<div class="share social">{}</div>', '<div class="warning message" role="alert">{}</div>')
ADVERTS = ('<div class="ad">{}</div>', '<div class="ads advert">{}</div>', '<div class="sponsored promo">{}</div>', '<aside class="ad">{}</aside>',
           '<div id="banner-ad">{}</div>', '<p class="advertisement">{}</p>', '<section class="promotion sponsor">{}</section>')
COMMENTS = ('<section class="comments">{}</section>', '<div id="comments"><div class="comment">{}</div></div>', '<ul class="comment-list">{}</ul>',
            '<div class="responses reply">{}</div>', '<section id="discussion">{}</section>')
FORMS = ("<form>{}<input name=q><button>{}</button></form>", '<form class="search"><label>{}</label><select><option>{}</option></select></form>')


def sample_pages(count: int = 500, seed: int = 3) -> list[tuple[str, list[str]]]:
    """``count`` pages, each with the texts of the blocks that are main text."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))).capitalize()

    def some(kinds: tuple[str, ...], share: float) -> str:
        """Text of any length that is not the article's, in one of the containers, on a share of pages."""
        if rng.random() > share:
            return ""
        inner = [rng.choice(("<p>{}.</p>", "{}", "<h3>{}</h3>", "<li>{}.</li>", "<p>{}</p>", "<span>{}.</span> ")).format(words(1, 60))
                 for _ in range(rng.randint(1, 4))]
        return rng.choice(kinds).replace("{}", "".join(inner))

    def menu(share: float) -> str:
        links = "".join(f'<li><a href="/{k}">{words(1, 3)}</a></li>' for k in range(rng.randint(2, 6)))
        return rng.choice(MENUS).format(links) if rng.random() < share else ""

    def article(main: list[str]) -> str:
        def text(low: int, high: int, end: str = "") -> str:
            main.append(words(low, high) + end)
            return main[-1]

        parts = [f"<h1>{text(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.72:
                parts.append(f"<p>{text(1, 90, rng.choice(('.', '.', '.', '', '?')))}</p>")
            elif kind < 0.78:
                parts.append(f"<p><b>{text(5, 60, '.')}<br>{text(5, 60, '.')}</p>")
            elif kind < 0.84:
                parts.append(f"<h2>{text(1, 8)}</h2>")
            elif kind < 0.88:
                parts.append("<ul>" + "".join(f"<li>{text(1, 20)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.91:
                parts.append(f"<blockquote><p>{text(4, 40, '.')}</p></blockquote>")
            elif kind < 0.93:
                parts.append(f"<table><tr><td>{text(1, 5)}</td><td>{text(1, 5)}</td></tr></table>")
            elif kind < 0.95:
                parts.append(f'<p><a href="/x">{text(2, 9)}</a></p>')
            elif kind < 0.96:
                parts.append(f"<pre>{text(2, 30)}</pre>")
            else:
                parts.append(some(ADVERTS + SIDES + NOTICES, 1.0))
        if rng.random() < 0.15:
            parts.insert(0, f"<div>{text(5, 60, '.')}</div>")
        return "".join(parts) + some(COMMENTS, 0.15)

    pages = []
    for _ in range(count):
        main: list[str] = []
        form = rng.choice(FORMS).format(words(1, 9), words(1, 2)) if rng.random() < 0.3 else ""
        body = [some(NOTICES, 0.25), some(HEADERS, 0.4), menu(0.8), some(ADVERTS, 0.4), form,
                rng.choice(ARTICLES).replace("{}", article(main)), some(SIDES, 0.4), menu(0.2), some(COMMENTS, 0.3), some(ADVERTS, 0.2),
                some(NOTICES, 0.15), rng.choice(FOOTERS).format(f"&copy; {words(1, 12)}") if rng.random() < 0.6 else some(FOOTERS, 0.7)]
        pages.append((f"<html><head><title>{words(2, 9)}</title></head><body>{''.join(body)}</body></html>", main))
    return pages
