"""Labelled web pages, composed to train the extractor.

A page mixes an article with the parts that surround articles. Parts come with
and without telling tags and class names, and with different shares of text
and links, so that a model must weigh both. All words are made up.
"""

from __future__ import annotations

from random import Random

# Class and id tokens by the part of a page they name.
TOKENS = {
    "main": ("article", "content", "main", "post", "entry", "story", "body", "text", "prose", "page"),
    "menu": ("nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "tabs", "pagination", "pager", "toc", "skip"),
    "header": ("header", "masthead", "topbar", "logo", "branding", "toolbar"),
    "footer": ("footer", "copyright", "colophon", "legal", "imprint", "bottom"),
    "sidebar": ("sidebar", "aside", "widget", "related", "popular", "recommended", "trending", "more", "rail", "teaser"),
    "notice": ("notice", "cookie", "cookies", "consent", "gdpr", "alert", "popup", "modal", "overlay", "newsletter", "subscribe",
               "paywall", "warning", "disclaimer"),
    "advert": ("ad", "ads", "advert", "advertisement", "adsense", "sponsor", "sponsored", "promo", "promotion", "banner", "outbrain"),
    "form": ("form", "search", "login", "signup", "register", "contact", "input"),
    "comments": ("comments", "comment", "commentlist", "respond", "replies", "reply", "disqus", "discussion", "reviews"),
    "share": ("share", "sharing", "social", "tags", "follow", "like"),
}
PART_TAGS = {"menu": ("nav", "ul", "div"), "header": ("header", "div"), "footer": ("footer", "div"), "sidebar": ("aside", "div", "section"),
             "notice": ("div", "aside", "section", "p"), "advert": ("div", "aside", "section", "ins"), "form": ("form", "div"),
             "comments": ("section", "div", "ol"), "share": ("div", "ul")}
# Names that tell nothing.
PLAIN_NAMES = ("c1", "col-8", "row", "inner", "box", "x", "left", "block")
TELLING_TAGS = {"nav", "header", "footer", "aside", "form"}


def _words(r: Random, n: int) -> str:
    words = ["".join(r.choice("aeioubcdlmnrst") for _ in range(r.randint(1, 9))) for _ in range(n)]
    return " ".join(w + r.choice(("", "", "", "", ",", ".")) for w in words).capitalize() + "."


def _named(r: Random, tag: str, part: str, sure: bool) -> str:
    if not sure and r.random() < 0.4:
        return f"<{tag}>"
    token = r.choice(TOKENS[part])
    extra = r.choice(("", "-wrap", " box", "-1", "_inner", " col left", "-list"))
    return f'<{tag} {r.choice(("class", "class", "id"))}="{r.choice(("", "", "site-", "js-", "block "))}{token}{extra}">'


def _part(r: Random, part: str) -> str:
    """A part that is no article text, under a telling tag or a telling name."""
    tag = r.choice(PART_TAGS[part])
    link = lambda n: f'<a href="/{r.randint(1, 999)}">{_words(r, n)}</a>'
    if part in ("menu", "share") or part in ("sidebar", "footer", "header") and r.random() < 0.5:
        inside = "".join(f"<li>{link(r.randint(1, 6))}</li>" for _ in range(r.randint(2, 12)))
        inside = inside if tag in ("ul", "ol") else f"<ul>{inside}</ul>"
    elif part == "form":
        inside = f"<label>{_words(r, 2)}</label><input name=q><p>{_words(r, r.randint(2, 15))}</p><button>{_words(r, 1)}</button>"
    elif part == "comments":
        inside = f"<h3>{_words(r, 2)}</h3>" + "".join(
            f'<{r.choice(("div", "li", "article"))} class="{r.choice(("comment", "reply", "item", "c"))}"><p>{_words(r, r.randint(3, 60))}</p></div>'
            for _ in range(r.randint(1, 6)))
    else:
        text = _words(r, r.randint(1, 50))
        inside = r.choice((text, f"<p>{text}</p>", f"<h4>{_words(r, 3)}</h4><p>{text} {link(3)}</p>", f"&copy; {text}"))
    return _named(r, tag, part, tag not in TELLING_TAGS).replace(">", ' data-main="0">', 1) + inside + f"</{tag}>"


def _article(r: Random) -> str:
    blocks = [f"<h1>{_words(r, r.randint(2, 12))}</h1>"] if r.random() < 0.8 else []
    if blocks and r.random() < 0.2:
        blocks = [f"<header>{blocks[0]}</header>"]
    for _ in range(r.choice((1, 1, 2, 3, 5, 8, 15))):
        text = _words(r, r.choice((1, 2, 5, 15, 40, 80, 150)))
        kind = r.random()
        if kind < 0.08:
            blocks.append(f"<h2>{_words(r, r.randint(1, 8))}</h2>")
        elif kind < 0.16:
            blocks.append("<ul>" + "".join(f"<li>{_words(r, r.randint(1, 20))}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
        elif kind < 0.22:
            blocks.append(f'<{"blockquote"}><p>{text}</p></blockquote>')
        elif kind < 0.26:
            blocks.append(f"<table><tr><td>{_words(r, 3)}</td><td>{_words(r, 2)}</td></tr></table>")
        else:
            blocks.append(r.choice((f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>", f'<p>{text} <a href="/x">{_words(r, 2)}</a> {text}</p>')))
    for _ in range(r.choice((0, 0, 0, 1, 2))):
        blocks.insert(r.randint(0, len(blocks)), _part(r, r.choice(("advert", "share", "sidebar", "notice", "form"))))
    tag = r.choice(("article", "article", "main", "div", "div", "section", "td", "body"))
    if tag == "body":  # straight in the page, with nothing around it
        return "".join(b if "data-main" in b[:b.index(">")] else b.replace(">", ' data-main="1">', 1) for b in blocks)
    start = f'<{tag} class="{r.choice(PLAIN_NAMES)}">' if r.random() < 0.3 else _named(r, tag, "main", False)
    return start.replace(">", ' data-main="1">', 1) + "".join(blocks) + f"</{tag}>"


def labelled_page(seed: int) -> str:
    """A page whose parts carry `data-main`: 1 for the article, 0 for the rest."""
    r = Random(seed)
    before = [_part(r, p) for p in ("notice", "header", "menu", "advert") if r.random() < 0.6]
    after = [_part(r, p) for p in ("share", "comments", "sidebar", "advert", "form", "footer") if r.random() < 0.5]
    body = "".join(before) + _article(r) + "".join(after)
    for _ in range(r.choice((0, 0, 1, 2))):
        body = f'<div class="{r.choice(("wrap", "container", "outer", "site", "page", "content"))}">{body}</div>'
    return f'<html><head><title>{_words(r, 4)}</title></head><body data-main="0">{body}</body></html>'
