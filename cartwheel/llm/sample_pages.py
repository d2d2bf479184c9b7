"""Labelled web pages from which the main text extractor learns.

All pages are made up by rule: random words in the layouts, tags and class names that are common on the web.
"""

from __future__ import annotations

import random
from html import escape

# Class names and ids that sites give to each part of a page.
NAMES = {
    "menu": "menu nav navbar navigation main-nav top-menu breadcrumb breadcrumbs tabs toolbar pagination pager sitemap toc links share social-share tags tag-list topics".split(),
    "header": "header site-header page-header masthead topbar top-bar branding logo site-title banner hero".split(),
    "sidebar": "sidebar side-bar left-sidebar right-column rail widget widget-area related related-posts recommended trending popular more-stories read-next recent-posts author-box about-author".split(),
    "notice": "notice notices cookie-notice cookie-banner cookies consent gdpr alert alert-info message popup modal overlay paywall disclaimer warning announcement info-bar privacy-notice".split(),
    "advert": "ad ads advert advertisement ad-slot ad-container adsbygoogle google-ad banner-ad sponsored sponsor promo promotion dfp-ad outbrain taboola teaser-ad".split(),
    "form": "form search search-form login login-box signup subscribe subscription newsletter newsletter-signup contact-form register poll survey feedback".split(),
    "footer": "footer site-footer page-footer bottom copyright legal colophon imprint footer-links credits".split(),
    "comments": "comments comment comment-list commentlist reader-comments user-comments discussion replies responses disqus respond reviews".split(),
    "main": "content main main-content article article-body post post-content post-body entry entry-content story story-body text body-text page-content news-text blog-post article-text prose".split(),
    "plain": "container wrapper row col inner box block section-1 c17 grid page layout column clearfix".split(),
}
#: Elements that a part may be, besides div and section.
ELEMENTS = {"menu": ["nav", "nav", "ul", "menu"], "header": ["header", "header"], "sidebar": ["aside", "aside"], "notice": ["aside", "dialog"], "advert": ["aside", "ins"], "form": ["form", "form"], "footer": ["footer", "footer"], "comments": ["section", "ol", "aside"], "main": ["article", "article", "main"]}
_SYLLABLES = [  # of five languages
    "the an er on re that es en ti for ing wh ha be of to ly".split(), "sch ein ung der die ä ver lich st en ge ß".split(), "ción que de la os as ña ar ie do".split(), "про на ст ов ни ко по ре та ть".split(), list("的一是不了人我在有他这中大来上国")]
_WORDS = [["".join(random.Random(i).choices(some, k=1 + i % 4)) for i in range(400)] for some in _SYLLABLES]


class _Page:
    def __init__(self, rng: random.Random):
        self.rng, self.some_words, self.main = rng, rng.choice(_WORDS), []

    def words(self, low: int, high: int) -> str:
        gap = "" if self.some_words is _WORDS[-1] else " "
        return gap.join(self.rng.choices(self.some_words, k=self.rng.randint(low, high))).capitalize() + self.rng.choice(["", " 12", " & co", " – 2024"] if self.rng.random() < 0.1 else [""])

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(1, 22) + self.rng.choice(".....?!") for _ in range(self.rng.randint(low, high)))

    def links(self, tag: str, low: int = 2, high: int = 9) -> str:
        return "".join(f'<{tag}><a href="/{i}">{escape(self.words(1, 5))}</a></{tag}>' for i in range(self.rng.randint(low, high)))

    def part(self, kind: str, inside: str, tags: list[str] | None = None) -> str:
        """The inside in an element that tells its kind by its name, its class or id, or both."""
        rng = self.rng
        own = not tags and rng.random() < 0.5
        tag = rng.choice(ELEMENTS[kind]) if own else rng.choice(tags or ["div", "div", "div", "section"])
        named = not own or rng.random() < 0.5 or tag in ("ul", "ol", "section", "ins")
        attribute = f' {rng.choice(["class", "class", "id"])}="{rng.choice(NAMES[kind])}{rng.choice(["", "", " " + rng.choice(NAMES["plain"])])}"' if named else ""
        if kind == "notice" and rng.random() < 0.2:
            attribute += ' role="alert"'
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def other(self, kind: str) -> str:
        rng, text = self.rng, lambda low, high: escape(self.sentences(low, high))
        level = rng.choice("234")
        heading = f"<h{level}>{escape(self.words(1, 4))}</h{level}>" if rng.random() < 0.5 else ""
        if kind == "menu":
            inside = rng.choice([f"<ul>{self.links('li')}</ul>", self.links("span"), self.links("div"), heading + f"<ul>{self.links('li')}</ul>"])
        elif kind == "header":
            inside = rng.choice([f"<h1>{escape(self.words(1, 3))}</h1><p>{text(1, 1)}</p>", f'<a href="/">{escape(self.words(1, 3))}</a>', f"<div>{escape(self.words(1, 4))}</div>" + self.other("menu"), text(1, 2)])
        elif kind == "sidebar":
            inside = heading + rng.choice([f"<ul>{self.links('li')}</ul>", f"<p>{text(1, 4)}</p>" * rng.randint(1, 2), f"<p>{text(1, 3)}</p><ul>{self.links('li')}</ul>", text(1, 3)])
        elif kind == "form":
            inside = heading + f"<p>{text(1, 2)}</p>" * rng.randint(0, 1) + f"<label>{escape(self.words(1, 3))}</label><input name=q><button>{escape(self.words(1, 2))}</button>" + rng.choice(["", f"<select><option>{escape(self.words(1, 2))}</option><option>{escape(self.words(1, 2))}</option></select>"])
        elif kind == "footer":
            inside = rng.choice([f"&copy; {escape(self.words(1, 4))} &middot; {text(1, 2)}", f"<p>&copy; 2024 {escape(self.words(1, 4))}</p><ul>{self.links('li')}</ul>", self.links("span") + f"<p>{text(1, 4)}</p>"])
        elif kind == "comments":
            one = lambda: rng.choice([f"<p>{text(1, 7)}</p>", f"<b>{escape(self.words(1, 2))}</b><p>{text(1, 6)}</p><p>{text(1, 6)}</p>", text(1, 4)])
            tag = rng.choice(["li", "div", 'div class="comment"', 'article class="comment"', 'div class="reply"', "section"])
            inside = heading + "".join(f"<{tag}>{one()}</{tag.split()[0]}>" for _ in range(rng.randint(1, 5))) + (self.other("form") if rng.random() < 0.3 else "")
        elif rng.random() < 0.3:
            return self.part(kind, text(1, 4), ["p"])
        else:
            inside = heading + rng.choice([text(1, 4), f"<p>{text(1, 4)}</p>", f"<p>{text(1, 3)}</p><button>{escape(self.words(1, 2))}</button>", f'<a href="/x">{text(1, 1)}</a>'])
        return self.part(kind, inside)

    def block(self, tag: str, text: str) -> str:
        """A block of main text, with some markup inside."""
        self.main.append(text)
        words = [escape(x) for x in text.split(" ")]
        for mark in self.rng.choices(["b", "em", 'a href="/y"', "span", "code"], k=self.rng.choice([0, 0, 1, 2])):
            at = self.rng.randrange(len(words))
            words[at] = f"<{mark}>{words[at]}</{mark.split()[0]}>"
        return f"<{tag}>" + " ".join(words) + ("" if tag == "p" and self.rng.random() < 0.1 else f"</{tag}>")

    def article(self) -> str:
        rng = self.rng
        title = self.block("h1", self.words(2, 12)) if rng.random() < 0.85 else ""
        out = [f"<header>{title}</header>" if rng.random() < 0.15 else title]
        for _ in range(rng.choice([1, 2, 4, 8, 14])):
            kind = rng.random()
            if kind < 0.72:
                out.append(self.block("p", self.sentences(1, rng.choice([1, 3, 10]))))
            elif kind < 0.8:
                out.append(self.block(rng.choice(["h2", "h3"]), self.words(1, 8)))
            elif kind < 0.86:
                out.append("<ul>" + "".join(self.block("li", self.words(1, 14)) for _ in range(rng.randint(2, 5))) + "</ul>")
            elif kind < 0.9:
                out.append(f"<blockquote>{self.block('p', self.sentences(1, 3))}</blockquote>")
            elif kind < 0.93:
                out.append(f"<figure><img src=x>{self.block('figcaption', self.words(2, 12))}</figure>")
            elif kind < 0.95:
                out.append("<table><tr>" + "".join(self.block("td", self.words(1, 3)) for _ in range(3)) + "</tr></table>")
            else:
                out.append(self.block(rng.choice(["pre", "div"]), self.sentences(1, 4)))
            if rng.random() < 0.07:
                out.append(self.other(rng.choice(["advert", "advert", "sidebar", "notice", "form", "menu"])))
        return "".join(out)

    def html(self) -> str:
        rng = self.rng
        some = lambda kinds, most: [self.other(rng.choice(kinds)) for _ in range(rng.randint(0, most))]
        before = some(["menu", "header", "notice", "advert", "form", "sidebar"], 5)
        body = self.article()
        if rng.random() < 0.93:
            body = self.part("main", body)
        after = some(["comments", "comments", "sidebar", "advert", "menu", "form", "notice"], 4) + some(["footer"], 2)
        parts = "".join([*before, body, *after])
        if rng.random() < 0.4:
            parts = f'<div class="{rng.choice(NAMES["plain"])}">{parts}</div>'
        return f"<!DOCTYPE html><html><head><title>{escape(self.words(2, 8))}</title><script>var a = '<p>';</script></head><body>{parts}" + rng.choice(["</body></html>", ""])


def labelled_pages(count: int = 800, seed: int = 11) -> list[tuple[str, str]]:
    """Pages and their main texts, with an empty line between blocks."""
    found = []
    for i in range(count):
        page = _Page(random.Random(seed * 1_000_003 + i))
        found.append((page.html(), "\n\n".join(page.main)))
    return found
