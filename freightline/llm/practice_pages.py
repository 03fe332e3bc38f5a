"""Invented web pages whose blocks are known to be main text or not.

A labeller needs pages to learn from. These are laid out like real ones, in many
ways: with telling tags, telling class names or neither, with notices and adverts
inside the article, reader comments as long as paragraphs, and missing end tags.
Their words are random, so nothing can be learned from them but those that
menus and notices share everywhere.
"""

from __future__ import annotations

import random

#: Marks at the start of each block's text: main text, anything else.
MAIN, OTHER = "\ue001", "\ue000"

MENU = "home about contact news blog shop products services search login register help faq archive sitemap accueil inicio startseite kontakt".split()
NOTICES = ["We use cookies to improve your experience.", "Subscribe to our newsletter", "Sign up for free updates by email", "Accept all cookies",
           "This site uses cookies. Read our privacy policy.", "Please enable JavaScript", "Download our app", "You have reached your free limit"]
FOOTERS = ["© 2024 All rights reserved.", "Privacy policy", "Terms of use", "Imprint", "Copyright", "Powered by", "Follow us on", "Mentions légales", "Impressum"]
REMARKS = ["Reply", "Report", "says:", "Like", "Leave a comment", "Comments", "Share this", "Related articles", "Read more", "Advertisement", "Sponsored"]


class Writer:
    """Writes one page after another from a seeded source of chance."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        draw = self.draw
        count = int(least * (most / least) ** draw.random())
        out = ["".join(draw.choice("bcdfghklmnprstvwz") + draw.choice("aeiouäéè") for _ in range(draw.randint(1, 4))) for _ in range(count)]
        return " ".join(out).capitalize()

    def prose(self, least: int = 1, most: int = 120) -> str:
        """Sentences, some with inline markup."""
        draw, out = self.draw, []
        for _ in range(draw.choice((1, 1, 2, 4))):
            out.append(self.words(least, most) + draw.choice((".", ".", ".", "?", "!", "")))
        text = " ".join(out)
        if draw.random() < 0.3:
            text += f" <{(tag := draw.choice(('a href=x', 'b', 'em', 'span')))}>{self.words(1, 6)}</{tag.split()[0]}> {self.words(1, 12)}."
        return text

    def element(self, tags: str, names: str, inside: str) -> str:
        """An element with one of the tags, or a plain one with one of the names, or rarely one that tells nothing."""
        draw = self.draw
        tag, name = draw.choice(tags.split()), draw.choice(names.split())
        kind = draw.random()
        if kind < 0.4 and tag != "div":
            start = f"<{tag}>"
        elif kind < 0.92:
            tag = draw.choice((tag, "div", "section"))
            start = f'<{tag} {draw.choice(("class", "class", "id"))}="{draw.choice(("", "", "site-", "x ", "block "))}{name}{draw.choice(("", "", "-box", " wide"))}">'
        else:
            tag, start = "div", draw.choice(("<div>", f'<div class="{self.words(1, 1).lower()}">'))
        return start + inside + (f"</{tag}>" if draw.random() < 0.97 else "")

    def links(self, least: int, most: int) -> str:
        draw = self.draw
        label = lambda: draw.choice(MENU).capitalize() if draw.random() < 0.4 else self.words(1, 4)
        items = [f"<a href=x>{OTHER}{label()}</a>" for _ in range(draw.randint(least, most))]
        return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>" if draw.random() < 0.7 else "".join(f"<div>{item}</div>" for item in items)

    def other(self, kind: str) -> str:
        """A part of the page that is not main text."""
        draw = self.draw
        line = lambda tag, text: f"<{tag}>{OTHER}{text}</{tag}>"
        if kind == "menu":
            return self.element("nav nav div", "nav menu navbar navigation breadcrumb topbar tabs", self.links(2, 12))
        if kind == "header":
            return self.element("header header div", "header masthead banner branding top",
                                line(draw.choice(("div", "p", "h1", "h2")), self.words(1, 5)) + (line("p", self.words(2, 12)) if draw.random() < 0.5 else ""))
        if kind == "advert":
            return self.element("div div aside", "ad ads advert advertisement banner sponsor sponsored promo promotion",
                                OTHER + (draw.choice(REMARKS[-2:]) + " " if draw.random() < 0.2 else "") + self.prose(2, 40))
        if kind == "notice":
            return self.element("div div dialog", "cookie cookies consent notice alert newsletter popup modal gdpr subscribe message",
                                line("p", draw.choice(NOTICES) if draw.random() < 0.6 else self.prose(3, 30)) + line("button", "OK"))
        if kind == "sidebar":
            return self.element("aside aside div", "sidebar side widget related trending popular recommended more",
                                line("h3", draw.choice(REMARKS) if draw.random() < 0.4 else self.words(1, 4)) + self.links(1, 6)
                                + "".join(line("p", self.prose(3, 40)) for _ in range(draw.randint(0, 2))))
        if kind == "comments":
            one = lambda: self.element("div li article", "comment reply response", line("b", self.words(1, 2) + " says:") * draw.randint(0, 1)
                                       + line("p", self.prose(2, 80)) + line("a", "Reply") * draw.randint(0, 1))
            return self.element("section div ol", "comments commentlist responses discussion disqus respond",
                                line("h3", draw.choice(("Comments", self.words(1, 3)))) + "".join(one() for _ in range(draw.randint(1, 5))))
        if kind == "form":
            return "<form action=x>" + "".join(f"<label>{OTHER}{self.words(1, 5)}</label><input name=q><p>" for _ in range(draw.randint(1, 4))) \
                + (f"{OTHER}{self.prose(2, 20)}" if draw.random() < 0.4 else "") + f"<button>{draw.choice(('Send', 'Search', 'OK'))}</button></form>"
        if kind == "share":
            return self.element("div div ul", "share social sharing tools buttons", self.links(2, 5))
        return self.element("footer footer div", "footer bottom copyright legal colophon",
                            OTHER + (draw.choice(FOOTERS) if draw.random() < 0.5 else self.prose(2, 40)) + (self.links(1, 8) if draw.random() < 0.5 else ""))

    def article(self) -> str:
        draw = self.draw
        line = lambda tag, text: f"<{tag}>{MAIN}{text}" + ("" if tag == "p" and draw.random() < 0.1 else f"</{tag}>")
        out = [line(draw.choice(("h1", "h1", "h2")), self.words(2, 14))] if draw.random() < 0.9 else []
        for _ in range(draw.choice((1, 3, 6, 12, 20))):
            kind = draw.random()
            if kind < 0.75:
                out.append(line("p", self.prose()))
            elif kind < 0.82:
                out.append(line(draw.choice(("h2", "h3", "h4")), self.words(1, 8)))
            elif kind < 0.87:
                out.append("<ul>" + "".join(line("li", self.prose(1, 20)) for _ in range(draw.randint(2, 6))) + "</ul>")
            elif kind < 0.9:
                out.append("<blockquote>" + line("p", self.prose()) + "</blockquote>")
            elif kind < 0.93:
                out.append("<table>" + "".join("<tr>" + line("td", self.words(1, 4)) * 3 + "</tr>" for _ in range(3)) + "</table>")
            elif kind < 0.95:
                out.append("<figure><img src=x>" + line("figcaption", self.words(2, 15)) + "</figure>")
            else:
                out.append(line(draw.choice(("pre", "div", "dd")), self.prose(3, 60)))
            if draw.random() < 0.05:
                out.append(self.other(draw.choice(("advert", "notice", "sidebar", "share", "form", "menu"))))
        if draw.random() < 0.2:
            out.append(self.other(draw.choice(("comments", "share", "sidebar", "form"))))
        inside = "".join(out)
        return self.element("article article main div", "content article post entry story main text body", inside)

    def page(self) -> str:
        draw = self.draw
        part = lambda kind, chance: self.other(kind) if draw.random() < chance else ""
        before = [part("header", 0.5), part("menu", 0.7), part("notice", 0.25), part("advert", 0.4), part("form", 0.15), part("sidebar", 0.15)]
        after = [part("share", 0.2), part("comments", 0.35), part("sidebar", 0.35), part("advert", 0.25), part("form", 0.15), part("notice", 0.1),
                 part("menu", 0.1), part("footer", 0.8)]
        if draw.random() < 0.3:
            draw.shuffle(before)
        middle = self.article() if draw.random() < 0.97 else ""
        if draw.random() < 0.3:
            middle = self.element("main div", "container wrapper page main content", middle + part("comments", 0.2) + part("sidebar", 0.2))
        html = f"<html><head><title>x</title></head><body>{''.join(before)}{middle}{''.join(after)}</body></html>"
        return html[:draw.randrange(len(html) // 2, len(html))] if draw.random() < 0.1 else html
