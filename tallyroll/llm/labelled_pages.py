"""Labelled pages that the main-text model learns from.

The pages are assembled from parts of common page layouts. All wording in them
is made up. Each part states whether its text belongs to the article.
"""

from __future__ import annotations

from itertools import product

SHORT = "Read more"
LINE = "A short line about something else on this site"
LONG = ("The committee met on Tuesday to discuss the new bridge, and after two hours it agreed "
        "on a route along the river that most of the residents had asked for. ") * 3
PARAGRAPHS = f"<p>{LONG}</p><p>{LINE}</p><p>{SHORT}.</p>" * 4
LINKS = "".join(f'<li><a href="/{i}">{SHORT}</a></li>' for i in range(6))
SOURCES = "".join(f'<li><a href="https://example.test/{i}">{LINE}</a></li>' for i in range(4))

# Elements that hold the article. {} is its body.
ARTICLES = (
    "<article>{}</article>",
    "<main>{}</main>",
    '<main id="main"><article class="post">{}</article></main>',
    '<div class="content">{}</div>',
    '<div id="content"><div class="entry-content">{}</div></div>',
    '<section class="article-body">{}</section>',
    '<div class="post story text">{}</div>',
    '<div>{}</div>',
)
BODIES = (
    f"<h1>{LINE}</h1>{PARAGRAPHS}",
    f"<h1>{SHORT}</h1><p>{LINE}</p><h2>{LINE}</h2>{PARAGRAPHS}<ul><li>{LINE}</li><li>{LONG}</li></ul>",
    f"<header><h1>{LINE}</h1></header>{PARAGRAPHS}<blockquote><p>{LINE}</p></blockquote>",
    f"{PARAGRAPHS}<pre>{LINE}</pre><table><tr><td>{SHORT}</td><td>{LINE}</td></tr></table>",
    f"<div>{PARAGRAPHS}</div><div><figure><figcaption>{LINE}</figcaption></figure></div>",
    f'<h1>{LINE}</h1><p>{LONG}<a href="/x">{SHORT}</a> {LINE}</p>{PARAGRAPHS}',
    f"<h1>{SHORT}</h1><p>{SHORT}.</p>",
    f"<h1>{LINE}</h1>{PARAGRAPHS}<h2>{SHORT}</h2><ul>{SOURCES}</ul>",
    f"<h1>{LINE}</h1>{PARAGRAPHS}<ul>{LINKS}</ul><ol>{LINKS}</ol><p>{LINE}</p>",
    f"<p>{LINE}</p>",
)
# Parts around, and sometimes inside, the article.
OTHERS = (
    f"<nav><ul>{LINKS}</ul></nav>",
    f'<div class="menu navigation"><ul>{LINKS}</ul></div>',
    f'<header class="site-header"><h1>{SHORT}</h1><p>{LINE}</p></header>',
    f'<div id="header"><a href="/">{SHORT}</a></div>',
    f"<footer><p>{LINE}</p></footer>",
    f'<footer>{SHORT} {LINE}</footer>',
    f'<div class="footer copyright"><p>{LINE}</p></div>',
    f'<aside><h2>{SHORT}</h2><p>{LINE}</p></aside>',
    f'<div class="sidebar widget"><h3>{SHORT}</h3><ul>{LINKS}</ul></div>',
    f'<div class="ad">{LINE}</div>',
    f'<div class="ad ads advert advertisement banner"><p>{LINE}</p></div>',
    f'<div class="sponsored promo"><p>{LONG}</p></div>',
    f'<div class="cookie-notice consent"><p>{LINE}</p><button>{SHORT}</button></div>',
    f'<div id="notice" class="notice popup modal"><p>{LONG}</p></div>',
    f'<form class="search newsletter"><label>{SHORT}</label><p>{LINE}</p><button>{SHORT}</button></form>',
    f'<div class="related share social"><ul>{LINKS}</ul></div>',
    f'<div class="breadcrumb"><a href="/">{SHORT}</a></div>',
    f'<section id="comments" class="comments"><h2>{SHORT}</h2><div class="comment"><p>{LONG}</p></div>'
    f'<div class="comment"><p>{LINE}</p></div></section>',
    f'<div class="comment-list reply discussion"><p>{LONG}</p><p>{SHORT}</p></div>',
)
MAIN, OTHER = "data-main", "data-other"


def labelled(html: str, label: str) -> str:
    """``html`` with its first tag marked."""
    name, rest = html[1:].split(">", 1)
    return f"<{name} {label}>{rest}"


def pages() -> list[str]:
    """Pages for every article element and body, with a rotating choice of other parts
    before, inside and after the article, and pages whose body is the article itself."""
    found = []
    for i, (article, body) in enumerate(product(ARTICLES, BODIES)):
        for shift in range(0, len(OTHERS), 6):
            pick = [labelled(OTHERS[(i + shift + k) % len(OTHERS)], OTHER) for k in range(6)]
            main = labelled(article.format(f"{body}{pick[4]}{pick[5] if i % 2 else ''}"), MAIN)
            found.append(f"<html><head><title>{LINE}</title></head><body>{pick[0]}{pick[1]}{main}"
                         f"{pick[2]}{pick[3]}</body></html>")
        inner = labelled(OTHERS[i % len(OTHERS)], OTHER)
        found.append(f"<html><body {MAIN}>{body}{inner}</body></html>")
    return found
