"""Synthetic websites with varied layouts and class names, plus the ground-truth article text of each page."""

import random
from itertools import count, product

from tests.llm.support import generate_text

# Semantic tags, descriptive class names, opaque class names, and no attributes.
MARKUP_STYLES = "tags", "names", "opaque", "bare"
# Placement of the title, paragraphs and comments in the DOM.
LAYOUTS = "flat", "body_apart", "title_apart", "comments_inside", "sections", "table"
SITE_VARIANTS = list(product(MARKUP_STYLES, LAYOUTS))

_SEMANTIC_TAGS = {
    "top": "header",
    "menu": "nav",
    "story": "article",
    "side": "aside",
    "bottom": "footer",
    "part": "section",
}
_CLASS_NAMES = {
    "page": "wrap sidebar-right",
    "top": "site-header",
    "menu": "mainMenu",
    "story": "post comments-open",
    "title": "post-header",
    "body": "entry-content",
    "part": "chapter",
    "side": "rightSidebar",
    "bottom": "site-footer",
    "notice": "cookieBar",
    "advert": "adSlot",
    "thread": "discussion",
    "reply": "reply",
}


def render_site_page(style: str, layout: str, page_no: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(f"{style} {layout} {page_no}")
    counter = count()

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(
            f"{page_no} {next(counter)}", rng.randint(min_words, max_words)
        )

    def wrap(role: str, *content: str) -> str:
        tag = _SEMANTIC_TAGS.get(role, "div") if style == "tags" else "div"
        class_name = (
            f"c{list(_CLASS_NAMES).index(role)}"
            if style == "opaque"
            else _CLASS_NAMES[role]
        )
        attributes = "" if style == "bare" or tag != "div" else f' class="{class_name}"'
        return f"<{tag}{attributes}>{''.join(content)}</{tag}>"

    def render_links(n: int) -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{i}">{random_text(1, 6)}</a></li>' for i in range(n)
            )
            + "</ul>"
        )

    article_blocks = [random_text(3, 8)]

    def add_block(tag: str, min_words: int, max_words: int) -> str:
        article_blocks.append(random_text(min_words, max_words))
        return f"<{tag}>{article_blocks[-1]}</{tag}>"

    def render_passage() -> str:
        parts = [add_block("p", 15, 60) for _ in range(rng.randint(1, 4))]
        if rng.random() < 0.3:
            parts.append(f"<ul>{add_block('li', 3, 9)}{add_block('li', 3, 9)}</ul>")
        if rng.random() < 0.3:
            parts.append(
                wrap("advert", f'<a href="//shop.example">{random_text(4, 9)}</a>')
            )
        if rng.random() < 0.2:
            parts.append(f"<blockquote>{add_block('p', 10, 200)}</blockquote>")
        if rng.random() < 0.2:
            parts.append(
                f"<table><tr>{add_block('td', 1, 3)}{add_block('td', 10, 200)}</tr></table>"
            )
        return "".join(parts)

    title = f"<h1>{article_blocks[0]}</h1>"
    if layout == "sections":
        body = "".join(
            wrap("part", add_block("h2", 2, 5), render_passage())
            for _ in range(rng.randint(1, 3))
        )
    else:
        body = render_passage()
    n_replies = rng.choice((0, 1, 3, 9))
    replies = (
        wrap("reply", f"<b>{random_text(1, 2)}</b> wrote:<p>{random_text(5, 120)}</p>")
        for _ in range(n_replies)
    )
    comments = wrap(
        "thread",
        "<h3>What readers say</h3>",
        *replies,
        "<form>Your name <input></form>",
    )
    main_column = {
        "body_apart": wrap("story", wrap("title", title), wrap("body", body))
        + comments,
        "title_apart": wrap("title", title) + wrap("story", body) + comments,
        "comments_inside": wrap("story", title, body, comments),
    }.get(layout, wrap("story", title, body) + comments)
    sidebar = wrap(
        "side",
        "<h3>More to read</h3>",
        render_links(rng.randint(2, 6)),
        f"<p>{random_text(10, 40)}</p>",
    )
    columns = (
        f"<table><tr><td>{sidebar}</td><td>{main_column}</td></tr></table>"
        if layout == "table"
        else main_column + sidebar
    )
    cookie_banner = wrap(
        "notice", f"<p>{generate_text('notice', 30)}</p>"
    ) * rng.randint(0, 1)
    header = wrap("top", "The Daily Example", wrap("menu", render_links(5)))
    footer = wrap("bottom", generate_text("imprint", 60))
    return (
        f"<html><body>{cookie_banner}{wrap('page', header, columns, footer)}</body></html>",
        "\n".join(article_blocks),
    )
