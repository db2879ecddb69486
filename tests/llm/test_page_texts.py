"""Main texts of made-up pages: what names may and may not remove, and time on markup that is never closed."""

import time

import pytest

from doccorpus.llm.html_text import main_text

PROSE = "A fairly long paragraph, with commas, and words. " * 8
ARTICLE = f"<h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p>"
TEXT = "\n\n".join(["Title", PROSE.strip(), PROSE.strip()])
WRAPPERS = ["has-sidebar", "content with-nav", "side-by-side", "page search-enabled", "no-comments", "post-header-image", "sidebar"]


@pytest.mark.parametrize("name", WRAPPERS)
@pytest.mark.parametrize("inner", [f"<article>{ARTICLE}</article>", ARTICLE])
def test_names_of_wrappers_remove_no_article(name, inner):
    assert main_text(f'<body><nav>menu</nav><div class="{name}">{inner}</div><footer>end</footer></body>') == TEXT


@pytest.mark.parametrize("name", ["sidebar", "left-sidebar", "ad", "ad_slot-2", "site-footer", "cookie-notice", "comments-area", "Share-Buttons"])
def test_names_set_other_elements_apart(name):
    assert main_text(f'<body><div>{ARTICLE}</div><div class="x {name}"><p>{PROSE}</p></div></body>') == TEXT


def test_reader_comments_are_no_articles():
    comments = f'<section id="comments"><article class="comment"><p>{PROSE * 2}</p></article></section>'
    assert main_text(f"<body><article>{ARTICLE}</article>{comments}</body>") == TEXT


def test_short_blocks_beside_the_article_stay():
    assert main_text(f"<body><div>{ARTICLE}</div><div><p>Short one.</p></div></body>") == TEXT + "\n\nShort one."


@pytest.mark.parametrize("part", ["<div>", "<b ", '<b "', "<b '", "<span hidden>", "<![CDATA[", "<div></section>", "<ul><li>", "<!x ", "<p>a"])
def test_time_grows_with_the_page_alone(part):
    began = time.process_time()
    main_text(part * (300_000 // len(part)))
    assert time.process_time() - began < 5
