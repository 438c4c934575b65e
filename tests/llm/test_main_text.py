"""Main text of made-up pages whose markup is incomplete or marks comments as articles."""

import pytest

from regatta.llm.main_text import main_text

PAGES = [
    ('<article><p>Intro</p><svg class="i"/><p>Body text</p></article>', "Intro Body text"),
    ("<article><p>Intro</p><svg><title>Icon</title><path d='x'/><text>Icon</text></svg><p>Body</p></article>", "Intro Body"),
    ("<article><p>Intro</p><button>Share<p>Body text</p></article>", "Intro Body text"),
    ("<article><p>Sum <math><mi>x</mi></math></p><p>Body</p></article>", "Sum x Body"),
    ("<article><p>Intro</p><script>let a = '<p>no</p>'", "Intro"),
    ("<article><p>Intro</p><video src='v'><p>Old browser</p></video><p>Body</p></article>", "Intro Body"),
    (
        '<div class="post"><p>The story</p></div><section id="comments"><article><p>First!</p></article><article>Second</article></section>',
        "The story",
    ),
    ('<div class="related"><article>Only text</article></div>', "Only text"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert main_text(html) == text
