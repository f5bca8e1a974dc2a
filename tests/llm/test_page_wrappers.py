"""Pages whose markup could hide their article. All pages are made up for these tests."""

import time

import pytest

from dishflow.llm.pages import main_text

TEXT = ["A first paragraph of the story that is long enough to be read as one.", "The second one tells what happened later on that very same day."]
STORY = "".join(f"<p>{t}</p>" for t in TEXT)
MENU = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/b">Contact us today</a></li></ul>'


@pytest.mark.parametrize("page", [
    f'<div class="site right-sidebar">{MENU}<article>{STORY}</article></div>',
    f'<div id="no-sidebar"><div class="text">{STORY}</div></div>',
    f'<body class="x"><div class="banner-layout">{MENU}<main>{STORY}</main><div class="sidebar"><p>Other stories you may want to read now.</p></div></div></body>',
    f'<form action="/page" method="post">{MENU}<div>{STORY}</div><footer>All rights reserved.</footer></form>',
    f"<article><a title='it's here' href='/x'></a>{STORY}</article>",
    f'<article><p title="a > b" data-x=\'"\'>{TEXT[0]}</p><p class=">">{TEXT[1]}</p></article>',
])
def test_articles_in_odd_wrappers_are_kept_alone(page):
    assert main_text(page) == "\n\n".join(TEXT)


def test_formulas_are_part_of_the_text():
    assert main_text(f"<article>{STORY}<p>The sum <math><mi>a</mi><mo>+</mo><mi>b</mi><annotation>a+b</annotation></math> is what we all look for here.</p></article>"
                     ).endswith("The sum a+b is what we all look for here.")


def test_forms_and_comments_are_still_left_out():
    talk = "".join(f"<p>Reader {k} has an opinion about this story and writes it down at length.</p>" for k in range(9))
    page = f'<article>{STORY}<form><p>Sign up for letters that nobody ever reads.</p></form></article><div id="comments">{talk}</div>'
    assert main_text(page) == "\n\n".join(TEXT)


@pytest.mark.parametrize("broken", ["<a ", '<a "', "<a =\"", "<", "<a='", "<!", "</a", "<svg ", '<a ="> '])
def test_broken_tags_take_no_longer_than_sound_ones(broken):
    for page in (broken * (200_000 // len(broken)), STORY + broken * (200_000 // len(broken)) + "=\">'"):
        start = time.process_time()
        main_text(page)
        assert time.process_time() - start < 5
