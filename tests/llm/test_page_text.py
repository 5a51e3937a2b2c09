from touchdown.llm import page_text


def test_drawings_and_formulas_keep_the_text_around_them():
    page = (
        "<article><p>One <svg class='a>b' width='1'/> two <svg><text>no</text></svg> three</p>"
        "<p>Let <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='t'>x{=}2</annotation></semantics></math> hold.</p></article>"
    )
    assert page_text.main_text(page) == "One two three\nLet x=2 hold."


def test_blocks_of_an_article_stay_whatever_their_neighbours_are():
    story = "word " * 80
    page = f"<nav><a>Home</a></nav><article><h2>Title</h2><p>{story}</p><p><a href='/x'>More on this</a></p></article><footer>(c)</footer>"
    assert page_text.main_text(page) == f"Title\n{story.strip()}\nMore on this"
    tree = page_text.block_tree()
    for words in (1, 5, 80):
        for links in (0.0, 1.0):
            for after in ((0, 0.0), (2, 1.0), (90, 0.0)):
                for heading in (0, 1):
                    assert page_text.classify(tree, (words, links, *after, *after, 1, 0, heading))
                    assert not page_text.classify(tree, (words, links, *after, *after, 1, 1, heading))


def test_names_count_as_a_whole():
    for name in ("side-by-side", "share-price", "article-header", "leads", "content", "main"):
        assert not page_text.names_surroundings(name)
        assert page_text.main_text(f"<article><div class='{name}'>Kept text</div></article>") == "Kept text"
    for name in ("ad", "ad-box", "cookie_notice", "x sidebar-left", "Comments", "ad-2"):
        assert page_text.names_surroundings(name)
        assert page_text.main_text(f"<article><div class='{name}'>Lost text</div><p>Kept</p></article>") == "Kept"


def test_scripts_with_brackets_in_their_attributes():
    assert page_text.main_text('<article><script data-t="<b>">var x=1</script><p>Text</p><style title=\'>\'>p{}</style></article>') == "Text"
    assert page_text.main_text("<article><script data-t=\"a>var x=1</script><p>Text</p></article>") == "Text"
