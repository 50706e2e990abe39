"""What stands inside a paragraph, and articles made of links."""

import pytest

from dimsmith.llm.main_text import main_text


@pytest.mark.parametrize("inside", [
    "<script>x()</script>", "<style>p{}</style>", "<svg><title>t</title><g><text>t</text></g></svg>", "<picture><source><img></picture>",
    "<noscript><div>Turn it on.</div></noscript>", "<button><div>Copy</div></button>",
])
def test_what_is_not_text_does_not_split_a_paragraph(inside):
    assert main_text(f"<article><p>One part {inside}and the rest of it.</p><p>More.</p></article>") == "One part and the rest of it.\nMore."


def test_formulas_stay():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></mrow><annotation>a=b^2</annotation></semantics></math>"
    assert main_text(f"<article><p>We know that {formula} holds.</p></article>") == "We know that a=b2 holds."


def test_an_article_of_links_stays_and_a_menu_of_links_goes():
    links = "<ul><li><a href=/1>The first part</a></li><li><a href=/2>The second part</a></li></ul>"
    assert main_text(f"<body><nav>{links}</nav><article><h1>All parts</h1>{links}</article><div>{links}</div></body>") == "All parts\nThe first part\nThe second part"
