"""Keywords for classifying HTML elements by their tags, class names, ids and roles."""

import re
from functools import lru_cache

# Tags and name keywords that indicate boilerplate. Advert words also apply to inline elements,
# while layout words can also appear on wrappers that contain both the article and boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts promo sponsor "
    "sponsored".split()
)
LAYOUT_WORDS = frozenset("side sidebar widget".split())
BOILERPLATE_WORDS = (
    ADVERT_WORDS
    | LAYOUT_WORDS
    | set(
        "alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary "
        "consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr "
        "header hidden login masthead menu menubar modal nav navbar navigation newsletter notice pager "
        "pagination popup recommended related replies reply respond responses search share sharing "
        "signup social subscribe toolbar topbar".split()
    )
)

# Tags and keywords that indicate the main article, plus broader ones for any content container.
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | set("blog body content main text".split())

# Names such as `has-sidebar` or `tag-social` describe the page, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(4096)
def name_words(names: str) -> frozenset[str]:
    """Split names such as `siteHeader` or `cookie-notice` into a set of lowercase words."""
    return frozenset(
        map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names)))
    )
