"""The tags and texts of a page, in time proportional to its length however broken it is.

``html.parser`` scans the rest of a page again for every tag or comment that is never ended, so one
such page could hold up a whole stage.
"""

import re
from collections.abc import Iterator
from html import unescape

TEXT, START_TAG, END_TAG = range(3)

# Every closing character is optional, so a match that has begun never fails and never backtracks.
MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([A-Za-z][^\s/>]*) ((?: [^>=]+ | =\s*(?: "[^"]*"? | '[^']*'? )? )*) >?  # a tag
        | !-- (?: -?> | .*? (?: --!?> | \Z) )  # a comment
        | [!?/] [^>]* >?  # a declaration or instruction
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
# Inside these elements, nothing but their own end tag is markup.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Python refuses to read thousands of digits, and eight are already beyond Unicode.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


def tokens(html: str) -> Iterator[tuple[int, str, dict[str, str]]]:
    """Each token's kind, its decoded text or lower-case tag, and a start tag's attributes.

    As in a browser, a tag, comment or script that is never ended takes the rest of the page.
    """
    html, at = OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html), 0
    while markup := MARKUP_PATTERN.search(html, at):
        if at < markup.start():
            yield TEXT, unescape(html[at : markup.start()]), {}
        (is_end, name, rest), at = markup.groups(), markup.end()
        if name is None:
            continue
        tag = name.lower()
        if not is_end:
            yield START_TAG, tag, _parse_attributes(rest)
        if is_end or _is_self_closing(rest):
            yield END_TAG, tag, {}
        elif tag in RAW_TEXT_END_PATTERNS:
            end = RAW_TEXT_END_PATTERNS[tag].search(html, at)
            start, at = at, end.start() if end else len(html)
            yield TEXT, unescape(html[start:at]), {}
    if at < len(html):
        yield TEXT, unescape(html[at:]), {}


def _parse_attributes(rest: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE_PATTERN.findall(rest)
    }


def _is_self_closing(rest: str) -> bool:
    """Whether a tag ends in a slash that is not part of an unquoted value."""
    return rest[-2:].lstrip(" \t\r\n\"'") == "/"
