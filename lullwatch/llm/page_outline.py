"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

import html
import re
from collections import Counter
from collections.abc import Container

import xxhash

# Block-level elements start a new text block; prose elements are the subset that contains body text.
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr html li main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and the open elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {*_CELLS, "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Class names such as "has-sidebar" describe the page layout, not the element itself.
_LAYOUT_HINTS = ("has-", "no-", "with-")

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | (?P<text>[^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

_CHROME, _LINK, _MAIN, _ARTICLE = 1, 2, 4, 8


def hash_text(text: str) -> int:
    """Return a hash of the text that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


class PageOutline:
    """The text blocks and hashed subtrees of a parsed HTML page.

    ``blocks`` holds ``(text, flags)`` tuples, and ``subtrees`` holds ``(hash, is_prose, start_block, end_block)``.
    A subtree's hash covers its tags and text but excludes attributes, which often differ between pages.
    """

    def __init__(self, page_html: str):
        self.blocks: list[tuple[str, int]] = []
        self.subtrees: list[tuple[int, bool, int, int]] = []
        self._open: list[tuple[str, int, int, list[str]]] = [("", 0, 0, [])]
        self._depths: Counter[str] = Counter()
        self._pending: list[tuple[str, int]] = []
        for _, closing_slash, tag, attributes, text in _TOKEN.findall(page_html):
            if text:
                self._pending.append((html.unescape(text), self._open[-1][1]))
            elif closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()
        while len(self._open) > 1:
            self._close(self._open[-1][0])

    def hashes(self, prose: bool) -> list[int]:
        """Return the sorted, distinct hashes of prose subtrees, or of non-prose subtrees if ``prose`` is false."""
        return sorted(
            {
                subtree_hash
                for subtree_hash, is_prose, _, _ in self.subtrees
                if is_prose == prose
            }
        )

    def delete(self, template_hashes: Container[int]) -> int:
        """Flag subtrees matching ``template_hashes`` as boilerplate and return the number of blocks they contain."""
        deleted_mask = bytearray(len(self.blocks))
        for subtree_hash, _, start, end in self.subtrees:
            if subtree_hash in template_hashes:
                deleted_mask[start:end] = b"\1" * (end - start)
        self.blocks = [
            (text, flags | _CHROME * is_deleted)
            for (text, flags), is_deleted in zip(self.blocks, deleted_mask)
        ]
        return sum(deleted_mask)

    def main_text(self) -> str:
        """Return the text without deleted subtrees or boilerplate, limited to the article if the page has one."""
        content_blocks = [
            (text, flags) for text, flags in self.blocks if not flags & _CHROME
        ]
        article_texts = [text for text, flags in content_blocks if flags & _ARTICLE]
        main_texts = [
            text
            for text, flags in content_blocks
            if flags & _MAIN and not flags & _LINK
        ]
        return "\n\n".join(
            article_texts
            or main_texts
            or [text for text, flags in content_blocks if not flags & _LINK]
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1][0])
        if tag == "br":
            self._pending.append((" ", self._open[-1][1]))
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            _, parent_flags, _, content = self._open[-1]
            flags = parent_flags | _classify_element(tag, attributes)
            if (
                tag == "h1"
                and self._open[-1][0] == "header"
                and self._open[-2][1] & _ARTICLE
            ):
                flags = self._open[-2][1]
            self._open.append(
                (tag, flags, len(self.blocks), [] if tag in _BLOCK_TAGS else content)
            )
            self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while closed_tag != tag and self._depths.get(tag):
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
            closed_tag, flags, start_block, content = self._open.pop()
            self._depths[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS and content:
                is_prose = closed_tag in _PROSE_TAGS or bool(flags & _ARTICLE)
                subtree_hash = hash_text(
                    f"{closed_tag} {is_prose}\n" + "\n".join(content)
                )
                self.subtrees.append(
                    (subtree_hash, is_prose, start_block, len(self.blocks))
                )
                self._open[-1][3].append(f"\t{subtree_hash}")

    def _end_block(self) -> None:
        if not self._pending:
            return
        fragments, self._pending = self._pending, []
        common_flags = -1
        for fragment, flags in fragments:
            if not fragment.isspace():
                common_flags &= flags
        filtered_text = "".join(
            [
                fragment
                for fragment, flags in fragments
                if not flags & ~common_flags & _CHROME
            ]
        )
        if text := " ".join(filtered_text.split()):
            self.blocks.append((text, common_flags))
            self._open[-1][3].append(text)


def _classify_element(tag: str, attributes: str) -> int:
    """Return an element's content flags based on its tag and attributes."""
    if tag in _BOILERPLATE_TAGS:
        return _CHROME
    flags = (
        _LINK
        if tag == "a"
        else _MAIN if tag == "main" else _ARTICLE if tag == "article" else 0
    )
    if attributes and tag not in ("html", "body", "main"):
        for name, value in _ATTRIBUTE.findall(attributes.lower()):
            value = value.strip("\"'")
            if (
                name == "hidden"
                or name == "style"
                and "display:none" in value.replace(" ", "")
            ):
                flags |= _CHROME
            elif name == "role" and value == "main":
                flags |= _MAIN
            elif name in ("class", "id", "role") and tag != "h1":
                filtered_value = " ".join(
                    token
                    for token in value.split()
                    if not token.startswith(_LAYOUT_HINTS)
                )
                flags |= (
                    0
                    if _BOILERPLATE_KEYWORDS.isdisjoint(
                        re.findall("[a-z]+", filtered_value)
                    )
                    else _CHROME
                )
    return flags
