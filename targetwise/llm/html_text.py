"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from statistics import mean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|([^<]+|<)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")

# Elements without content, elements whose content is no markup, and elements that start a block.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section summary table tbody "
    "tfoot thead tr ul".split())
# An opening tag ends an open element of these names, up to the nearest container.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Elements, roles and names of class and id that mark what is not the page's own text.
NOISE_TAGS = frozenset("head nav footer aside button select dialog menu search".split()) | RAW
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion "
    "related reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
NOISE_NAMES = frozenset(
    "related-posts share-buttons site-footer site-header site-navigation main-navigation comment-list comments-area".split())
# Words that say nothing by themselves beside a noise word.
PLAIN_WORDS = frozenset(
    "area bar block body bottom box button card container content form header inner item left link links list module now panel right "
    "section site slot top unit us wrap wrapper".split())
ARTICLES = frozenset(("article", "main"))
# Text in such elements weighs so much against the rest of the page.
ARTICLE_WEIGHT = 3
# Elements that may lie within each other; deeper ones count as their neighbours.
DEEPEST = 512
# Text of this length and with so many marks is surely prose; more adds nothing to the score of its path.
PROSE = (80, 3)
_MARKS = re.compile(r"[.,;:!?、。，！？،؟।]")


def _is_noise_name(name: str) -> bool:
    words = {w for w in re.split(r"[_\d-]+", name) if w}
    noise = words & NOISE_WORDS
    # What comes first in a name is what the element is; "content-sidebar" is the content beside a sidebar.
    return bool(noise) and words - noise <= PLAIN_WORDS and not name.startswith(("content", "body"))


def _is_noise(tag: str, attributes: str, within: bool) -> bool | None:
    """Whether an element is noise; None if only its name or a form says so, which what it holds can refute.

    A name counts if it is listed, or made of noise words, plain words and numbers: ``cookie-notice`` and ``ad-slot-3`` do,
    ``has-sidebar`` and ``content-sidebar-wrap`` do not.
    """
    if tag in NOISE_TAGS or tag == "header" and not within:
        return True
    named = tag == "form"
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in NOISE_ROLES:
            return True
        if name in ("class", "id") and tag not in ("html", "body"):
            named |= any(n in NOISE_NAMES or _is_noise_name(n) for n in value.split())
    return None if named else False


def _without_noise(found: list[tuple[tuple[str, ...], str, tuple[tuple[int, str, int], ...], float]]) -> list[tuple[tuple[str, ...], str, float]]:
    """Drop the blocks in elements that may be noise, unless those hold the page's own text.

    They do if they hold a main element. If no article stands outside of them,
    so do those with an article or most of the text; a form with most of the
    text always does.
    """
    total = sum(len(words) for _, words, _, _ in found)
    article = any(not doubts and ARTICLES.intersection(path) for path, _, doubts, _ in found)
    sizes, held = defaultdict(int), defaultdict(set)
    for path, words, doubts, _ in found:
        for element in doubts:
            sizes[element] += len(words)
            held[element].update(ARTICLES.intersection(path[element[2]:]))
    own = {e for e in sizes if "main" in held[e] or 2 * sizes[e] > total and (e[1] == "form" or not article) or held[e] and not article}
    return [(path, words, linked) for path, words, doubts, linked in found if own.issuperset(doubts)]


def _blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Tag path, text and share of link text of each block that no noise element holds, in page order."""
    stack: list[tuple[str, bool]] = []
    found: list[tuple[tuple[str, ...], str, tuple[tuple[int, str, int], ...], float]] = []
    # Place in the page, tag and depth of each open element that may be noise, with its depth in the stack.
    doubts: list[tuple[int, tuple[int, str, int]]] = []
    text: list[str] = []
    # Characters of the block within links, and elements left out of the stack for their depth.
    linked, links, deeper = 0, 0, Counter()

    def end_block() -> None:
        nonlocal linked
        if words := " ".join(unescape("".join(text)).split()):
            found.append((tuple(t for t, _ in stack if t in BLOCKS), words, tuple(e for _, e in doubts), linked / len(words)))
        text.clear()
        linked = 0

    def cut(depth: int) -> None:
        if any(t in BLOCKS for t, _ in stack[depth:]) or doubts and doubts[-1][0] >= depth:
            end_block()
        nonlocal links
        links -= sum(t == "a" for t, _ in stack[depth:])
        del stack[depth:]
        while doubts and doubts[-1][0] >= depth:
            doubts.pop()

    at, size = 0, len(page)
    while at < size and (token := _TOKEN.match(page, at)):
        at = token.end()
        closing, tag, attributes, words = token.groups()
        if words is not None:
            if not (stack and stack[-1][1]):
                text.append(words)
                linked += len(words.strip()) if links else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if deeper[tag]:
                deeper[tag] -= 1
                continue
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                cut(depth)
            continue
        if tag == "br" or tag in ("td", "th"):
            text.append(" ")
        if tag in VOID:
            if tag == "hr":
                end_block()
            continue
        if tag == "svg" and attributes.rstrip().endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if tag in BLOCKS:
            end_block()
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p":
                    cut(i)
                    break
                if stack[i][0] in ("table", "button"):
                    break
        if tag in CLOSES:
            ends, holders = CLOSES[tag]
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    cut(i)
                    break
                if stack[i][0] in holders:
                    break
        if len(stack) >= DEEPEST:
            deeper[tag] += 1
        elif not attributes.rstrip().endswith("/") or tag != "path":
            held = bool(stack) and stack[-1][1]
            noise = held or _is_noise(tag, attributes, any(t in ARTICLES for t, _ in stack))
            if noise is not False and not held:
                end_block()
            if noise is None:
                doubts.append((len(stack), (at, tag, sum(t in BLOCKS for t, _ in stack))))
            stack.append((tag, bool(noise)))
            links += tag == "a"
    end_block()
    return _without_noise(found)


def main_text(page: str) -> str:
    """Text of the page's article, one line per block.

    Length outside of links and punctuation are averaged over the blocks of
    each tag path, up to those of plain prose, so that no long path outdoes the
    others, smoothed over neighbouring paths in page order, and multiplied.
    Paths at or above the mean score hold content, and so does everything else
    in the deepest element that all content paths share, but for paths whose
    text is mostly links: menus, tags and teasers.

    Text in article and main elements weighs more. If it outweighs the rest,
    only it is looked at, and all of the element counts; otherwise, as with a
    teaser card beside a story in plain elements, only the rest is. A headline
    (``h1``) before the content belongs to it.
    """
    blocks = _blocks(page)
    of_path = defaultdict(list)
    for path, words, linked in blocks:
        of_path[path].append((len(words) * (1 - min(1.0, linked)), 1 + len(_MARKS.findall(words)), len(words)))
    menus = {p for p, found in of_path.items() if 2 * sum(own for own, _, _ in found) < sum(n for _, _, n in found)}
    inside = {p for p in of_path if ARTICLES.intersection(p)}
    amount = [sum(own for p, found in of_path.items() if (p in inside) == side for own, _, _ in found) for side in (True, False)]
    article = bool(inside - menus) and ARTICLE_WEIGHT * amount[0] >= amount[1]
    paths = [p for p in of_path if p not in menus and (p in inside) == article]
    if not paths:
        return ""
    ratio = [tuple(min(mean(x), most) for x, most in zip(list(zip(*of_path[p]))[:2], PROSE)) for p in paths]
    smooth = [tuple(mean(x) for x in zip(*ratio[max(0, i - 1) : i + 2])) for i in range(len(ratio))]
    score = {p: own[0] * own[1] * near[0] * near[1] for p, own, near in zip(paths, ratio, smooth)}
    content = [p for p, s in score.items() if s >= mean(score.values())] or list(score)
    shared = 0
    while all(len(p) > shared + 1 and p[shared] == content[0][shared] for p in content):
        shared += 1
    holder = content[0][:shared]
    if article:
        holder = holder[: min(i for i, t in enumerate(content[0]) if t in ARTICLES) + 1]
    held = [path in score and path[: len(holder)] == holder for path, _, _ in blocks]
    headline = next((i for i in range(held.index(True) - 1, -1, -1) if "h1" in blocks[i][0]), None)
    return "\n".join(words for i, (_, words, _) in enumerate(blocks) if held[i] or i == headline)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, and ``n_chars``, its code points, to ``pages(html)``.

    Pages are read whole. A null page counts as empty; a page without main
    text gets an empty one. Other columns stay, but must not have those names.
    """

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return pages.withColumn("text", of("html")).withColumn("n_chars", F.char_length("text").cast("long"))
