"""Generate training examples for the block labeller from unlabelled pages.

Blocks of real pages are labelled wherever the markup is unambiguous. To cover the remaining cases, the pages'
texts are also rendered in random synthetic layouts with known labels, both with and without semantic markup.
"""

import math
from collections.abc import Sequence
from html import escape
from random import Random
from string import ascii_lowercase

from roadledger.llm.html_blocks import (
    BLOCK_TAGS,
    REGION_BITS,
    REGIONS,
    TAG_BITS,
    Block,
    BlockParser,
)

# A private-use character that tags the main text of a layout until its blocks have been labelled.
MAIN_CONTENT_MARKER = "\ue000"
MAX_BLOCK_LENGTH = 300
PLACEHOLDER_TEXT = "Some plain words stand in here, where the pages have no text of their own to learn from."


def infer_labels_from_markup(page: Sequence[Block]) -> list[float]:
    """Label each block 1 if it is only in content regions, 0 if it is only in other regions, and NaN otherwise.

    Outside an article element, a content region may just be a page wrapper, so only blocks whose parent
    has the most text are labelled 1.
    """
    max_parent_chars = max((block.parent.chars for block in page), default=0)

    def infer_label(block: Block) -> float:
        regions = block.path & sum(REGION_BITS.values())
        if regions != REGION_BITS["content"]:
            return 0.0 if regions and not regions & REGION_BITS["content"] else math.nan
        in_main_container = (
            block.path >> TAG_BITS["article"] & 1
            or block.parent.chars == max_parent_chars
        )
        return 1.0 if in_main_container and block.linked_share < 0.5 else math.nan

    return list(map(infer_label, page))


class LayoutGenerator:
    """Generates random synthetic page layouts from the given texts."""

    def __init__(self, texts: Sequence[str], seed: int) -> None:
        self._texts = [
            escape(text.replace(MAIN_CONTENT_MARKER, "?")).split()[-MAX_BLOCK_LENGTH:]
            for text in texts or [PLACEHOLDER_TEXT]
        ]
        self._random = Random(seed)
        self._reader = BlockParser()

    def example(self) -> tuple[list[Block], list[float]]:
        """Generate a synthetic page and return its blocks and their labels."""
        self._marked_share = self._random.choice([0.0, 0.5, 0.8, 1.0, 1.0])
        top = self._some(
            notice=0.35, header=0.6, menu=0.8, advert=0.35, form=0.15, hidden=0.1
        )
        before_article = self._some(menu=0.15, sidebar=0.25)
        after_article = self._some(comments=0.55, sidebar=0.5, form=0.2)
        middle = before_article + self._article() + after_article
        middle = (
            self._region("content", middle, ["main"]) if self._chance(0.3) else middle
        )
        middle = self._box(middle) if self._chance(0.3) else middle
        page = top + middle + self._some(advert=0.2, menu=0.15, footer=0.8, notice=0.2)
        page = self._article() if self._chance(0.05) else page
        blocks = self._reader.read(
            self._random.choice(
                [page] * 6 + [self._box(page)] * 3 + [f"<form>{page}</form>"]
            )
        )
        labels = [float(MAIN_CONTENT_MARKER in block.text) for block in blocks]
        return [
            block._replace(text=block.text.replace(MAIN_CONTENT_MARKER, ""))
            for block in blocks
        ], labels

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(self, max_words: int | None = None) -> str:
        return " ".join(
            self._random.choice(self._texts)[
                -self._random.randint(1, max_words) if max_words else 0 :
            ]
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(max_words)}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        return self._random.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links), "<p>".join(links)]
        )

    def _box(self, inner_html: str, class_name: str = "") -> str:
        noise_classes = (
            "".join(self._random.choices(ascii_lowercase, k=7))
            for _ in range(self._random.randint(0, 2))
        )
        attributes = f' class="{class_name} {" ".join(noise_classes)}"'
        if self._chance(0.1):
            return f"<table><tr><td{attributes}>{inner_html}</table>"
        tag = self._random.choice(["div", "div", "div", "section"])
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def _region(
        self,
        region: str,
        inner_html: str,
        names: Sequence[str] = (),
        marked: bool = False,
    ) -> str:
        if not marked and not self._chance(self._marked_share):
            return self._box(inner_html)
        names = names or REGIONS[region].split()
        tags = [name for name in names if name in BLOCK_TAGS]
        if tags and self._chance(0.5):
            tag = self._random.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        return self._box(inner_html, self._random.choice(names))

    def _some(self, **probabilities: float) -> str:
        parts = [
            self._boilerplate(region)
            for region, probability in probabilities.items()
            if self._chance(probability)
        ]
        return "".join(
            self._random.sample(parts, len(parts)) if self._chance(0.3) else parts
        )

    def _boilerplate(self, region: str, marked: bool = False) -> str:
        marked = marked or region == "hidden" or self._chance(self._marked_share)
        heading = "<h{0}>{1}</h{0}>".format(
            self._random.randint(1 + (region != "header"), 4), self._words(3)
        )
        if region == "comments":
            tag = self._random.choice(
                ["div", "li", "article"] if marked else ["div", "li"]
            )
            comment_count = self._random.randint(1, 5)
            author_template = self._random.choice(
                ["", "{}", "<a>{}</a>", "<div>{}</div>"]
            )
            inner_html = "".join(
                f"<{tag}>{author_template.format(self._words(3))}<p>{self._words()}</{tag}>"
                for _ in range(comment_count)
            )
        elif region in ("menu", "sidebar"):
            inner_html = (
                self._links(2)
                if region == "menu"
                else self._links(8) + f"<p>{self._words(30)}" * self._chance(0.3)
            )
        else:
            inner_html = self._random.choice(["", "<p>"]) + self._words(
                5 if region in ("header", "form") else 20
            )
            inner_html += self._random.choice(
                [
                    "",
                    "",
                    f" <a>{self._words(2)}</a>",
                    f"<button>{self._words(2)}</button>",
                ]
            )
        # Inside a region marked as boilerplate, even prose is not main content.
        if marked and self._chance(0.35):
            inner_html = "".join(
                f"<p>{self._words()}</p>" for _ in range(self._random.randint(1, 4))
            )
            inner_html = (
                self._region("content", inner_html)
                if region not in ("form", "header") and self._chance(0.3)
                else inner_html
            )
        inner_html = heading * self._chance(0.35) + inner_html
        return (
            self._region(region, inner_html, marked=True)
            if marked
            else self._box(inner_html)
        )

    def _article(self) -> str:
        def make_main_text(max_words: int | None = None) -> str:
            return MAIN_CONTENT_MARKER + self._words(max_words)

        def make_extra_element() -> str:
            tag = self._random.choice(
                ["blockquote", "dd", "figcaption", "h2", "h3", "h4", "pre"]
            )
            boilerplate_region = self._random.choice(
                sorted(REGIONS.keys() - {"content", "header"})
            )
            return self._random.choice(
                [
                    f"<{tag}>{make_main_text(12)}</{tag}>",
                    f"<p>{make_main_text(30)} <a>{make_main_text(8)}</a></p>",
                    "<{0}><li>{1}<li>{2}</{0}>".format(
                        self._random.choice(["ol", "ul"]),
                        make_main_text(10),
                        make_main_text(),
                    ),
                    "<{0}><p>{1}</{0}>".format(
                        self._random.choice(["blockquote", "dl", "figure", "section"]),
                        make_main_text(),
                    ),
                    f"<table><tr><th>{make_main_text(2)}<td>{make_main_text(8)}</table>",
                    *[self._boilerplate(boilerplate_region, marked=True)] * 2,
                ]
            )

        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br>"]
        )
        paragraph_count = self._random.choice([1, 2, 3, 4, 6, 9, 14])
        body = "".join(
            paragraph_template.format(make_main_text())
            + (make_extra_element() if self._chance(0.3) else "")
            for _ in range(paragraph_count)
        )
        title = self._random.choice(
            ["", "<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>"]
        ).format(make_main_text(12))
        marked = self._chance(self._marked_share)
        inner_html = (
            f"<header>{title}</header>" if marked and self._chance(0.2) else title
        ) + (self._box(body) if self._chance(0.3) else body)
        return (
            self._region("content", inner_html, marked=True)
            if marked
            else self._box(inner_html)
        )
