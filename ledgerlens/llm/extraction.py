"""Main text of web pages, by a conditional random field over their blocks.

A page is a chain of text blocks, each either part of the article or not. What
speaks for a block are the elements around it, their class names and the shape
of its text; how labels follow each other is learned as well. The field is
trained on labelled pages by maximum likelihood and decoded by Viterbi.

The labelled pages are laid out by rule: articles in the containers that sites
use for them, among menus, notices, adverts, sidebars, forms, footers and
reader comments, some of them inside the article's own element.
"""

import random
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from .html_blocks import Block, blocks_of
from .texts import with_results

MAIN = "main"
TRAINING_PAGES, ROUNDS, RATE, PENALTY = 500, 200, 0.15, 1e-4

#: Elements and class names that sites give to articles.
ARTICLES = ("article", "main", "article post", "div content", "div post body", "div entry content", "div article text",
            "section story", "div main", "div page", "td", "div", "section")
#: The same for everything around them, by what it holds.
AROUND = {
    "menu": ("nav", "div menu", "ul navigation", "div nav", "div breadcrumb", "nav navbar", "div toc links"),
    "header": ("header", "div header", "div topbar", "div masthead logo", "div site header"),
    "footer": ("footer", "div footer", "div copyright", "div bottom legal", "footer site footer"),
    "side": ("aside", "div sidebar", "div widget", "aside related", "div recommended", "div popular trending", "div share social"),
    "notice": ("div notice", "div cookie consent", "div banner", "div alert", "div newsletter popup", "section gdpr notice", "div modal"),
    "advert": ("div ad", "div ads", "div advert", "aside advertisement", "div sponsored", "div promo", "section sponsor"),
    "form": ("form", "form search", "form login", "div subscribe form", "form contact"),
    "comments": ("section comments", "div comments", "ol commentlist", "div comment reply", "div discussion", "div responses", "ul comment"),
}


def _sentence(rng: random.Random, words: int) -> str:
    text = " ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(words))
    return text.capitalize() + rng.choice((".", ".", ".", "?", "!", ","))


def _wrapped(rng: random.Random, form: str, inner: str, label: str) -> str:
    tag, *names = form.split(" ")
    named = f' {rng.choice(("class", "class", "id"))}="{rng.choice(" -_").join(names)}"' if names else ""
    return f'<{tag}{named} data-label="{label}">{inner}</{tag}>'


def _around(rng: random.Random, kind: str) -> str:
    short = lambda: _sentence(rng, rng.randint(1, 4)).rstrip(".?!,")
    if kind == "menu":
        inner = "".join(f'<li><a href="#">{short()}</a></li>' for _ in range(rng.randint(2, 8)))
    elif kind == "form":
        inner = f"<label>{short()}</label><p>{_sentence(rng, rng.randint(2, 12))}</p><button>{short()}</button>"
    elif kind == "comments":
        inner = f"<h3>{short()}</h3>" + "".join(f"<p>{_sentence(rng, rng.randint(2, 50))}</p>" for _ in range(rng.randint(1, 6)))
    elif kind == "side":
        inner = f"<h3>{short()}</h3>" + "".join(f'<p><a href="#">{_sentence(rng, rng.randint(2, 12))}</a></p>' for _ in range(rng.randint(1, 5)))
    else:
        inner = rng.choice(("{}", "<p>{}</p>")).format(rng.choice(("", "", "&copy; ")) + _sentence(rng, rng.randint(2, 25)))
    return _wrapped(rng, rng.choice(AROUND[kind]), inner, "other")


def layout_page(rng: random.Random) -> str:
    """A labelled page: every element around text has ``data-label``."""
    body = [f"<h1>{_sentence(rng, rng.randint(2, 12)).rstrip('.')}</h1>"] * (rng.random() < 0.9)
    for _ in range(rng.randint(1, 14)):
        text = _sentence(rng, rng.choice((1, 3, 8, 20, 60, 150)))
        body.append(rng.choice(("<p>{}</p>",) * 8 + ("<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>",
                                                     "<pre>{}</pre>", "<p><a href='#'>{}</a> and more</p>", "<div>{}</div>")).format(text))
    for kind in rng.sample(("advert", "side", "comments", "form", "notice", "header"), rng.choice((0, 1, 2, 3))):
        body.insert(rng.randint(1, len(body)) if kind != "comments" else len(body), _around(rng, kind))
    kinds = [k for k in AROUND for _ in range(rng.choice((0, 1, 1, 2)))]
    above = [k for k in kinds if k in ("menu", "header", "notice", "advert") or k in ("side", "form") and rng.random() < 0.4]
    below = [k for k in kinds if k not in above]
    rng.shuffle(above)
    rng.shuffle(below)
    return "<body>{}{}{}</body>".format("".join(_around(rng, k) for k in above),
                                        _wrapped(rng, rng.choice(ARTICLES), "".join(body), MAIN),
                                        "".join(_around(rng, k) for k in below))


def features(block: Block) -> list[str]:
    """What speaks for or against a block: its surroundings and its text's shape."""
    size, words = len(block.text), block.text.count(" ") + 1
    return [*block.features, "any", f"words {min(words.bit_length(), 7)}", f"linked {4 * block.linked // max(size, 1)}",
            "sentence" if block.text[-1] in ".!?…。" else "fragment", "mark" if block.text[0] in "©®|»›" else "no mark"]


class BlockField:
    """A linear-chain conditional random field with two labels, 1 for the
    article. ``weights`` favour 1; ``follow[a, b]`` scores b after a."""

    def __init__(self, pages: list[list[Block]]):
        names = sorted({f for page in pages for block in page for f in features(block)})
        number = {name: i for i, name in enumerate(names, 1)}
        longest, most = max(map(len, pages)), max(len(features(b)) for p in pages for b in p)
        found = np.zeros((len(pages), longest, most), dtype=np.int64)  # 0: no feature
        truth, there = np.zeros((len(pages), longest), dtype=np.int64), np.zeros((len(pages), longest), dtype=bool)
        for p, page in enumerate(pages):
            for b, block in enumerate(page):
                own = [number[f] for f in features(block)]
                found[p, b, :len(own)] = own
                truth[p, b], there[p, b] = block.label == MAIN, True
        theta, moment, speed = np.zeros(len(names) + 5), 0.0, 0.0
        for step in range(1, ROUNDS + 1):
            gradient = self._gradient(theta, found, truth, there) / len(pages) - PENALTY * theta
            moment, speed = 0.9 * moment + 0.1 * gradient, 0.99 * speed + 0.01 * gradient ** 2
            theta += RATE * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        self.weights = dict(zip(names, theta[1:-4].tolist()))
        self.follow = theta[-4:].reshape(2, 2).tolist()

    @staticmethod
    def _gradient(theta: np.ndarray, found: np.ndarray, truth: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Observed less expected counts of features and of label pairs."""
        weights, follow = np.append(0.0, theta[1:-4]), theta[-4:].reshape(2, 2)
        own = np.stack([np.zeros(truth.shape), weights[found].sum(axis=2)], axis=2)
        pages, length = truth.shape
        ahead, back = own.copy(), np.zeros_like(own)
        for t in range(1, length):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + follow, axis=1) + own[:, t]
            ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        for t in range(length - 2, -1, -1):
            step = np.logaddexp.reduce(follow + (own[:, t + 1] + back[:, t + 1])[:, None], axis=2)
            back[:, t] = np.where(there[:, t + 1, None], step, 0)
        chance = np.exp(ahead + back - total[:, None, None])[:, :, 1]
        miss = np.where(there, truth - chance, 0)
        out = np.zeros(len(theta))
        out[:-4] = np.bincount(found.reshape(-1), np.repeat(miss.reshape(-1), found.shape[2]), len(theta) - 4)
        out[0] = 0
        pair = np.exp(ahead[:, :-1, :, None] + follow + (own + back)[:, 1:, None] - total[:, None, None, None])
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[:, :-1][there[:, 1:]], truth[:, 1:][there[:, 1:]]), 1)
        out[-4:] = (seen - (pair * there[:, 1:, None, None]).sum(axis=(0, 1))).reshape(-1)
        return out

    def decode(self, page: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        (oo, om), (mo, mm) = self.follow
        other = main = 0.0
        back: list[tuple[bool, bool]] = []
        for at, block in enumerate(page):
            own = sum(self.weights.get(f, 0.0) for f in features(block))
            if at:
                back.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm) + own
            else:
                main = own
        labels = [main > other]
        for from_other, from_main in reversed(back):
            labels.append(from_main if labels[-1] else from_other)
        return labels[::-1] if page else []


@lru_cache(maxsize=1)
def block_field(pages: int = TRAINING_PAGES, seed: int = 7) -> BlockField:
    """The field trained on ``pages`` labelled layouts."""
    rng = random.Random(seed)
    return BlockField([blocks_of(layout_page(rng)) for _ in range(pages)])


def main_text(html: str | None, field: BlockField) -> str:
    blocks = blocks_of(html)
    return "\n".join(block.text for block, keep in zip(blocks, field.decode(blocks)) if keep)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text", field: BlockField | None = None) -> DataFrame:
    """``pages`` with the article of each page: its blocks in order, one per
    line, with white space inside a block turned into single spaces.

    NULL, empty pages and pages without an article give an empty text. An input
    column named like ``text`` is replaced.
    """
    model = field or block_field()

    @F.pandas_udf(T.StringType())
    def extract(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(s, model) for s in sources], dtype=object)
    return with_results(pages, {text: extract(F.col(f"`{html}`"))})
