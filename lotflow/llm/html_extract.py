"""Main-text extraction from web pages with a recurrent block labeller.

A bidirectional LSTM reads the blocks of a page in order and tells main text from
everything around it, using the whole page as context. It is trained on pages
composed from the crawl's own text in many common layouts, whose labels are
known by construction.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.llm.html_blocks import FEATURES, PathFeatures, page_blocks

#: Pages whose text the training layouts are composed from.
SAMPLE_PAGES = 200
LAYOUTS, EPOCHS, HIDDEN = 1_200, 8, 24

#: Ways to mark up the article. Nested elements are separated by spaces.
ARTICLES = """article|main|main article|div#content|div.post-content|div.entry-content|div.article-body|section.story|
div#main div.post|div.text|article.post div.body|div.container div.content|article div.entry|section.article|td.content""".replace("\n", "").split("|")
#: Ways to mark up what surrounds it, each with the elements that hold its texts.
SURROUNDINGS = """nav ul>li a|nav>a|ul.menu>li a|div.navigation>a|div#nav ul>li a|div.breadcrumbs>a|header>h1|header.site-header div.logo>a|header>p|
div.header>p|div#header>span|footer>p|footer|div.footer>p|div#footer ul>li a|footer.site-footer div.copyright|aside>p|aside.sidebar ul>li a|
div.sidebar>h3|div#sidebar>p|div.widget>p|div.ad|div.ads|div.advert>p|div.advertisement|div.sponsored>p|div.promo>p|div.banner|
div.cookie-notice>p|div#cookie-banner|div.notice>p|div.consent>p|div.alert|div.popup>p|div.modal>p|form>label|form.search>label|form.contact>p|
form.newsletter>button|div.subscribe>p|div.login form>label|div.comments div.comment>p|section#comments>p|ol.comment-list li.comment>p|
div#comments article.comment>p|section.comments h2|div.reviews>p|div.related ul>li a|div.share>a|div.social>a|div.tags>a|div.pagination>a|
div.author-bio>p|dialog>p|menu>li a|div.disclaimer>p|div.replies>p|div.discussion>p""".replace("\n", "").split("|")


def _open(markup: str) -> tuple[str, str]:
    start, end = "", ""
    for element in markup.split():
        tag, mark, name = element.replace("#", ".#", 1).partition(".")
        attribute = f' id="{name[1:]}"' if name.startswith("#") else f' class="{name}"' if mark else ""
        start, end = f"{start}<{tag}{attribute}>", f"</{tag}>{end}"
    return start, end


#: Stands before every block of main text in a composed page; a private-use character no text holds.
_MAIN = "\ue000"


def compose_page(random: np.random.Generator, texts: list[str]) -> str:
    """A page in a random layout, its main text marked by ``_MAIN``."""

    def text(words: int) -> str:
        found = texts[random.integers(len(texts))].split()
        at = random.integers(max(1, len(found) - words))
        return " ".join(found[at : at + words]).replace(_MAIN, "").replace("&", "&amp;").replace("<", "&lt;") or "text"

    def surrounding() -> str:
        markup, _, leaf = SURROUNDINGS[random.integers(len(SURROUNDINGS))].partition(">")
        start, end = _open(markup)
        long = random.random() < 0.3
        leaves = [_open(leaf) for _ in range(random.integers(1, 8) if leaf else 1)]
        return start + "".join(a + text(int(random.integers(10, 60) if long else random.integers(1, 12))) + b for a, b in leaves) + end

    parts = []
    for k in range(int(random.integers(1, 16))):
        tag = "h1" if k == 0 and random.random() < 0.7 else random.choice(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"])
        main = _MAIN + text(int(random.integers(1, 120) if tag == "p" else random.integers(1, 15)))
        parts.append(f"<{tag}>{main}</{tag}>" if random.random() < 0.9 else f"<{tag}><b>{main}</b><br></{tag}>")
        if random.random() < 0.06:
            parts.append(surrounding())
    if random.random() < 0.3:
        parts.append(surrounding())
    start, end = _open(ARTICLES[random.integers(len(ARTICLES))])
    before = "".join(surrounding() for _ in range(random.integers(0, 5)))
    after = "".join(surrounding() for _ in range(random.integers(0, 5)))
    wrap = _open("div.page") if random.random() < 0.3 else ("", "")
    return f"<html><body>{wrap[0]}{before}{start}{''.join(parts)}{end}{after}{wrap[1]}</body></html>"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """LSTM states for gate inputs of shape (steps, pages, 4 * hidden), and what training needs of each step."""
    size = recurrent.shape[0]
    state = cell = np.zeros((inputs.shape[1], size), inputs.dtype)
    states, steps = np.zeros((*inputs.shape[:2], size), inputs.dtype), []
    for k, given in enumerate(inputs):
        gates = given + state @ recurrent
        take, keep, show = np.split(_sigmoid(gates[:, : 3 * size]), 3, axis=1)
        new, before, previous = np.tanh(gates[:, 3 * size :]), cell, state
        cell = keep * before + take * new
        seen = np.tanh(cell)
        states[k] = state = show * seen
        steps.append((take, keep, show, new, before, seen, previous))
    return states, steps


def _read_back(gradient: np.ndarray, steps: list[tuple], recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and the recurrent weights, given those of the states."""
    inputs = np.zeros((*gradient.shape[:2], recurrent.shape[1]), gradient.dtype)
    weights, state, cell = np.zeros_like(recurrent), 0, 0
    for k in range(len(steps) - 1, -1, -1):
        take, keep, show, new, before, seen, previous = steps[k]
        state = state + gradient[k]
        cell = cell + state * show * (1 - seen**2)
        inputs[k] = np.concatenate(
            [cell * new * take * (1 - take), cell * before * keep * (1 - keep), state * seen * show * (1 - show), cell * take * (1 - new**2)], axis=1
        )
        weights += previous.T @ inputs[k]
        state, cell = inputs[k] @ recurrent.T, cell * keep
    return inputs, weights


class BlockLabeller:
    """A bidirectional LSTM that gives every block of a page its odds of being main text."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        # Input weights, biases and recurrent weights forwards, the same backwards, then the output layer.
        self.parts = [x for _ in range(2) for x in (weights(FEATURES, 4 * HIDDEN), np.zeros(4 * HIDDEN, np.float32), weights(HIDDEN, 4 * HIDDEN))]
        self.parts += [weights(2 * HIDDEN, 1), np.zeros(1, np.float32)]

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Padded features, where blocks are, and the index that turns every page around."""
        lengths = np.array([len(x) for x in pages])
        rows = np.zeros((lengths.max(), len(pages), FEATURES), np.float32)
        for k, page in enumerate(pages):
            rows[: len(page), k] = page
        step = np.arange(len(rows))[:, None]
        held = step < lengths
        return rows, held, np.where(held, lengths - 1 - step, step)

    def _forward(self, rows: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
        across, kept, sides = np.arange(rows.shape[1])[None, :], [], []
        for k, order in ((0, None), (3, back)):
            given = rows @ self.parts[k] + self.parts[k + 1]
            states, steps = _read(given if order is None else given[order, across], self.parts[k + 2])
            kept.append(steps)
            sides.append(states if order is None else states[order, across])
        both = np.concatenate(sides, axis=2)
        return (both @ self.parts[6])[:, :, 0] + self.parts[7], kept, both

    def odds(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Log-odds of main text for the blocks of every page."""
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((k for k, x in enumerate(pages) if len(x)), key=lambda k: len(pages[k]))
        for at in range(0, len(order), 64):
            own = order[at : at + 64]
            rows, _, back = self._batch([pages[k] for k in own])
            logits = self._forward(rows, back)[0]
            for column, k in enumerate(own):
                found[k] = logits[: len(pages[k]), column]
        return found

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS, rate: float = 0.01, seed: int = 5) -> None:
        """Fit to labelled pages by gradient descent with momentum and scaled steps."""
        random, count = np.random.default_rng(seed), 0
        mean, square = [np.zeros_like(x) for x in self.parts], [np.zeros_like(x) for x in self.parts]
        by_length = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        groups = [by_length[k : k + 32] for k in range(0, len(by_length), 32)]
        for epoch in range(epochs):
            for group in random.permutation(len(groups)):
                own = groups[group]
                rows, held, back = self._batch([pages[k] for k in own])
                truth = np.zeros(held.shape, np.float32)
                for column, k in enumerate(own):
                    truth[: len(labels[k]), column] = labels[k]
                logits, kept, both = self._forward(rows, back)
                error = ((_sigmoid(logits) - truth) * held / held.sum())[:, :, None].astype(np.float32)
                across, sides = np.arange(rows.shape[1])[None, :], error @ self.parts[6].T
                gradients = []
                for k, order, side in ((0, None, sides[:, :, :HIDDEN]), (3, back, sides[:, :, HIDDEN:])):
                    given, recurrent = _read_back(side if order is None else side[order, across], kept[k // 3], self.parts[k + 2])
                    given = given if order is None else given[order, across]
                    gradients += [np.tensordot(rows, given, ((0, 1), (0, 1))), given.sum(axis=(0, 1)), recurrent]
                gradients += [np.tensordot(both, error, ((0, 1), (0, 1))), error.sum(axis=(0, 1))]
                count += 1
                step = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**count) / (1 - 0.9**count)
                for k, gradient in enumerate(gradients):
                    mean[k] = 0.9 * mean[k] + 0.1 * gradient
                    square[k] = 0.999 * square[k] + 0.001 * gradient**2
                    self.parts[k] = self.parts[k] - (step * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)


def labelled_layouts(texts: list[str], count: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Features and labels of composed pages."""
    random, paths, pages, labels = np.random.default_rng(seed), PathFeatures(), [], []
    for _ in range(count):
        html = compose_page(random, texts)
        labels.append(np.array([x.startswith(_MAIN) for x in page_blocks(html, paths)[0]], np.float32))
        pages.append(page_blocks(html.replace(_MAIN, ""), paths)[1])
    return pages, labels


def fit_extractor(pages: DataFrame, html: str = "html") -> BlockLabeller:
    """Train a labeller on layouts composed from the text of at most SAMPLE_PAGES pages, picked by a hash of the page."""
    rows = pages.select(F.col(html).alias("html")).where("html is not null").orderBy(F.xxhash64("html")).limit(SAMPLE_PAGES).collect()
    paths = PathFeatures()
    texts = [block for row in rows for block in page_blocks(row["html"], paths)[0]] or ["one two three four five six seven eight nine ten."]
    labeller = BlockLabeller()
    labeller.train(*labelled_layouts(texts, LAYOUTS, 1))
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller, html: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``, the main text of every page, replacing a column of that name.

    Blocks keep their order and are joined by one space. A page that is null,
    empty or without main text has an empty text. Rows do not affect one another.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def main_text(values: pd.Series) -> pd.Series:
        found, model = [], shared.value
        for at in range(0, len(values), 512):
            # Paths are remembered for a few hundred pages, which bounds what a worker holds.
            paths = PathFeatures()
            split = [page_blocks(x or "", paths) for x in values.iloc[at : at + 512]]
            for (blocks, _), odds in zip(split, model.odds([features for _, features in split])):
                found.append(" ".join(block for block, x in zip(blocks, odds) if x > 0))
        return pd.Series(found, dtype=object)

    return pages.withColumn(text, main_text(F.col(html)))
