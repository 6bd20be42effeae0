"""Main text of web pages: a linear-chain conditional random field labels the leaf blocks of a page.

Every block is main text or not. Its ancestors' tags and names and the look of its text speak for
one or the other, and so does the label of the block before it. The weights come from labelled
pages; Viterbi decoding picks the best labelling of a whole page.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.llm.page_blocks import Block, page_blocks
from assay.llm.page_examples import example_pages
from assay.session import read_table

EPOCHS = 12
RATE = 0.3
PENALTY = 1e-3


class BlockField:
    """Weights of the random field. Features score "main text" against "other", pairs score neighbours."""

    def __init__(self) -> None:
        self.features: dict[str, float] = defaultdict(float)
        self.pairs = np.zeros((2, 2))

    def emissions(self, blocks: list[Block]) -> list[float]:
        weights = self.features
        return [sum(weights.get(f, 0.0) for f in b.features) for b in blocks]

    def train(self, pages: list[list[Block]]) -> "BlockField":
        """Adaptive gradient steps on the likelihood of whole labellings, one page at a time."""
        squares: dict[str, float] = defaultdict(lambda: 1e-6)
        pair_squares = np.full((2, 2), 1e-6)
        for _ in range(EPOCHS):
            for blocks in pages:
                if not blocks:
                    continue
                labels = [int(b.is_main) for b in blocks]
                single, pair = self._marginals(self.emissions(blocks))
                for block, label, p in zip(blocks, labels, single.tolist()):
                    for f in block.features:
                        slope = p - label + PENALTY * self.features[f]
                        squares[f] += slope**2
                        self.features[f] -= RATE * slope / squares[f] ** 0.5
                for a, b in zip(labels, labels[1:]):
                    pair[a, b] -= 1
                pair_squares += pair**2
                self.pairs -= RATE * pair / np.sqrt(pair_squares)
        self.features = dict(self.features)
        return self

    def _marginals(self, emissions: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each block is main text, and expected counts of neighbouring labels."""
        n = len(emissions)
        scores = np.stack([np.zeros(n), np.array(emissions)], axis=1)
        forward, backward = scores.copy(), np.zeros((n, 2))
        for i in range(1, n):
            forward[i] += np.logaddexp(*(forward[i - 1][:, None] + self.pairs))
        for i in range(n - 2, -1, -1):
            backward[i] = np.logaddexp(*(self.pairs + scores[i + 1] + backward[i + 1]).T)
        total = np.logaddexp(*forward[-1])
        pair = np.zeros((2, 2))
        for i in range(n - 1):
            pair += np.exp(forward[i][:, None] + self.pairs + scores[i + 1] + backward[i + 1] - total)
        return np.exp(forward[:, 1] + backward[:, 1] - total), pair

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most likely labelling of a page (Viterbi)."""
        if not blocks:
            return []
        (stay, enter), (leave, remain) = self.pairs.tolist()
        other, main, came_from = 0.0, 0.0, []
        for i, score in enumerate(self.emissions(blocks)):
            if i:
                came_from.append((leave + main > stay + other, remain + main >= enter + other))
                other, main = max(stay + other, leave + main), max(enter + other, remain + main)
            main += score
        out = [bool(main >= other)]
        for from_main in reversed(came_from):
            out.append(from_main[out[-1]])
        return out[::-1]


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """Every row of `pages` with `text`: the main blocks in page order, joined by line feeds.

    pages: any columns, among them html; a column named text is replaced. labelled: training pages
    with marked main text, by default the library's examples. A null or empty page, or one without
    main text, gives an empty text. Rows are handled one by one; no text is cut.
    """
    field = BlockField().train([page_blocks(p) for p in (example_pages() if labelled is None else labelled)])
    kept = pages.drop("text")
    schema = T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())])

    def main_text(page: str | None) -> str:
        blocks = page_blocks(page or "")
        return "\n".join(b.text for b, is_main in zip(blocks, field.decode(blocks)) if is_main)

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = pa.array([main_text(p) for p in part.column(part.schema.get_field_index("html")).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "text"])

    return kept.mapInArrow(extract, schema)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
