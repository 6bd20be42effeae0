"""Fill-in-the-middle examples: a text is cut in three and its middle moved behind the rest.

A model trained on such texts learns to write what is missing between two given parts. The two cuts
fall on whole units (characters, words or lines) and are drawn from a hash of the document's id, so
reruns and other cluster layouts give the same examples.

The cuts are found with an indexable skip list over the UTF-8 bytes of many texts at once: every
express lane joins FAN nodes of the lane below and carries how many units and code points they hold.
Walking forward and down by these widths leads to the byte where a given unit starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.words import find_words, text_blocks
from assay.session import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("character", "word", "line")
SEED = "1"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
FAN = 16


def unit_starts(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Whether a unit starts at each byte. White space before a text's first word or line is one too."""
    if unit == "character":
        return (data & 0xC0) != 0x80
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[offsets] = True
    if unit == "word":
        starts[find_words(data, offsets)[0]] = True
    else:
        starts[np.flatnonzero(data == 10) + 1] = True
    return starts[:-1]


class SkipList:
    """Finds places in a run of bytes by their number of bytes, units or code points from its start."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        points = (data & 0xC0) != 0x80
        self.lanes = [np.stack([np.ones(len(data), dtype=np.uint8), starts, points])]
        while self.lanes[-1].shape[1] > FAN:
            low = self.lanes[-1]
            padded = np.pad(low, ((0, 0), (0, -low.shape[1] % FAN)))
            self.lanes.append(padded.reshape(3, -1, FAN).sum(axis=2, dtype=np.int64))

    def _seek(self, measure: int, goals: np.ndarray) -> np.ndarray:
        """Bytes, units and code points before the first byte that `goals` of the measure precede."""
        passed = np.zeros((3, len(goals)), dtype=np.int64)
        node = np.zeros(len(goals), dtype=np.int64)
        for lane in reversed(self.lanes):
            node = np.minimum(node * FAN, lane.shape[1])
            moving = np.flatnonzero(node < lane.shape[1])
            while len(moving):
                widths = lane[:, node[moving]]
                ahead = passed[measure, moving] + widths[measure] <= goals[moving]
                moving = moving[ahead]
                passed[:, moving] += widths[:, ahead]
                node[moving] += 1
                moving = moving[node[moving] < lane.shape[1]]
        return passed

    def at_bytes(self, goals: np.ndarray) -> np.ndarray:
        return self._seek(0, goals)

    def at_units(self, goals: np.ndarray) -> np.ndarray:
        return self._seek(1, goals)


def _draws(doc_id: Column) -> list[Column]:
    """Four numbers below 2**32 from the id; a null id draws like an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, unit: str = "character") -> DataFrame:
    """doc_id, n (units of the text), form, prefix_chars, middle_chars and output of every row.

    docs: doc_id and text, other columns are ignored. form is `psm` (prefix, suffix, middle), `spm`
    (suffix, prefix, middle) or `plain`: the text as it is, with null character counts. Plain are
    PLAIN_PERCENT of the texts, empty and null ones, and those that contain a marker, whose parts
    couldn't be told apart. Rows that repeat a doc_id are cut at the same draws, each by its own length.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    text = F.coalesce("text", F.lit(""))
    first, second, is_plain, is_suffix_first = _draws(F.col("doc_id"))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (is_plain % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(is_suffix_first % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marks = {name: mark.encode() for name, mark in (("p", PREFIX), ("s", SUFFIX), ("m", MIDDLE))}

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            draws = np.stack([part.column(i).to_numpy() for i in (2, 3)])
            for at, data, offsets in text_blocks(part.column(1)):
                rows = slice(at, at + len(offsets) - 1)
                places = SkipList(data, unit_starts(data, offsets, unit))
                edges = places.at_bytes(offsets)
                n = np.diff(edges[1])
                cuts = np.sort(draws[:, rows] % (n + 1), axis=0) + edges[1, :-1]
                a, b = places.at_units(cuts[0]), places.at_units(cuts[1])
                forms = part.column(4)[rows].to_pylist()
                outputs = []
                for form, i, j, k, l in zip(forms, edges[0, :-1].tolist(), a[0].tolist(), b[0].tolist(), edges[0, 1:].tolist()):
                    if form == "plain":
                        outputs.append(data[i:l].tobytes())
                    else:
                        pieces = {"p": data[i:j], "m": data[j:k], "s": data[k:l]}
                        outputs.append(b"".join(x for name in form for x in (marks[name], pieces[name].tobytes())))
                plain = np.array([form == "plain" for form in forms])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0)[rows], pa.array(n), part.column(4)[rows], pa.array(a[2] - edges[2, :-1], mask=plain),
                     pa.array(b[2] - a[2], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text", first.alias("first"), second.alias("second"), form.alias("form")).mapInArrow(
        cut, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` made an output of this form from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm, spm = ([F.get(parts, F.lit(i)) for i in order] for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", F.concat(*psm)).when(form == "spm", F.concat(*spm)).otherwise(output)


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
