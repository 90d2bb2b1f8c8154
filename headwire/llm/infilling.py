"""Fill-in-middle training texts: a text's middle is moved to its end, so that a model learns to fill gaps.

Texts are cut as UTF-8 bytes.  A sparse index of the characters that take
more than one byte (where they stand and how many bytes they add) turns byte
cuts into character counts and character cuts into bytes.  ASCII spans take
arithmetic only, and no text is decoded.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwire.llm.batches import by_piece

#: Marks of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
UNITS = ("lines", "characters")
_OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class WideCharacters:
    """The characters of ``data`` (UTF-8) that take more than one byte."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self.at_char = self.at_byte - self.excess[:-1]

    def chars(self, byte: np.ndarray) -> np.ndarray:
        """How many characters stand before each byte position (the start of a character, or the end)."""
        return byte - self.excess[np.searchsorted(self.at_byte, byte)]

    def bytes(self, char: np.ndarray) -> np.ndarray:
        """How many bytes stand before each character position."""
        return char + self.excess[np.searchsorted(self.at_char, char)]


def _line_cuts(data, bounds, _wide):
    """Lines per text, and the byte after the first ``k`` lines of each text."""
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, bounds)
    start, end, full = bounds[:-1], bounds[1:], np.diff(first)
    tail = (end > start) & (data[np.maximum(end, 1) - 1] != 10) if len(data) else np.zeros(len(start), bool)

    def cut(k):
        after = np.append(breaks, 0)[np.minimum(first[:-1] + k - 1, len(breaks))] + 1
        return np.where(k == 0, start, np.where(k <= full, after, end))

    return full + tail, cut


def _character_cuts(_data, bounds, wide):
    before = wide.chars(bounds)
    return np.diff(before), lambda k: wide.bytes(before[:-1] + k)


def _rearranged(marks, unit):
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)
    cuts = _line_cuts if unit == "lines" else _character_cuts

    def rows(piece, data, bounds):
        wide = WideCharacters(data)
        n, cut = cuts(data, bounds, wide)
        draws = [piece.column(c).to_numpy() % (n + 1) for c in ("draw_1", "draw_2")]
        a, b = cut(np.minimum(*draws)), cut(np.maximum(*draws))
        forms = piece.column("form").to_pylist()
        raw, parts, sizes = data.tobytes(), [], []
        for form, start, low, high, end in zip(forms, bounds[:-1].tolist(), a.tolist(), b.tolist(), bounds[1:].tolist()):
            if form == "plain":
                new = (raw[start:end],)
            elif form == "psm":
                new = (prefix_mark, raw[start:low], suffix_mark, raw[high:end], middle_mark, raw[low:high])
            else:
                new = (suffix_mark, raw[high:end], prefix_mark, raw[start:low], middle_mark, raw[low:high])
            parts.extend(new)
            sizes.append(sum(map(len, new)))
        offsets = np.cumsum([0, *sizes]).astype(np.int32)
        output = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(b"".join(parts)))
        plain = np.array([form == "plain" for form in forms])
        lengths = [pa.array(wide.chars(y) - wide.chars(x), mask=plain) for x, y in ((bounds[:-1], a), (a, b))]
        return [piece.column("doc_id"), pa.array(n.astype(np.int64)), piece.column("form"), *lengths, output]

    return rows


def _check_marks(marks) -> None:
    """Marks must not overlap, or a text could not be told from them again."""
    if len(marks) != 3 or not all(marks) or any(
            (a != b and a in b) or any(b.endswith(a[:k]) for k in range(1, len(a))) for a in marks for b in marks):
        raise ValueError(f"need three marks that don't overlap: {marks}")


def fill_in_middle(docs: DataFrame, *, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   unit: str = "lines", marks: tuple = MARKS) -> DataFrame:
    """Each text with its middle moved to the end: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    A text of ``n`` units (lines with their line break, or characters) is cut
    after two random numbers of them.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) for ``suffix_first_percent`` of
    the texts, or ``plain``: unchanged, for all but ``percent`` of the texts,
    for NULL and empty ones and those that hold one of ``marks``.
    ``restored`` gives the text back.

    All choices follow from ``seed`` and ``doc_id``, so repeated rows get the
    same output; rows without doc_id share one draw.  An empty table gives
    an empty result; other columns are not used.
    """
    _check_marks(marks)
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = (text == "") | (draw[2] % 100 >= percent)
    for mark in marks:
        whole = whole | F.contains(text, F.lit(mark))
    form = F.when(whole, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    drawn = (docs.select(F.col("doc_id").cast("long"), "text", digest.alias("digest"))
             .select("doc_id", "text", form.alias("form"), draw[0].alias("draw_1"), draw[1].alias("draw_2")))
    return drawn.mapInArrow(by_piece("text", _OUTPUT, _rearranged(marks, unit)), _OUTPUT)


def restored(output: Column, form: Column, marks: tuple = MARKS) -> Column:
    """The original text, from an ``output`` of ``fill_in_middle`` and its ``form``."""
    parts = F.split(output, "|".join(re.sub(r"([^\w\s<>])", r"\\\1", mark) for mark in marks))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
