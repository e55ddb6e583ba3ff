"""Fill-in-the-middle transformation: texts cut in three, with the middle moved to the end.

All texts of a batch are handled as one array of bytes. Every byte moves by the
same distance as the byte before it, except where a text or one of its three
parts begins. These few changes of distance, summed up along the array, give
each byte its place in the output, to which one scatter moves them all. The
same distances, worked out from an output, gather its bytes back into the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starforge.llm.tokens import SLICE_BYTES, slices, text_bytes

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = 0, 1, 2
FORMS = ["plain", "psm", "spm"]
# The marks before the prefix, the suffix and the middle, all of one length.
MARKS = np.frombuffer(b"<P><S><M>", np.uint8).reshape(3, 3)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _marks(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of marks in the texts, and the text that holds each."""
    places = np.flatnonzero((data[:-2] == MARKS[0, 0]) & (data[2:] == MARKS[0, 2]) & np.isin(data[1:-1], MARKS[:, 1]))
    text = np.searchsorted(at, places, side="right") - 1
    inside = places + 3 <= at[text + 1]
    return places[inside], text[inside]


def _units(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit ends (a word with the space before it, or space at a text's end), and where texts' units begin."""
    solid = ~_SPACE[data]
    ends = np.append(False, solid)
    ends[:-1] &= ~solid
    ends[at] = True
    ends = np.flatnonzero(ends[1:]) + 1
    return ends, np.searchsorted(ends, at, side="right")


def _layout(at: np.ndarray, parts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each output begins, and by how far prefix, suffix and middle of each text move, as do their marks.

    ``parts`` has the lengths of each text's prefix, middle and suffix.
    """
    out_at = np.concatenate([[0], np.cumsum(np.diff(at) + 9 * (form != PLAIN))])
    prefix, middle, suffix = parts.T
    start = np.select(
        [form[:, None] == PREFIX_FIRST, form[:, None] == SUFFIX_FIRST],
        [np.stack([0 * prefix, prefix + 3, prefix + suffix + 6], 1), np.stack([suffix + 3, 0 * prefix, prefix + suffix + 6], 1)],
        0,
    )
    marks = out_at[:-1, None] + start
    begins = at[:-1, None] + np.stack([0 * prefix, prefix, prefix + middle], 1)
    to = np.where(form[:, None] == PLAIN, out_at[:-1, None] + begins - at[:-1, None], (marks + 3)[:, [0, 2, 1]])
    return out_at, marks, np.stack([begins, to - begins])


def _places(size: int, moves: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The place in the output of each byte, for one stretch of bytes after another."""
    begins, distance = moves.reshape(2, -1)
    change = np.diff(distance, prepend=0)
    for start in range(0, size, SLICE_BYTES):
        stop = min(start + SLICE_BYTES, size)
        low, high = np.searchsorted(begins, [start, stop])
        steps = np.ones(stop - start, np.int64)
        np.add.at(steps, begins[low:high] - start, change[low:high])
        steps[0] += start - 1 + change[:low].sum()
        yield slice(start, stop), np.cumsum(steps)


def _texts(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four repeatable random numbers for each id."""
    keys = (sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(b"".join(keys), ">u4").reshape(-1, 4).astype(np.int64)


def infilled(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80
) -> DataFrame:
    """Cut ``percent`` of all texts at two random places and move their middles to the end.

    A text is cut between units: words with the white space before them. The
    result is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle (form ``psm``) or, for
    ``suffix_first`` percent of the cut texts, ``<S>`` suffix ``<P>`` prefix
    ``<M>`` middle (``spm``). All other texts stay as they are (``plain``), as do
    empty ones and those that hold a mark already. Draws depend on ``seed`` and
    the id alone, so a repeated row gives the same result again.

    Returns one row per document: its id, ``n`` (units), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``. A null
    text counts as empty, a null id as an empty one. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, at = text_bytes(rows.column("text"))
                ends, first = _units(data, at)
                n = np.diff(first)
                draws = _draws(rows.column("id").to_pylist(), seed)
                form = np.where(draws[:, 3] % 100 < suffix_first, SUFFIX_FIRST, PREFIX_FIRST)
                form[(n == 0) | (draws[:, 2] % 100 >= percent)] = PLAIN
                form[_marks(data, at)[1]] = PLAIN
                after = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
                cuts = np.where(after > 0, np.append(ends, 0)[first[:-1, None] + after - 1], at[:-1, None])
                parts = np.diff(np.concatenate([at[:-1, None], cuts, at[1:, None]], 1), axis=1)
                out_at, marks, moves = _layout(at, parts, form)
                out = np.empty(out_at[-1], np.uint8)
                for own, places in _places(len(data), moves):
                    out[places] = data[own]
                changed = form != PLAIN
                out[marks[changed][:, :, None] + np.arange(3)] = MARKS
                chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                prefix, middle = chars[cuts[:, 0]] - chars[at[:-1]], chars[cuts[:, 1]] - chars[cuts[:, 0]]
                columns = [rows.column("id"), pa.array(n), pa.array([FORMS[f] for f in form], pa.string()),
                           pa.array(prefix, mask=~changed), pa.array(middle, mask=~changed), _texts(out, out_at)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    result = rows.mapInArrow(cut, "id long, n long, form string, prefix_chars long, middle_chars long, output string")
    return result.withColumnRenamed("id", id_column)


def _restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    data, at = text_bytes(outputs)
    form = np.array([FORMS.index(f) for f in forms.to_pylist()], np.int64)
    places, text = _marks(data, at)
    marks = places[form[text] != PLAIN].reshape(-1, 3)
    cut = np.flatnonzero(form != PLAIN)
    # The lengths of what follows the first, second and third mark.
    lengths = np.diff(np.concatenate([marks, at[cut + 1, None]], 1), axis=1) - 3
    parts = np.zeros((len(form), 3), np.int64)
    parts[:, 0] = np.diff(at)
    parts[cut] = np.where(form[cut, None] == PREFIX_FIRST, lengths[:, [0, 2, 1]], lengths[:, [1, 2, 0]])
    text_at = np.concatenate([[0], np.cumsum(parts.sum(axis=1))])
    _, _, moves = _layout(text_at, parts, form)
    out = np.empty(text_at[-1], np.uint8)
    for own, at_output in _places(len(out), moves):
        out[own] = data[at_output]
    return _texts(out, text_at)


@F.arrow_udf(StringType())
def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The text that each output was made from."""
    batch = pa.RecordBatch.from_arrays([outputs, forms], ["text", "form"])
    parts = [_restored(rows.column("text"), rows.column("form")) for rows in slices(batch, "text")]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())
