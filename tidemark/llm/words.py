"""Word lists and row-wise text jobs shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def plain_words(text: str) -> list[str]:
    """The runs of ``[^\\x20\\x09-\\x0D]+`` in the text, with A-Z lower-cased."""
    text = text.lower() if text.isascii() else text.translate(ASCII_LOWER)
    for space in "\t\n\v\f\r":
        text = text.replace(space, " ")
    return [word for word in text.split(" ") if word]


def keep_rows(docs: DataFrame, text: str, make: Callable[[], Callable[[str], bool]]) -> DataFrame:
    """The rows whose text passes the test that ``make`` builds once per task; null counts as empty."""
    position = docs.columns.index(text)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make()
        for batch in batches:
            texts = batch.column(position).to_pylist()
            yield batch.filter(pa.array([passes(t or "") for t in texts], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
