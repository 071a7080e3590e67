"""Token counts of whole texts, also of huge ones, with a subword model.

A huge text is encoded in overlapping chunks, since encoding takes longer per character the longer a text is. Two
neighbouring chunks are spliced inside their overlap, at a place where both start a token and where no piece of the
vocabulary can join the characters on its two sides: no token ever spans such a place, so what lies before it can't change
what follows. If an overlap has no such place it is widened, at last to all of the chunk before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scalehouse.llm.words import text_slices

CHUNK = 16_384
OVERLAP = 256


class Subwords:
    """A subword model and the pairs of neighbouring characters that one of its pieces can hold."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        if self.model.normalize("ﬁ  Ａ ").strip("▁") != "ﬁ▁▁Ａ":
            raise ValueError(f"{path} rewrites texts before encoding them, so that chunks can't be spliced")
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        self.joined = {pair.replace("▁", " ") for piece in pieces for pair in map("".join, zip(piece, piece[1:]))}

    def starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of ``text[begin:end]`` start in the text. Bytes of one character share its start."""
        offsets = self.model.encode(text[begin:end], return_type="offset_mapping")["offsets"]
        return np.fromiter((a for a, _ in offsets), np.int64, len(offsets)) + begin

    def splice(self, text: str, left: np.ndarray, right: np.ndarray, after: int) -> int | None:
        """The last place behind ``after`` where both encodings start a token and no piece can span."""
        for place in np.intersect1d(left, right)[::-1].tolist():
            if place <= after:
                return None
            if text[place - 1:place + 1].replace("▁", " ") not in self.joined:
                return place
        return None

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        """The number of tokens of the whole text."""
        if len(text) <= chunk:
            return len(self.model.encode(text))
        begin, end, width = 0, chunk, overlap
        left = self.starts(text, begin, end)
        total = done = 0  # tokens before the place ``done`` are in the total
        while end < len(text):
            after = max(end - width, begin)
            # a chunk that had to take in the whole one before is twice as long, so that the work stays bounded
            until = end + max(chunk, end - begin if after == begin else 0)
            right = self.starts(text, after, until)
            if after > begin:
                place = self.splice(text, left, right, max(after, done))
                if place is None:
                    width *= 4
                    continue
                total += int(((left >= done) & (left < place)).sum())
                done = place
            begin, end, left, width = after, until, right, overlap
        return total + int((left >= done).sum())


@lru_cache(maxsize=1)
def _subwords(path: str) -> Subwords:
    return Subwords(path)


def count_tokens(docs: DataFrame, model_file: str, keep: str = "doc_id") -> DataFrame:
    """Size of every row's whole ``text``: the column ``keep``, n_bytes (UTF-8) and n_tokens.

    Tokens are those of the model without begin and end marks; marks written out in a text count as the text they are.
    Null and empty texts have no bytes and no tokens. Only ``keep`` and ``text`` are read; every row gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _subwords(model_file)
        for batch in text_slices(batches):
            texts = pc.fill_null(batch["text"], "")
            sizes = [known.count(t) for t in texts.to_pylist()]
            columns = [batch[keep], pc.binary_length(texts).cast(pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[keep, "n_bytes", "n_tokens"])

    rows = docs.select(keep, F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema[keep], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]))
