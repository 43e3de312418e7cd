"""Token counts per section, from one encoding of the whole document.

Encoding sections on their own gives other tokens at their edges than the document has.  So
the whole text is encoded once, each token keeps the characters it stands for, and this span
is joined to the sections by position.  A token that crosses a boundary is counted where most
of its characters lie, and in the earlier section at a tie.  The counts of a document's
sections therefore add up to the tokens of the document.

Sections are the text's lines; a line break belongs to the line that it ends.  A character
that is spread over several byte-level tokens belongs to the first of them.  NULL and empty
texts have one empty section without tokens.  Repeated rows give repeated sections.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shearline.llm import texts

VOCABULARY = "byte_bpe_50k.tiktoken"
# Where the vocabulary's authors cut text before merging bytes; a token never crosses a cut.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A blank inside white space may belong to the token before it; every other blank starts one.
INNER_BLANK = re.compile(r"\s (?:\s|\Z)")


class DocumentEncoder:
    """Byte lengths of the tokens of whole documents."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
        self.n_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.n_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.known = texts.WordTokens(self._encode)

    def _encode(self, parts: list[bytes]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(part.decode("utf-8", "replace")) for part in parts]

    def token_ends(self, text: bytes) -> np.ndarray:
        """The byte position at which each token of the text ends.

        A document is encoded as its blank-led parts, which repeat and are looked up.
        """
        if INNER_BLANK.search(text.decode("utf-8", "replace")):
            ids = np.array(self._encode([text])[0], dtype=np.int64)
        else:
            first, *others = text.split(b" ")
            ids = self.known.ids(self.known.codes([first, *(b" " + part for part in others)]))
        return np.cumsum(self.n_bytes[ids])


def attribute(token_ends: np.ndarray, section_starts: np.ndarray) -> np.ndarray:
    """Tokens per section, both given by character positions; sections adjoin each other."""
    token_starts = np.concatenate([[0], token_ends[:-1]])
    section = np.searchsorted(section_starts, token_starts, side="right") - 1
    last = np.searchsorted(section_starts, np.maximum(token_ends - 1, token_starts), side="right") - 1
    for token in np.flatnonzero(last > section):
        crossed = section_starts[section[token] + 1 : last[token] + 1]
        shares = np.diff(np.concatenate([[token_starts[token]], crossed, [token_ends[token]]]))
        section[token] += int(np.argmax(shares))
    return np.bincount(section, minlength=len(section_starts))


def line_tokens(text: bytes, encoder: DocumentEncoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (in code points) and token count of every line."""
    codes = np.frombuffer(text, dtype=np.uint8)
    characters = np.concatenate([[0], np.cumsum((codes & 0xC0) != 0x80)])
    breaks = np.flatnonzero(codes == ord("\n")) + 1
    starts = np.concatenate([[0], characters[breaks]])
    ends = np.concatenate([starts[1:], characters[-1:]])
    if not text:
        return starts, ends, np.zeros(1, dtype=np.int64)
    return starts, ends, attribute(characters[encoder.token_ends(text)], starts)


def section_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary_file: str | None = None) -> DataFrame:
    """``(key, section, start, end, tokens)``: one row per line of every document."""
    path = vocabulary_file or texts.tokenizer_file(VOCABULARY)
    fields = [StructField("section", IntegerType()), *(StructField(c, LongType()) for c in ("start", "end", "tokens"))]
    schema = StructType([docs.schema[key], *fields])

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = texts.loaded(DocumentEncoder, path)
        found = [line_tokens(value, encoder) for value in texts.utf8(batch.column(text))]
        sizes = np.array([len(starts) for starts, _, _ in found], dtype=np.int64)
        rows = np.repeat(np.arange(len(found)), sizes)
        numbers = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        columns = [np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*found)] or [np.empty(0, np.int64)] * 3
        arrays = [pa.array(numbers, pa.int32()), *(pa.array(column, pa.int64()) for column in columns)]
        yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows)), *arrays], names=schema.names)

    return texts.map_batches(docs.select(key, text), convert, schema, tokenises=True)
