"""Counts tokens per section of a document, encoding every document once.

Encoding each section by itself gives other tokens at its edges and costs a call for
each. Here the whole document is encoded, every token's bytes are located in it, and
the tokens are joined with the sections by their spans.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.llm.words import slices

# How text is split before pairs of bytes are merged, as the public rank files need it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters encoded in one call, so that a very long text doesn't need its tokens all at once.
CHUNK = 100_000
RULES = ("start", "end", "most")


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and ids from the lines of a .tiktoken rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}


def token_ends(encoding: tiktoken.Encoding, sizes: np.ndarray, text: str) -> np.ndarray:
    """The byte at which each token of a text ends.

    Long texts are encoded in chunks that end before a space between two words, where no token crosses.
    """
    ends, done, at = [], 0, 0
    while at < len(text):
        upto = at + CHUNK
        while upto < len(text) and not (text[upto] == " " and text[upto - 1].isalpha() and text[upto + 1:upto + 2].isalpha()):
            upto += 1
        found = np.cumsum(sizes[encoding.encode_to_numpy(text[at:upto], disallowed_special=())]) + done
        ends.append(found)
        done, at = int(found[-1]), upto
    return np.concatenate(ends) if ends else np.zeros(0, np.int64)


def owners(ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """The section that each token is counted for; both kinds of spans follow each other without gaps.

    A token that crosses a boundary goes to the section of its first byte (start), of its last
    byte (end), or to the one with most of its bytes, the first of equal ones (most).
    """
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, ends - 1, side="right")
    if rule != "most":
        return first if rule == "start" else last
    out = first.copy()
    for token in np.flatnonzero(first < last):
        cuts = np.clip(section_ends[first[token]:last[token] + 1], starts[token], ends[token])
        out[token] += np.diff(cuts, prepend=starts[token]).argmax()
    return out


def count_section_tokens(docs: DataFrame, ranks_path: str, fields: tuple[str, ...] = ("text",),
                         rule: str = "start") -> DataFrame:
    """Tokens of every line of the given text fields.

    docs needs doc_id (long) and the fields. The fields of a row, each but the last followed by a line
    break, make up one document; its sections are their lines, each with
    its line break. Returns doc_id, field, section (from 0 in each field), n_bytes and n_tokens (long). A
    document's counts add up to its number of tokens. rule says who gets a token that crosses a boundary:
    see owners.

    A null or empty field has no sections, so a row without any text gives no row. Special
    tokens in a text are ordinary text. ranks_path names a .tiktoken rank file that Spark can read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    ranks = read_ranks([row.value for row in docs.sparkSession.read.text(ranks_path).toLocalIterator()])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        sizes = np.zeros(max(shared.value.values()) + 1, np.int64)
        for token, rank in shared.value.items():
            sizes[rank] = len(token)
        for batch in slices(batches, "whole"):
            columns: list[list] = [[], [], [], [], []]
            for row, texts in enumerate(zip(*(batch.column(f).to_pylist() for f in fields))):
                filled = [(field, text) for field, text in zip(fields, texts) if text]
                if not filled:
                    continue
                whole = "\n".join(text for _, text in filled)
                names, numbers = [], []
                for i, (field, text) in enumerate(filled):
                    n = text.count("\n") + (i < len(filled) - 1 or not text.endswith("\n"))
                    names += [field] * n
                    numbers.append(np.arange(n))
                data = np.frombuffer(whole.encode(), np.uint8)
                section_ends = np.flatnonzero(data == 10) + 1
                if not len(section_ends) or section_ends[-1] < len(data):
                    section_ends = np.append(section_ends, len(data))
                owner = owners(token_ends(encoding, sizes, whole), section_ends, rule)
                for column, values in zip(columns, (
                        np.full(len(names), row), names, np.concatenate(numbers),
                        np.diff(section_ends, prepend=0), np.bincount(owner, minlength=len(names)))):
                    column.append(values)
            if columns[0]:
                rows, names, *rest = (np.concatenate(c) for c in columns)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(names, pa.string()),
                                                  *(pa.array(c, pa.int64()) for c in rest)],
                                                 names=["doc_id", "field", "section", "n_bytes", "n_tokens"])

    whole = F.concat_ws("", *(F.col(f) for f in fields)) if len(fields) > 1 else F.col(fields[0])
    return docs.select("doc_id", *fields, whole.alias("whole")).mapInArrow(
        count, "doc_id long, field string, section long, n_bytes long, n_tokens long")
