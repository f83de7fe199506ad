"""Exact token counts of texts for a byte-level BPE vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from valuelens.llm import tables

LIMIT = 512
#: Unicode white space, spelt out so that no library's own notion of it matters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How a byte-level vocabulary cuts text before it merges bytes.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
          rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Pieces remembered by a worker beside the proven ones.
REMEMBERED = 400_000


def single_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that, as a text of their own, give one piece and one token."""
    pieces = regex.compile(PIECES)
    texts = sorted({tokenizer.decode([k], skip_special_tokens=False)
                    for k in range(tokenizer.get_vocab_size())})
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    whole = [t for t in texts if t not in special and pieces.fullmatch(t)]
    coded = tokenizer.encode_batch(whole, add_special_tokens=False)
    return [t for t, e in zip(whole, coded, strict=True) if len(e.ids) == 1]


class _Costs(dict):
    """Tokens of each piece: one for proven strings, otherwise by merging its bytes."""

    def __init__(self, proven: list[str], tokenizer: Tokenizer):
        super().__init__(dict.fromkeys(proven, 1))
        self.tokenizer, self.proven = tokenizer, proven

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.proven) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.proven, 1))
        n = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return n


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = LIMIT) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for each row of `docs`.

    `vocabulary` is the path of a byte-level BPE tokenizer file that the
    submitting machine can read. It is proven once which strings of the
    vocabulary come out as one token; pieces of text equal to one count as 1
    by a lookup, and only the others are merged. Special strings in a text
    count as the one token they stand for.

    A null text counts as empty, with no bytes or tokens. Every row is
    returned, also with a null or repeated id. Other columns are not read.
    """
    tokenizer = Tokenizer.from_file(vocabulary)
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()),
                     key=len, reverse=True)
    # A vocabulary file and its strings: a few megabytes, whatever the corpus size.
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer.to_str(), single_tokens(tokenizer)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model, proven = shared.value
        costs = _Costs(proven, Tokenizer.from_str(model))
        pieces = regex.compile(PIECES).findall
        cut = regex.compile("|".join(map(regex.escape, special))) if special else None
        cost = costs.__getitem__

        def tokens(text: str) -> int:
            if cut is None or not any(s in text for s in special):
                return sum(map(cost, pieces(text)))
            parts = cut.split(text)
            return len(parts) - 1 + sum(sum(map(cost, pieces(p))) for p in parts)

        for batch in batches:
            found = [tokens(t) if t else 0 for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_bytes"], pa.array(found, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
                       .alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, by the vocabulary in the folder TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (count_tokens(tables.read(spark, folder, "documents"), path)
            .withColumnRenamed("id", "doc_id"))
