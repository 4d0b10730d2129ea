"""Byte-level BPE encoding and decoding of documents.

The vocabulary is a file of ranks: one base64 token and its rank a line.  The
tokenizers library works on characters, so each byte stands for one printable
character; the rank file is turned into its vocabulary and merges that way.
Decoding looks the tokens' bytes up again.  A character whose bytes fall into
several tokens is put together from them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.staging import table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 400_000  # encoded pieces that a task remembers; it starts afresh beyond that
LONG_PIECE = 64  # characters; longer pieces are encoded each time


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class ByteBPE:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer, decoders, models, pre_tokenizers

        chars = byte_characters()
        named = {t: "".join(chars[b] for b in t) for t in self.ranks}
        merges = []
        for token in sorted(self.ranks, key=self.ranks.get):
            # Every way to join two known tokens, as a merge goes by the rank of what it makes.
            cuts = ((token[:i], token[i:]) for i in range(1, len(token)))
            own = [(self.ranks[a], self.ranks[b], a, b) for a, b in cuts if a in self.ranks and b in self.ranks]
            merges += [(named[a], named[b]) for _, _, a, b in sorted(own)]
        made = Tokenizer(models.BPE({named[t]: i for t, i in self.ranks.items()}, merges))
        made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        made.decoder = decoders.ByteLevel()
        return made

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        return {i: t for t, i in self.ranks.items()}

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; the library encodes every new piece of the batch once."""
        pieces = [self.split(t) for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        known = self.known
        new = list(set(chain.from_iterable(pieces)).difference(known))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        fresh = {p: tuple(e.ids) for p, e in zip(new, found)}
        known.update((p, ids) for p, ids in fresh.items() if len(p) <= LONG_PIECE)
        long = {p: ids for p, ids in fresh.items() if len(p) > LONG_PIECE}
        for own in pieces:
            ids = (known.get(p) or long[p] for p in own) if long else map(known.__getitem__, own)
            yield np.fromiter(chain.from_iterable(ids), dtype="<u4")

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of a sequence of ids."""
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def offsets(self, ids: Iterable[int]) -> list[tuple[int, int]]:
        """First and last-but-one character of each token; tokens that share a character overlap."""
        out, byte_at = [], 0
        data = self.decode(ids := list(ids))
        starts = np.cumsum([(b & 0xC0) != 0x80 for b in data])  # characters begun up to each byte
        for i in ids:
            end = byte_at + len(self.token_bytes[i])
            out.append((int(starts[byte_at]) - 1, int(starts[end - 1])))
            byte_at = end
        return out


def parse_ranks(text: str) -> dict[bytes, int]:
    """The ranks in the lines of a rank file."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in text.splitlines() if line.strip())}


@cache
def _from_text(text: str) -> ByteBPE:
    return ByteBPE(parse_ranks(text))


def encode_documents(
    docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Encode whole texts and decode them again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (unless ``keep_ids`` is false),
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded bytes), one row per input row.  Null and
    empty texts have no tokens.  Repeated rows and null ids stay; other columns
    are ignored.  ``rank_file`` is read on the driver and sent to the tasks; its
    size doesn't depend on the documents.
    """
    with open(rank_file, encoding="ascii") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
        bpe = _from_text(ranks.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 200):  # bounds the pieces held at a time
                batch = whole.slice(at, 200)
                rows = []
                for ids in bpe.encode_batch([t or "" for t in batch.column(1).to_pylist()]):
                    made = hashlib.sha256(bpe.decode(ids.tolist())).hexdigest()
                    rows.append((len(ids), ids if keep_ids else None, hashlib.sha256(ids.tobytes()).hexdigest(), made))
                n, ids, coded, decoded = zip(*rows)
                columns = [batch.column(0), pa.array(n, pa.int64())]
                if keep_ids:
                    ends = np.cumsum([0, *n], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32))))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(coded), pa.array(decoded)], names)

    kinds = {"doc_id": "long", "n_tokens": "long", "ids": "array<int>", "ids_sha256": "string", "decoded_sha256": "string"}
    if not keep_ids:
        del kinds["ids"]
    names = list(kinds)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{k} {v}" for k, v in kinds.items()))


def byte_bpe_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under the 50k byte-level vocabulary."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(table(spark, folder, "documents"), ranks, keep_ids=False)
