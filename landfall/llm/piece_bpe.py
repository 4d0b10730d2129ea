"""SentencePiece encoding and decoding of documents, with vectorised merges.

A text is cut into words where no vocabulary piece can reach across.  All new
words of a batch lie in flat arrays, one symbol a cell.  In every round each
word finds its best pair and merges it wherever it stands, leftmost first; the
arrays are then closed up, and words without a pair left leave them.

The result is that of a queue that merges one pair at a time.  That only holds
as long as a merge makes no pair that would come before the word's next merge, so
a round stops in a word at the first merge that does.

Models of the BPE kind whose normaliser changes nothing but spaces are supported.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.staging import table

SPACE_MARK = "▁"  # stands for a space in pieces
KNOWN_IDS = 2_000_000  # ids of encoded words that a task remembers; it starts afresh beyond that
AS_IS = ("\n", SPACE_MARK)  # words that begin so are complete
NO_PAIR = np.iinfo(np.int32).max


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.int64)


class PieceBPE:
    """Encoder for one model; ``library`` is its loaded processor, which also decodes."""

    def __init__(self, library) -> None:
        self.library = library
        for probe in ("a", " a  b ", "Ａéé　\n"):
            if library.decode(library.encode(probe)) != probe:
                raise ValueError("the model's normaliser changes texts, which is not supported")
        ids = [i for i in range(library.get_piece_size())
               if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        pieces = {library.id_to_piece(i): i for i in ids}
        letters = sorted(set(chain.from_iterable(pieces)))
        # Characters without a piece of their own can still be parts of others.
        symbols = pieces | {c: library.get_piece_size() + k for k, c in enumerate(letters) if c not in pieces}
        self.n_symbols = len(letters) + library.get_piece_size()
        self.n_pieces = library.get_piece_size()
        self.of_character = np.full(0x110000, -1, dtype=np.int64)
        for c in letters:
            self.of_character[ord(c)] = symbols[c]

        _, order = np.unique([-library.get_score(i) for i in ids], return_inverse=True)
        place = dict(zip(ids, order.tolist()))
        cuts = [
            (symbols[p[:k]] * self.n_symbols + symbols[p[k:]], place[i], i)
            for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols
        ]
        self.pairs, self.places, self.makes = (np.array(x, dtype=np.int64) for x in zip(*sorted(cuts)))
        inside = {(ord(a) << 21) | ord(b) for p in pieces for a, b in zip(p, p[1:])}
        self.inside = np.array(sorted(inside), dtype=np.int64)
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.simple = not any(SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p for p in pieces)
        self.split = regex.compile(self._word_pattern(pieces, place)).findall
        self._forget()

    def _word_pattern(self, pieces: dict[str, int], place: dict[int, int]) -> str:
        """Where texts are cut: before the spaces of each word, if no piece holds a space after a letter."""
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            return r"(?s).+"
        runs = [p for p in pieces if len(p) > 1 and not p.strip(SPACE_MARK)]
        mixed = any(p.startswith(2 * SPACE_MARK) and p.strip(SPACE_MARK) for p in pieces)
        longest = max(map(len, runs), default=1)
        if not mixed and len(runs) == longest - 1 and {place[pieces[p]] for p in runs} == {max(place.values())}:
            # Spaces join last and from the left, so long runs fall into parts of full length.
            return f"{SPACE_MARK}{{{longest}}}(?={SPACE_MARK})|{SPACE_MARK}{{0,{longest}}}[^{SPACE_MARK}]+|{SPACE_MARK}+"
        return f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+"

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the merge order, and result, of each pair of symbols."""
        key = left * self.n_symbols + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.places[at], NO_PAIR), self.makes[at]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and how many belong to each word."""
        text = "".join(words)
        codes = _code_points(text)
        ends = np.cumsum([len(w) for w in words])
        symbol, at = self.of_character[codes], np.arange(len(codes))
        # Part of the array that merges on its own: a word, or less where no piece holds two neighbours.
        pair = (codes[:-1] << 21) | codes[1:]
        hit = np.minimum(np.searchsorted(self.inside, pair), len(self.inside) - 1)
        cut = self.inside[hit] != pair
        cut[ends[:-1] - 1] = True
        part = np.concatenate([[0], np.cumsum(cut)])
        place = np.full(len(codes), NO_PAIR)
        made = np.zeros(len(codes), dtype=np.int64)
        stale = np.flatnonzero(~cut)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            place[stale], made[stale] = self._join(symbol[stale], symbol[stale + 1])
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            best = np.minimum.reduceat(place, first)
            sizes = np.diff(np.append(first, len(part)))
            here = np.repeat(best, sizes)
            if (best == NO_PAIR).any():
                over = here == NO_PAIR
                done.append((at[over], symbol[over]))
                symbol, at, part, place, made, here = (x[~over] for x in (symbol, at, part, place, made, here))
                if not len(symbol):
                    break
            take = self._leftmost(symbol, part, place, made, here)
            symbol[take] = made[take]
            alive = np.ones(len(symbol), dtype=bool)
            alive[take + 1] = False
            # The pair on either side of a merge is new.
            fresh = np.zeros(len(symbol), dtype=bool)
            fresh[take] = True
            symbol, at, part, place, made, fresh = (x[alive] for x in (symbol, at, part, place, made, fresh))
            fresh[:-1] |= fresh[1:]
            place[fresh] = NO_PAIR
            stale = np.flatnonzero(fresh[:-1] & (part[1:] == part[:-1]))
        at, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(at)
        return self._ids(codes, ends, at[order], symbol[order])

    def _leftmost(self, symbol, part, place, made, best) -> np.ndarray:
        """Positions whose pair merges in this round."""
        hit = place == best
        start = hit.copy()
        start[1:] &= ~(hit[:-1] & (part[1:] == part[:-1]))
        index = np.arange(len(hit))
        run = np.maximum.accumulate(np.where(start, index, 0))
        take = np.flatnonzero(hit & ((index - run) % 2 == 0))  # of overlapping pairs, every other one
        own = part[take]
        if (own[1:] == own[:-1]).any():
            # Does a merge make a pair that comes before the next merge?
            result, n = made[take], len(symbol)
            left, right = np.maximum(take - 1, 0), np.minimum(take + 2, n - 1)
            joined = np.concatenate([[False], take[1:] == take[:-1] + 2])
            before = np.where(joined, np.roll(result, 1), symbol[left])
            early = (self._join(before, result)[0] <= best[take]) & (take > 0) & (part[left] == own)
            early |= (self._join(result, symbol[right])[0] <= best[take]) & (take + 2 < n) & (part[right] == own)
            passed = np.cumsum(early) - early
            begins = np.concatenate([[True], own[1:] != own[:-1]])
            base = np.maximum.accumulate(np.where(begins, passed, 0))
            take = take[passed == base]
        return take

    def _ids(self, codes, ends, at, symbol) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each word; a character without a piece becomes its bytes."""
        word = np.searchsorted(ends, at, side="right")
        bare = (symbol < 0) | (symbol >= self.n_pieces)
        if bare.any():
            spelled = [chr(c).encode() for c in codes[at[bare]].tolist()]
            times = np.ones(len(symbol), dtype=np.int64)
            times[bare] = [len(x) for x in spelled]
            symbol, word, bare = (np.repeat(x, times) for x in (symbol, word, bare))
            symbol[bare] = self.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return symbol, np.bincount(word, minlength=len(ends))

    def _words(self, text: str) -> list[str]:
        """The words of a text; those that begin with one space lack it, unless a new line follows it."""
        if not text:
            return []
        if text[0] == " " or "  " in text or SPACE_MARK in text or not self.simple:
            return self.split(SPACE_MARK + text.replace(" ", SPACE_MARK))
        return text.replace("\n", " \n").split(" ")

    def _forget(self) -> None:
        """Start with an empty table of known words."""
        self.known: dict[str, int] = {}
        self.starts, self.sizes, self.ids = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self._words(t) for t in texts]
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        if new:
            ids, sizes = self.merge_words([w if w[:1] in AS_IS else SPACE_MARK + w for w in new])
            self.known.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        lengths = [len(own) for own in split]
        word = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sum(lengths))
        sizes = self.sizes[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[word] - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum(lengths[:-1], dtype=np.int64)]) if texts else []

    @cached_property
    def decimals(self) -> list[str]:
        return [str(i) for i in range(self.n_pieces)]


@cache
def _loaded(model: bytes) -> PieceBPE:
    from sentencepiece import SentencePieceProcessor

    return PieceBPE(SentencePieceProcessor(model_proto=model))


def encode_pieces(
    docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Encode whole texts and decode them again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (unless ``keep_ids`` is false),
    ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256`` (of
    the decoded text in UTF-8), one row per input row.  There are no begin or end ids.
    Null and empty texts have no tokens.  Repeated rows and null ids stay; other
    columns are ignored.  ``model_file`` is read on the driver and sent to the tasks;
    its size doesn't depend on the documents.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(model.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 200):  # bounds the words held at a time
                batch = whole.slice(at, 200)
                rows = []
                for ids in map(np.ndarray.tolist, bpe.encode_batch([t or "" for t in batch.column(1).to_pylist()])):
                    coded = ",".join(map(bpe.decimals.__getitem__, ids))
                    text = bpe.library.decode(ids) if ids else ""
                    digests = [hashlib.sha256(x.encode()).hexdigest() for x in (coded, text)]
                    rows.append((len(ids), *([ids] if keep_ids else []), *digests))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), kinds.values())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *kinds])

    kinds = {"n_tokens": pa.int64(), "ids": pa.list_(pa.int32()), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    if not keep_ids:
        del kinds["ids"]
    names = {"n_tokens": "long", "ids": "array<int>"}
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{k} {names.get(k, 'string')}" for k in kinds))


def piece_bpe_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under the 32k SentencePiece model."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(table(spark, folder, "documents"), model, keep_ids=False)
