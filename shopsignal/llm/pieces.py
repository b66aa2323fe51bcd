"""SentencePiece encoding and decoding with a suffix array over the text of a batch.

The distinct words of a batch are written one after the other and indexed by a
suffix array. A binary search for every vocabulary piece gives the range of
places where it occurs. These places, ordered by position, are the edges that
may join neighbouring symbols. Edges are then relaxed as the model's merge order
asks: in every word at once, the best edge that spans two symbols joins them,
until no edge is left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.tasks import on_batches
from shopsignal.llm.words import sliced

SPACE = "▁"
_MOST_WORDS = 600_000
_NONE = np.iinfo(np.int32).max
_ALONE = re.compile("([\0\n])")


class PieceCoder:
    """Encodes as the merge model in a SentencePiece file does, and decodes its ids."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {bytes([int(model.id_to_piece(i)[3:5], 16)]): i for i in ids if model.is_byte(i)}
        named = [(model.id_to_piece(i), i) for i in ids
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        # Rank 0 joins first.
        self.ranked = np.array([i for _, i in sorted(named, key=lambda x: (-model.get_score(x[1]), x[1]))], np.int32)
        self.names = dict(named)
        self.text = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in self.bytes.items():
            self.text[i] = value
        for i in ids:
            if model.is_control(i):
                self.text[i] = b""
        self.longest = max(len(name) for name, _ in named)
        places = {i: rank for rank, i in enumerate(self.ranked.tolist())}
        ordered = sorted(named, key=lambda x: len(x[0]))
        self.by_length = {}
        for size in range(2, self.longest + 1):
            same = [(name, places[i]) for name, i in ordered if len(name) == size]
            if same:
                letters = np.array([list(map(ord, name)) for name, _ in same], np.uint32)
                self.by_length[size] = (letters, np.array([rank for _, rank in same], np.int32))
        self.known: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self.known = {"\0": np.int32(self.bytes[b"\0"]).tobytes()}

    def _edges(self, letters: np.ndarray) -> np.ndarray:
        """Rank of the piece that starts at each position with each length, or ``_NONE``."""
        # The batch's letters are numbered, so that a suffix fits a few machine words.
        # Suffixes compare by their first letters only; no piece is longer.
        present, codes = np.unique(letters, return_inverse=True)
        kind = np.dtype(np.uint8 if len(present) < 255 else ">u4")
        width = -(-self.longest * kind.itemsize // 8) * 8
        padded = np.concatenate([codes, np.zeros(width, np.int64)]).astype(kind)
        view = np.lib.stride_tricks.sliding_window_view(padded, width // kind.itemsize)[:len(letters)]
        keys = np.ascontiguousarray(view)
        order = np.lexsort(keys.view(">u8").astype(np.uint64).T[::-1])
        ordered = keys[order].view(f"S{width}").ravel()
        edges = np.full((len(letters), self.longest + 1), _NONE, np.int32)
        for size, (names, ranks) in self.by_length.items():
            at = np.minimum(np.searchsorted(present, names), len(present) - 1)
            here = (present[at] == names).all(axis=1)
            at, ranks = at[here], ranks[here]
            low = np.zeros((len(at), keys.shape[1]), kind)
            low[:, :size] = at
            high = low.copy()
            high[:, size:] = np.iinfo(kind).max
            first = np.searchsorted(ordered, low.view(f"S{width}").ravel(), "left")
            last = np.searchsorted(ordered, high.view(f"S{width}").ravel(), "right")
            count = last - first
            at = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            edges[order[at], size] = np.repeat(ranks, count)
        return edges

    def _letter(self, letter: str) -> int:
        """Id of a single letter, or -1 if it takes several bytes to spell."""
        return self.names.get(letter, self.bytes[letter.encode()] if letter < "\x80" else -1)

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` together."""
        # A null letter between words keeps pieces from crossing them.
        letters = np.frombuffer("\0".join(words).encode("utf-32-le"), np.uint32)
        edges = self._edges(letters)
        starts = np.flatnonzero(letters)
        word = np.cumsum(letters == 0)[starts]
        ends = starts + 1
        active_starts, active_ends, active_word = starts, ends, word
        done = []
        while len(active_starts):
            span = np.zeros(len(active_starts), np.int64)
            span[:-1] = np.where(active_word[1:] == active_word[:-1], active_ends[1:] - active_starts[:-1], 0)
            span[span > self.longest] = 0
            rank = edges[active_starts, span]
            heads = np.flatnonzero(np.append(True, active_word[1:] != active_word[:-1]))
            sizes = np.diff(np.append(heads, len(active_word)))
            best = np.repeat(np.minimum.reduceat(rank, heads), sizes)
            finished = best == _NONE
            done.append((active_starts[finished], active_ends[finished]))
            hit = np.flatnonzero((rank == best) & ~finished)
            # The leftmost of equal edges joins first.
            hit = hit[np.append(True, active_word[hit][1:] != active_word[hit][:-1])[:len(hit)]]
            active_ends = active_ends.copy()
            active_ends[hit] = active_ends[hit + 1]
            keep = ~finished
            keep[hit + 1] = False
            active_starts, active_ends, active_word = active_starts[keep], active_ends[keep], active_word[keep]
        starts, ends = [np.concatenate(x) for x in zip(*done, strict=True)]
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        joined = np.where(ends - starts > 1, edges[starts, np.minimum(ends - starts, self.longest)], 0)
        ids = self.ranked[joined]
        present, which = np.unique(letters, return_inverse=True)
        single = ends - starts == 1
        ids[single] = np.array([self._letter(chr(x)) for x in present], np.int32)[which[starts[single]]]
        cuts = np.searchsorted(starts, np.append(np.flatnonzero(letters == 0), len(letters)))
        edges_of_words = np.append(0, cuts)
        cuts = edges_of_words.tolist()
        raw = ids.tobytes()
        self.known.update(zip(words, [raw[4 * a:4 * b] for a, b in zip(cuts, cuts[1:], strict=False)], strict=True))
        # Letters outside the vocabulary are spelled by their bytes.
        for i in set((np.searchsorted(edges_of_words, np.flatnonzero(ids < 0), "right") - 1).tolist()):
            found = []
            for at in range(cuts[i], cuts[i + 1]):
                found += [ids[at]] if ids[at] >= 0 else [
                    self.bytes[bytes([b])] for b in chr(letters[starts[at]]).encode()]
            self.known[words[i]] = np.array(found, np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; null and empty texts have none."""
        if len(self.known) > _MOST_WORDS:
            self._forget()
        split = [self._words(text) if text else [] for text in texts]
        new = sorted({word for words in split for word in words if word not in self.known})
        for i in range(0, len(new), 50_000):
            self._learn(new[i:i + 50_000])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def _words(self, text: str) -> list[str]:
        """Parts that no piece crosses: spaces and what follows them. Null letters and line feeds stand alone."""
        words = []
        for part in _ALONE.split(SPACE + text.replace(" ", SPACE)):
            lead = ""
            for i, piece in enumerate(part.split(SPACE)):
                lead += SPACE if i else ""
                if piece:
                    words.append(lead + piece)
                    lead = ""
            if lead:
                words.append(lead)
        return words

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        text = b"".join([self.text[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def piece_coder(path: str) -> PieceCoder:
    """The worker's coder for a model file; later tasks reuse its known words."""
    return PieceCoder(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and piece ids (array of int) of every text of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            ids = piece_coder(model).encode(batch.column("text").to_pylist())
            cuts = pa.array(np.concatenate([[0], np.cumsum(list(map(len, ids)))]), pa.int32())
            flat = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(cuts, flat)],
                                  ["doc_id", "pieces"])

    return on_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, pieces array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id, pieces and the text that they spell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("pieces")
            flat, cuts = pieces.flatten().to_numpy(), pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
            texts = [piece_coder(model).decode(flat[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.record_batch([batch.column("doc_id"), pieces, pa.array(texts, pa.string())],
                                  ["doc_id", "pieces", "text"])

    return on_batches(encoded, run, "doc_id long, pieces array<int>, text string")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and the digest of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return (decode(encode(docs, model), model)
            .select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                    F.sha2("text", 256).alias("decoded_sha256")))
