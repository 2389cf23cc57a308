"""Byte-level BPE encoding and decoding of whole texts.

The frequent words of the corpus are compiled, with their token ids, into a
:mod:`~salescope.llm.lexicon`; all other words are merged by the vocabulary's own ranks, which
gives the ids that the vocabulary's reference tokenizer gives. Special tokens written out in a
text become their own id, as they do there."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from salescope.llm.hashing import slices
from salescope.llm.lexicon import Lexicon, compiled, opened, shipped
from salescope.llm.tables import corpus_table
from salescope.sources.storage import materialize

#: How byte-level BPE cuts a text into the pieces within which merges happen.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words of at least this share of the corpus are held in the lexicon.
LEXICON_SHARE = 1 / 500_000
#: Letters of recently seen words whose ids a Python worker keeps; the memory is emptied when it is full.
REMEMBERED_LETTERS = 4_000_000
#: Pieces of more bytes are merged one by one.
LONG_PIECE = 32
#: Stands for a pair of tokens that no vocabulary holds.
NO_PAIR = (1 << 62) - 1


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes for the code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE vocabulary in JSON."""

    def __init__(self, source: str):
        data = json.loads(source)
        letters = _byte_letters()
        vocab = data["model"]["vocab"]
        self.tokens = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.of_byte = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs] + [NO_PAIR], np.int64)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._merged_id = np.array([vocab[a + b] for a, b in pairs], np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of neighbours; the number of merges if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, pairs), len(self._keys) - 1)
        return np.where((self._keys[at] == pairs) & (right >= 0), self._order[at], len(self._merged_id))

    def merged(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Token ids of each piece, as 32-bit integers in a row. Adjacent tokens are merged, lowest
        rank first and leftmost first; pieces of like length take their steps together."""
        found: list[bytes] = [b""] * len(pieces)
        by_length = sorted((i for i in range(len(pieces)) if len(pieces[i]) <= LONG_PIECE), key=lambda i: len(pieces[i]))
        for first in range(0, len(by_length), 4096):
            rows = by_length[first : first + 4096]
            for i, ids in zip(rows, self._merged_rows([pieces[i] for i in rows])):
                found[i] = ids
        for i, piece in enumerate(pieces):
            if len(piece) > LONG_PIECE:
                found[i] = self._merged_long(piece)
        return found

    def _merged_rows(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        places = np.arange(lengths.max() + 1)
        ids = np.full((len(pieces), len(places)), -1, np.int32)
        ids[places < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        out, live = ids.copy(), np.arange(len(pieces))
        while len(live):
            at = ranks.argmin(1)
            rank = ranks[np.arange(len(live)), at]
            if (done := rank == len(self._merged_id)).any():
                out[live[done]] = -1
                out[live[done], : ids.shape[1]] = ids[done]
                live, at, rank, ids, ranks = (x[~done] for x in (live, at, rank, ids, ranks))
                if not len(live):
                    break
            row = np.arange(len(live))
            ids[row, at] = self._merged_id[rank]
            kept = places[: ids.shape[1] - 1]
            ids = np.take_along_axis(ids, kept + (kept > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, kept[:-1] + (kept[:-1] > at[:, None]), 1)
            if not ranks.shape[1]:
                out[live] = -1
                out[live, : ids.shape[1]] = ids
                break
            for left in (np.maximum(at - 1, 0), np.minimum(at, ranks.shape[1] - 1)):
                ranks[row, left] = self._ranks(ids[row, left], ids[row, left + 1])
        counts = (out >= 0).sum(1)
        data, ends = out[out >= 0].tobytes(), np.cumsum(counts * 4)
        return [data[b - 4 * n : b] for b, n in zip(ends.tolist(), counts.tolist())]

    def _merged_long(self, piece: bytes) -> bytes:
        """The same merges through a heap: long pieces would make wide, mostly empty rows."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        known = self._known_merges()
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0 and (rank := known.get((ids[left], ids[after[left]]))) is not None:
                heapq.heappush(heap, (rank, left, ids[left], ids[after[left]]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            rank, left, a, b = heapq.heappop(heap)
            right = after[left]
            if right < 0 or ids[left] != a or ids[right] != b:
                continue
            ids[left], ids[right] = int(self._merged_id[rank]), -1
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    @cache
    def _known_merges(self) -> dict[tuple[int, int], int]:
        real = self._keys != NO_PAIR
        return {(k >> 32, k & 0xFFFFFFFF): r for k, r in zip(self._keys[real].tolist(), self._order[real].tolist())}


class Encoder:
    """Encodes texts in one Python worker; ids are 32-bit integers in a row."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self._vocabulary, self._lexicon = vocabulary, lexicon
        self._pieces = regex.compile(PIECES)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._by_words = not any(c.isspace() for t in special for c in t)
        self.spelled = vocabulary.tokens.__getitem__
        self.decimal = {i: str(i) for i in vocabulary.tokens}.__getitem__
        self._seen: dict[str, bytes | None] = {}
        self._letters = 0

    def _encoded(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of texts of any kind: special tokens are set apart, the rest is cut into pieces;
        pieces that the lexicon lacks are merged, all at once."""
        cut: list[list[bytes | int]] = []
        for text in texts:
            if self._special and self._special.search(text):
                parts, special = self._special.split(text), self._vocabulary.special
                cut.append([x for p in parts for x in ([special[p]] if p in special else map(str.encode, self._pieces.findall(p)))])
            else:
                cut.append([*map(str.encode, self._pieces.findall(text))])
        pieces = {p for row in cut for p in row if isinstance(p, bytes)}
        known = {p: self._lexicon.get(p) for p in pieces} if self._lexicon else {}
        unseen = [p for p in pieces if known.get(p) is None]
        known |= zip(unseen, self._vocabulary.merged(unseen))
        return [b"".join([known[p] if isinstance(p, bytes) else np.int32(p).tobytes() for p in row]) for row in cut]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words with the blank before them; a word that begins with a line
        break had no blank. None marks a word at whose edge stands white space, which may belong
        to a longer run."""
        plain = []
        self._letters += sum(map(len, words))
        for word in words:
            body = word[1:] if word[:1] == "\n" else word
            if not body or body[0].isspace() or body[-1].isspace():
                self._seen[word] = None
            else:
                plain.append(word)
        self._seen.update(zip(plain, self._encoded([w if w[0] == "\n" else " " + w for w in plain])))

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of whole texts. Merges never cross the white space between two words, so a text with
        single blanks and line breaks is put together from the ids of its words; other texts are
        encoded as a whole."""
        return [ids for i in range(0, len(texts), 64) for ids in self._block(texts[i : i + 64])]

    def _block(self, texts: Sequence[str]) -> list[bytes]:
        cut = [text.replace("\n", " \n").split(" ") if self._by_words else [""] for text in texts]
        if self._letters > REMEMBERED_LETTERS:
            self._seen.clear()
            self._letters = 0
        self._learn({word for words in cut for word in words[1:] if word not in self._seen})
        ids, known = self._encoded([words[0] for words in cut]), self._seen.__getitem__
        whole = []
        for i, (first, *words) in enumerate(cut):
            found = [*map(known, words)]
            if first and not first[0].isspace() and not first[-1].isspace() and None not in found:
                ids[i] = b"".join([ids[i], *found])
            else:
                whole.append(i)
        for i, found in zip(whole, self._encoded([texts[i] for i in whole])):
            ids[i] = found
        return ids


@lru_cache(maxsize=2)
def _encoder(source: str, lexicon: str | None) -> Encoder:
    return Encoder(Vocabulary(source), opened(lexicon) if lexicon else None)


def frequent_words(texts: DataFrame, column: str, share: float = LEXICON_SHARE) -> list[str]:
    """The blank-separated words that make up at least ``share`` of all words of all texts,
    counted by Spark; there can be no more than ``1 / share`` of them."""
    words = texts.select(F.explode(F.split(F.col(column), "[ \n]")).alias("word"))
    counts = materialize(words.groupBy("word").count().filter("count > 4 and word != ''"), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r.word for r in counts.filter(F.col("count") >= share * total).select("word").collect()]


def lexicon_of(words: Iterable[str], vocabulary: Vocabulary) -> bytes:
    """The lexicon of all pieces that occur in ``words`` when a blank precedes them."""
    pieces = {p.encode() for w in words for p in regex.findall(PIECES, f" {w}")}
    known = sorted(pieces)
    return compiled(dict(zip(known, vocabulary.merged(known))))


def shared_encoder(texts: DataFrame, column: str, tokenizer: str) -> Callable[[], Encoder]:
    """A function that gives every task the encoder with the lexicon of the column's frequent words. The
    vocabulary (a bounded file) is read here and sent to the tasks."""
    context = texts.sparkSession.sparkContext
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    lexicon = shipped(context, lexicon_of(frequent_words(texts, column), Vocabulary(source)))
    shared = context.broadcast(source)
    return lambda: _encoder(shared.value, lexicon)


def encode(texts: DataFrame, column: str, tokenizer: str, ids: str = "ids") -> DataFrame:
    """``texts`` with the token ids of ``column`` as an integer array in the new column ``ids``.

    Null and empty texts have no ids. An input column named like ``ids`` is replaced."""
    worker_encoder = shared_encoder(texts, column, tokenizer)
    kept = texts.drop(ids) if ids.lower() != column.lower() else texts
    order = [c for c in kept.columns if c.lower() != ids.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder()
        for batch in batches:
            found = encoder.ids([t or "" for t in batch.column(column).to_pylist()])
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in order), pa.ListArray.from_arrays(pa.array(ends), values)], names=[*order, ids])

    schema = kept.select(*order).schema.add(ids, ArrayType(IntegerType()))
    return kept.mapInArrow(run, schema)


def decode(tokens: DataFrame, ids: str, tokenizer: str, text: str = "text") -> DataFrame:
    """``tokens`` with the text that the array column ``ids`` spells out, in column ``text``
    (replacing one of that name). Special tokens are written out; bytes that are not valid UTF-8
    become replacement characters; null ids give an empty text."""
    spark = tokens.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(Vocabulary(file.read()).tokens)
    order = [c for c in tokens.columns if c.lower() != text.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = shared.value.__getitem__
        for batch in batches:
            column = batch.column(ids)
            texts = [b"".join(map(spelled, column[i].values.to_numpy(zero_copy_only=False).tolist())).decode("utf-8", "replace") if column[i].is_valid else "" for i in range(len(column))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in order), pa.array(texts, pa.string())], names=[*order, text])

    return tokens.mapInArrow(run, tokens.select(*order).schema.add(text, "string"))


def round_trips(texts: DataFrame, column: str, tokenizer: str) -> DataFrame:
    """``texts`` without ``column``, but with what encoding and decoding it gives: ``n_tokens``, and the SHA-256
    of the decimal ids joined by commas and of the decoded text. Null texts are empty.

    One worker takes each text through all steps, a few texts at a time, and only digests leave it."""
    worker_encoder = shared_encoder(texts, column, tokenizer)
    order = [c for c in texts.columns if c.lower() not in (column.lower(), "n_tokens", "ids_sha256", "decoded_sha256")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder()
        spelled, decimal = encoder.spelled, encoder.decimal
        for batch in batches:
            rows: list[tuple[int, str, str]] = []
            for a, b in slices(batch.column(column)):
                for found in encoder.ids([t or "" for t in batch.column(column).slice(a, b - a).to_pylist()]):
                    ids = np.frombuffer(found, np.int32).tolist()
                    text = b"".join(map(spelled, ids)).decode("utf-8", "replace").encode()
                    rows.append((len(ids), sha256(",".join(map(decimal, ids)).encode()).hexdigest(), sha256(text).hexdigest()))
            n, of_ids, of_text = zip(*rows) if rows else ((), (), ())
            digests = [pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in order), *digests], [*order, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = texts.select(*order).schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return texts.mapInArrow(run, schema)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digest of the ids and digest
    of the decoded text. One row per document row; a null text counts as empty."""
    return round_trips(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), "text", tokenizer_file())
