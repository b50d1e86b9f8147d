"""Byte-pair encoding and decoding in batched numpy merge rounds.

Reads tokenizer files (JSON) with a BPE model that marks word ends: text is NFC
normalised and lower-cased, white space is dropped and words are cut by the
file's split pattern.  Distinct words lie as symbols in one flat array.  In each
round every word merges its pair of lowest rank; pairs are found by binary search
over the sorted pair keys of the merge table.  Texts are put together from the ids
of their words as arrays, without a step in Python for each word.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from parcelscope.llm.long_texts import in_parts

NONE = np.iinfo(np.int64).max
# Bytes above which a word is merged on its own.
LONG_WORD = 400
# Words that are merged together: few enough for their arrays to stay in the processor's cache.
MERGED_WORDS = 10_000
# What an encoder remembers of the chunks it has seen.
KNOWN_BYTES = 16_000_000
# Texts are worked on in groups of about so many characters.
GROUP_CHARS = 2_000_000
# Stands after each word while it is merged.
GAP = -1
IDS = pa.list_(pa.int32())
SPACE = pa.scalar(" ", pa.large_string())
NOTHING = pa.array([], pa.string()), pa.array([], IDS)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


# Number of tokens, ids as text, decoded text, ids packed as 32-bit numbers.
Encoded = tuple[int, str, str, bytes]


def id_lists(sizes: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    """Lists of so many ids each."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), ids.astype(np.int32))


def regrouped(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """The lists between each two bounds as one."""
    return pa.ListArray.from_arrays(lists.offsets.take(pa.array(bounds)), lists.values)


def packed(lists: pa.ListArray) -> list[bytes]:
    data, ends = lists.values.to_numpy().astype("<i4").tobytes(), (4 * lists.offsets.to_numpy().astype(np.int64)).tolist()
    return [data[start:end] for start, end in zip(ends, ends[1:])]


class WordBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        split = next((s for s in steps if s["type"] == "Split" and s["invert"]), None)
        if model["type"] != "BPE" or not self.suffix or split is None or spec["decoder"] is not None:
            raise ValueError("the tokenizer file must hold a BPE model with word ends, a split pattern and no decoder")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.pattern_or_end = regex.compile(split["pattern"]["Regex"] + "|\n")
        vocabulary = model["vocab"]
        self.tokens = dict(map(reversed, vocabulary.items()))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update(map(reversed, self.special.items()))
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int64)
        self.last = np.array([vocabulary[c + self.suffix] for c in characters], np.int64)

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([vocabulary[x] for x in column], np.int64)
                             for column in (*zip(*pairs), ["".join(p) for p in pairs]))
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.rank, self.made = keys[order], order, made
        # A merge can be done everywhere in a word at once if no pair with its product comes before it.
        first_use = np.full(max(self.tokens) + 1, NONE)
        ranks = np.arange(len(pairs))
        np.minimum.at(first_use, left, ranks)
        np.minimum.at(first_use, right, ranks)
        self.at_once = first_use[made] > ranks
        # By id: its decimal number, and its text.
        self.numbers = pa.array([str(i) for i in range(max(self.tokens) + 1)], pa.large_string())
        self.texts = pa.array([self.tokens.get(i) for i in range(max(self.tokens) + 1)], pa.large_string())
        # Chunks of text seen lately, and their token ids.
        self.known, self.known_ids = NOTHING

    def _ranks(self, symbols: np.ndarray) -> np.ndarray:
        """The rank of each symbol with the next one; NONE if they don't merge."""
        return np.append(self._pair_ranks(symbols[:-1], symbols[1:]), NONE)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[found] == wanted, self.rank[found], NONE)

    def merge(self, words: list[bytes]) -> pa.ListArray:
        """The token ids of each word (not empty)."""
        short = [i for i, w in enumerate(words) if len(w) <= LONG_WORD]
        long = [i for i, w in enumerate(words) if len(w) > LONG_WORD]
        slices = [short[i : i + MERGED_WORDS] for i in range(0, len(short), MERGED_WORDS)]
        merged = [self._merge_short([words[i] for i in part]) for part in slices]
        merged.append(pa.array([self._merge_long(words[i]) for i in long], IDS))
        return pa.concat_arrays(merged).take(pa.array(np.argsort(np.array(short + long, np.int64))))

    def _merge_short(self, words: list[bytes]) -> pa.ListArray:
        """As ``merge``, by rounds over all words; only pairs next to a merge are looked up again."""
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        # A gap after each word merges with nothing.
        symbols, sizes = np.insert(symbols, ends, GAP), sizes + 1
        rank, number, finished = self._ranks(symbols), np.arange(len(words)), []
        while len(number):
            lowest = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            open_ = lowest != NONE
            if not open_.all():
                keep = np.repeat(open_, sizes)
                finished.append((number[~open_], sizes[~open_] - 1, symbols[~keep]))
                symbols, rank = symbols[keep], rank[keep]
                number, sizes, lowest = number[open_], sizes[open_], lowest[open_]
            place = np.flatnonzero(rank == np.repeat(lowest, sizes))
            word = np.searchsorted(np.cumsum(sizes), place, "right")
            if len(place) > len(number):
                # Where not all such pairs of a word can merge at once, only the first does in this round.
                first = np.append(True, word[1:] != word[:-1])
                # In a run of equal symbols the pairs overlap; every other one merges.
                run = np.flatnonzero(first | np.append(True, np.diff(place) > 1))
                even = (np.arange(len(place)) - np.repeat(run, np.diff(np.append(run, len(place))))) % 2 == 0
                chosen = first | (self.at_once[rank[place]] & even)
                place, word = place[chosen], word[chosen]
            symbols[place] = self.made[rank[place]]
            keep = np.ones(len(symbols), bool)
            keep[place + 1] = False
            symbols, rank = symbols[keep], rank[keep]
            sizes = sizes - np.bincount(word, minlength=len(sizes))
            place = place - np.arange(len(place))
            changed = np.append(place, place[place > 0] - 1)
            rank[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        number, sizes, symbols = map(np.concatenate, zip(*finished))
        return id_lists(sizes, symbols[symbols != GAP]).take(pa.array(np.argsort(number)))

    def _merge_long(self, word: bytes) -> np.ndarray:
        """As ``merge`` for one long word: a round looks only at pairs next to the last merges."""
        symbols = self.inner[np.frombuffer(word, np.uint8)]
        symbols[-1] = self.last[word[-1]]
        size = len(symbols)
        # The symbols left are a chain; the last place stands for its end on both sides.
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        rank = np.append(self._ranks(symbols), NONE)
        symbols = np.append(symbols, 0)
        waiting: dict[int, list[int]] = {}
        for place in np.flatnonzero(rank != NONE).tolist():
            waiting.setdefault(int(rank[place]), []).append(place)
        lowest = list(waiting)
        heapify(lowest)
        while lowest:
            now = heappop(lowest)
            place = np.unique(waiting.pop(now))
            place = place[rank[place] == now]
            if not len(place):
                continue
            if self.at_once[now]:
                run = np.flatnonzero(np.append(True, after[place[:-1]] != place[1:]))
                place = place[(np.arange(len(place)) - np.repeat(run, np.diff(np.append(run, len(place))))) % 2 == 0]
            else:
                waiting[now] = place[1:].tolist()
                heappush(lowest, now)
                place = place[:1]
            gone = after[place]
            symbols[place], rank[gone] = self.made[now], NONE
            after[place] = after[gone]
            before[after[place]] = place
            changed = np.unique(np.append(place, before[place]))
            changed = changed[changed >= 0]
            following = after[changed]
            inside = following < size
            rank[changed] = NONE
            rank[changed[inside]] = self._pair_ranks(symbols[changed[inside]], symbols[following[inside]])
            for at, new in zip(changed.tolist(), rank[changed].tolist()):
                if new != NONE:
                    if new not in waiting:
                        heappush(lowest, new)
                    waiting.setdefault(new, []).append(at)
        left, at = [], 0
        after = after.tolist()
        while at < size:
            left.append(at)
            at = after[at]
        return symbols[left]

    def _words(self, text: str) -> list[str | int]:
        """The words of a text, and the ids of its special tokens."""
        found: list[str | int] = []
        for i, part in enumerate(self.special_pattern.split(text)):
            found += [self.special[part]] if i % 2 else self.pattern.findall(self._plain(part))
        return found

    def _plain(self, text: str) -> str:
        if not text.isascii():
            # Lower case goes letter by letter, so a final capital sigma is no exception.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        return text.lower()

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """The token ids of each chunk; no chunk holds a line break."""
        together = "\n".join([*chunks, ""])
        if self.special_pattern and self.special_pattern.search(together):
            found = [word for chunk in chunks for word in (*self._words(chunk), "\n")]
        else:
            found = self.pattern_or_end.findall(self._plain(together))
        words = [w for w in dict.fromkeys(found) if isinstance(w, str) and w != "\n"]
        special = list(self.special.values())
        ids = pa.concat_arrays([self.merge([w.encode() for w in words]), pa.array([*([i] for i in special), []], IDS)])
        number = {w: i for i, w in enumerate([*words, *special, "\n"])}
        places = np.fromiter(map(number.__getitem__, found), np.int64, len(found))
        return regrouped(ids.take(pa.array(places)), np.append(0, np.flatnonzero(places == number["\n"]) + 1))

    def _look_up(self, chunks: pa.StringArray) -> pa.ListArray:
        """The token ids of each chunk (all different); only those not seen lately are encoded."""
        places = pc.index_in(chunks, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        is_new = places < 0
        new = chunks.filter(pa.array(is_new))
        places[is_new] = len(self.known) + np.arange(len(new))
        known, known_ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.known_ids, self._encode_chunks(new.to_pylist())])
        ids = known_ids.take(pa.array(places))
        for kept in ((known, known_ids), (chunks, ids), NOTHING):
            if sum(x.nbytes for x in kept) <= KNOWN_BYTES:
                self.known, self.known_ids = kept
                break
        return ids

    def id_lists_of(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text.

        Spaces and line breaks always part words, so a text is looked up chunk by
        chunk between them.
        """
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        chunks = split.flatten().dictionary_encode()
        return regrouped(self._look_up(chunks.dictionary).take(chunks.indices), split.offsets.to_numpy())

    def encode_parts(self, texts: list[str]) -> list[Encoded]:
        """The encoding of each text."""
        ids = self.id_lists_of(texts)
        spelled = [
            pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), names.take(ids.values)), SPACE).to_pylist()
            for names in (self.numbers, self.texts)
        ]
        return list(zip(ids.value_lengths().to_pylist(), *spelled, packed(ids)))

    def ids_of_parts(self, texts: list[str]) -> list[bytes]:
        """Just the token ids of each text, packed as 32-bit numbers."""
        return packed(self.id_lists_of(texts))


@lru_cache(maxsize=2)
def encoder(specification: str) -> WordBpe:
    return WordBpe(specification)


def _specification(documents: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each document's token ids: (doc_id, ids array<int>), one row for each input row.

    Takes columns doc_id and text; a null text has no tokens.  Strings of the
    file's special tokens inside a text become those tokens; none are added.
    """
    specification = _specification(documents, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(specification.value)
        for batch in batches:
            packed = []
            counts = np.zeros(batch.num_rows + 1, np.int32)
            for rows, parts in in_parts((text.as_py() for text in batch.column(1)), together=GROUP_CHARS):
                for row, ids in zip(rows, bpe.ids_of_parts(parts)):
                    counts[row + 1] += len(ids) // 4
                    packed.append(ids)
            ids = pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), np.frombuffer(b"".join(packed), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The text of each row's ``ids``: (doc_id, text).  Null ids give an empty text.

    Without a decoder in the file, tokens are joined by spaces, word ends included.
    """
    specification = _specification(encoded, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(specification.value).tokens
        for batch in batches:
            texts = [" ".join([tokens[i] for i in ids or ()]) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def round_trip_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode each text in one pass, and keep the SHA-256 of both results.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256), one row for each
    input row: the digests of the decimal ids joined by spaces and of the decoded
    text.  Ids and decoded texts don't leave the task, so it costs no more memory
    or transfer than the texts themselves.
    """
    specification = _specification(documents, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(specification.value)
        for batch in batches:
            counts = [0] * batch.num_rows
            digests = [(hashlib.sha256(), hashlib.sha256()) for _ in counts]
            for rows, parts in in_parts(batch.column(1).to_pylist(), together=GROUP_CHARS):
                for row, (count, *results, _) in zip(rows, bpe.encode_parts(parts)):
                    if count:
                        for digest, result in zip(digests[row], results):
                            digest.update((" " * bool(counts[row]) + result).encode())
                        counts[row] += count
            ids, decoded = ([d[k].hexdigest() for d in digests] for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
