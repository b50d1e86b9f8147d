"""Token counts of whole texts with a tokenizer library, huge texts in overlapping chunks.

A chunk's tokens are wrong near its cut ends, so neighbouring chunks overlap.  They
are spliced where both agree: at a white space where both begin a token, with the
same tokens on either side.  If the overlap has no such place, it is widened.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelscope.llm.long_texts import in_parts
from parcelscope.llm.recent import Recent

# A token's id and where it begins and ends in the text.
Token = tuple[int, int, int]
AGREEING = 3


def splice(left: list[Token], right: list[Token], text: str) -> int | None:
    """The last place in the overlap of two encodings where both can be joined, or None.

    ``AGREEING`` tokens on either side must be the same in both, and white space
    must stand at the place, which keeps tokens before and after it apart.
    """
    if not left or not right:
        return None
    number = {token: i for i, token in enumerate(right)}
    for i in range(len(left) - AGREEING, AGREEING - 1, -1):
        if left[i][1] < right[0][1]:
            return None
        j = number.get(left[i])
        if j is None or j < AGREEING or left[i - AGREEING : i + AGREEING] != right[j - AGREEING : j + AGREEING]:
            continue
        begin = left[i][1]
        if text[begin].isspace() or text[begin - 1].isspace():
            return begin
    return None


def count_in_chunks(text: str, encode: Callable[[str], list[Token]], chunk: int, overlap: int) -> int:
    """The number of tokens of ``text``, from encodings of at most about ``chunk`` characters at a time.

    If no overlap up to a whole chunk can be spliced, the chunk doubles instead.
    """

    def tokens(start: int, end: int) -> list[Token]:
        return [(i, start + a, start + b) for i, a, b in encode(text[start:end])]

    total, counted, start, end = 0, 0, 0, min(chunk, len(text))
    left = tokens(start, end)
    while end < len(text):
        width, place = overlap, None
        while place is None and width < end - start:
            next_start, next_end = end - width, min(end - width + chunk, len(text))
            if next_end > end:
                right = tokens(next_start, next_end)
                place = splice(left, right, text)
                if place is not None and place <= counted:
                    place = None
            width *= 2
        if place is None:
            end = min(2 * end - start, len(text))
            left = tokens(start, end)
            continue
        total += sum(1 for _, begin, _ in left if counted <= begin < place)
        counted, start, end, left = place, next_start, next_end, right
    return total + sum(1 for _, begin, _ in left if begin >= counted)


class Counter:
    """Counts tokens with the library that a tokenizer file is for (.json or .model)."""

    def __init__(self, kind: str, content: bytes):
        self.parts_words = False
        if kind == ".json":
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(content.decode())
            self.library.no_truncation()
            self.library.no_padding()
            self.parts_words = _parts_words(json.loads(content))
        elif kind == ".model":
            from sentencepiece import SentencePieceProcessor

            self.library = SentencePieceProcessor(model_proto=content)
        else:
            raise ValueError(f"not a tokenizer file: {kind}")
        self.kind = kind
        self.recent = Recent(lambda texts: dict(zip(texts, self._count_each(texts))))

    def _count_each(self, texts: list[str]) -> list[int]:
        if self.kind == ".json":
            return [len(e) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return [len(ids) for ids in self.library.encode(texts, num_threads=1)]

    def encode(self, text: str) -> list[Token]:
        if self.kind == ".json":
            found = self.library.encode(text, add_special_tokens=False)
            return [(i, a, b) for i, (a, b) in zip(found.ids, found.offsets)]
        place = [i for i, c in enumerate(text) for _ in c.encode()] + [len(text)]  # of each byte
        return [(p.id, place[p.begin], place[p.end]) for p in self.library.encode(text, return_type="proto").pieces]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text.  Where white space always parts words, each word is encoded once."""
        if not self.parts_words:
            return self._count_each(texts)
        split = [t.replace("\n", " ").split(" ") for t in texts]
        known = self.recent.look_up(set().union(*split))
        return [sum(map(known.__getitem__, words)) for words in split]


def _parts_words(specification: dict) -> bool:
    """Whether the tokenizer drops white space before merging, so that no token reaches across it."""
    before = specification.get("pre_tokenizer") or {}
    drops = any(s["type"] == "Split" and s["behavior"] == "Removed" for s in before.get("pretokenizers", [before]) if s)
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]) for t in specification["added_tokens"])
    return drops and plain and bool(specification["model"].get("end_of_word_suffix"))


@lru_cache(maxsize=2)
def counter(kind: str, content: bytes) -> Counter:
    return Counter(kind, content)


def count_tokens(documents: DataFrame, tokenizer_file: str, chunk: int = 65_536, overlap: int = 512) -> DataFrame:
    """Each document's size: (doc_id, n_bytes in UTF-8, n_tokens), one row for each input row.

    Takes columns doc_id and text; a null text counts as empty.  No special tokens
    are added.  Texts above ``chunk`` characters are encoded in overlapping chunks.
    """
    with open(tokenizer_file, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    ending = os.path.splitext(tokenizer_file)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = counter(ending, content.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = [0] * len(texts)
            for row, text in enumerate(texts):
                if text and len(text) > chunk:
                    counts[row] = count_in_chunks(text, tokenizer.encode, chunk, overlap)
                    texts[row] = None
            for rows, parts in in_parts(texts):
                for row, count in zip(rows, tokenizer.count(parts)):
                    counts[row] += count
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), n_bytes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
