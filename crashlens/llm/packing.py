"""Pack tokenized documents into fixed-length training sequences with minimum bin slack.

Documents longer than a sequence are cut into full sequences and a rest. The
rests of a pool are then packed: each sequence takes the longest one left and
the set of others that comes closest to filling it, found by a subset-sum
search over lengths whose reachable sums are the bits of one integer.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from crashlens.sources.tables import table_path

SEQUENCE_TOKENS = 2048
#: Ends every document.
END_ID = 1
#: Rests packed together; bounds a task's memory.
POOL = 200_000
#: Word parts whose ids a worker remembers from task to task, about 200 bytes each.
KNOWN_PARTS = 340_000
#: Whole words that it remembers within a task.
KNOWN_WORDS = 700_000
#: Seconds without a packing task after which a worker forgets them, since other jobs use the same workers.
IDLE_SECONDS = 3
#: ASCII marks, without the apostrophe.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` without passing it."""
    reached, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & within
            left -= times
            times *= 2
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += times
            total -= length * times
    return taken


def fill_sequences(lengths: Iterable[int], size: int) -> Iterator[list[int]]:
    """The given lengths (each at most ``size``) as sequences, each a list of positions in the input."""
    places = defaultdict(list)
    for place, length in enumerate(lengths):
        places[length].append(place)
    counts = {n: len(p) for n, p in places.items()}
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({n: c for n, c in counts.items() if c}, size - longest) if longest < size else {}
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        # The same choice serves as long as there are enough of each length.
        for _ in range(min(counts[n] // c for n, c in chosen.items())):
            yield [places[n].pop() for n, c in chosen.items() for _ in range(c)]
            for n, c in chosen.items():
                counts[n] -= c
        for n in chosen:
            if not counts[n]:
                del counts[n]


class WordIds:
    """Token ids of texts as little-endian unsigned 32-bit bytes, from remembered words.

    For tokenizers that lower-case, give white space no ids, and part letters and
    digits from the marks after them. Equal words with other capitals or other marks at the end
    then share their first part, which is encoded once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known_parts: dict[bytes, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    @staticmethod
    def parts(word: bytes) -> tuple[bytes, ...]:
        """The word, or its lower-cased start and the marks after it. Words that may hold a contraction or a special token stay whole."""
        if word.isalpha() and word.islower():
            return (word,)
        if b"'" in word or b"<|" in word:
            return (word,)
        lowered = word.lower()
        start = lowered.rstrip(MARKS)
        if not start or not start.decode()[-1].isalnum():
            return (word,)
        # A word that is its own only part is held in memory once.
        return (start, lowered[len(start):]) if len(start) < len(word) else (word,) if start == word else (start,)

    def __call__(self, texts: list[bytes]) -> Iterator[bytes]:
        if len(self.known_parts) > KNOWN_PARTS:
            self.known_parts.clear()
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        split = [t.split() for t in texts]
        known, of_word = self.known_parts, self.words
        new = {w: self.parts(w) for w in set().union(*split) if w not in of_word}
        other = []
        for part in {p for parts in new.values() for p in parts if p not in known}:
            if part.isalpha() and part.islower():
                # Lower-case ASCII letters pass normalisation and splitting unchanged.
                known[part] = array("I", [t.id for t in self.model.tokenize(part.decode())]).tobytes()
            else:
                other.append(part)
        for a in range(0, len(other), 1_000):
            part = other[a: a + 1_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            known.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, encoded))
        of_word.update((w, known[parts[0]] if len(parts) == 1 else b"".join([known[p] for p in parts])) for w, parts in new.items())
        return (b"".join([of_word[w] for w in words]) for words in split)


@lru_cache(maxsize=1)
def word_ids_of(path: str) -> WordIds:
    """One tokenizer per worker process, which keeps its words from task to task."""
    # Tasks fill the cores already; threads of the tokenizer's own would double the memory of a worker.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(path)


_tasks = count()
_latest = 0


def begin_task() -> None:
    """Keep this process's tokenizer and words, if it has any, for the task that begins."""
    global _latest
    _latest = next(_tasks)


def end_task() -> None:
    """Free this process's tokenizer and words unless another task begins within IDLE_SECONDS."""
    ended = _latest

    def forget() -> None:
        if _latest == ended:
            word_ids_of.cache_clear()

    timer = Timer(IDLE_SECONDS, forget)
    timer.daemon = True
    timer.start()


def _packer(tokenizer_path: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_task()
        word_ids = word_ids_of(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40

        def placed(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for members in fill_sequences((p[2] for p in pieces), size):
                offset = 0
                for m in members:
                    rows.append((*pieces[m], sequence, offset))
                    offset += pieces[m][2]
                sequence += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=[f.split()[0] for f in PIECES.split(", ")])

        pool = []
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
            for a in range(0, len(ids), 200):
                block = [t or b"" for t in texts.slice(a, 200).to_pylist()]
                for doc, tokens in zip(ids[a:], word_ids(block)):
                    tokens += end
                    total = len(tokens) // 4
                    for start in range(0, total, size):
                        piece = tokens[4 * start: 4 * (start + size)]
                        pool.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
            if len(pool) >= POOL:
                yield from placed(pool)
                pool = []
        # An idle worker keeps only the parts.
        word_ids.words.clear()
        yield from placed(pool)
        del word_ids
        end_task()

    return pack


def packed_sequences(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document goes: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``docs`` has a long doc_id and a text; other columns are ignored. A
    document is its token ids and an end id; a null or empty text is the end
    id alone. Each partition fills its own sequences, so nothing is shuffled
    and only its last ones need padding. Repeated rows are packed as often
    as they occur; an empty table gives no sequences.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(_packer(tokenizer_path, size), PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed with the word tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(spark.read.parquet(table_path(folder, "documents")), path)
