"""Encoding and decoding with a byte-pair vocabulary that marks the ends of words.

A task encodes every distinct word of its texts once, and every distinct beginning of words once:
the words are the paths of a trie, walked depth first, and each node knows the last token of
the path to it. That token is enough. The encoding of a word without its last token is the encoding
of what comes before, which is a node further up; and of all tokens that end at a node, just one can
stand after what is before it, because merging the two again leaves them apart.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.tables import read_corpus
from leaselens.llm.words import parts

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# What stands between runs that are split together, and how the library writes this byte.
BORDER, BORDER_BYTE = "\0", "\u0100"
PART_BYTES = 1 << 22
# A task keeps the answers for so many words and pairs to save time, then starts anew.
KEPT = 500_000
NEVER = 1 << 60


class KnownAnswers(dict):
    """Answers of a function by its arguments."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, arguments: tuple):
        self[arguments] = answer = self.function(*arguments)
        return answer


class WordVocabulary:
    """Merge ranks and tokens, and the edges at which tokens could merge with their neighbours."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.ids = stored["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made_of = {a + b: (a, b) for a, b in merges}
        self.added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        names = {i: token for token, i in [*self.ids.items(), *self.added.items()]}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        # Tokens inside a word and at its end; plain ASCII runs are split by the vocabulary's own pattern.
        self.inner = {token: token for token in self.ids if not token.endswith(WORD_END)}
        self.final = {token[:-len(WORD_END)]: token for token in self.ids if token.endswith(WORD_END)}
        self.pattern = regex.compile(stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.known_apart = KnownAnswers(self.apart)
        # What no word can be: the border between runs, which has no ids, and the added tokens.
        self.special = {BORDER: b""} | {token: np.int32(i).tobytes() for token, i in self.added.items()}
        self.known_words = dict(self.special)

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens at one end (0 left, 1 right) while ``token`` is being merged, and the rank of
        the merge that ends each."""
        if (token, side) not in self.edges:
            found, inner, until = [(token, NEVER)], token, NEVER
            while inner in self.made_of:
                pair = self.made_of[inner]
                inner, until = pair[side], self.ranks[pair]
                found.append((inner, until))
            self.edges[token, side] = found[::-1]
        return self.edges[token, side]

    def apart(self, left: str, right: str) -> bool:
        """Whether two tokens in a row stay two tokens: at no time does a merge across their
        border come before the next merge on either side. Of equal merges the left one is first."""
        ends, starts, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            across = self.ranks.get((a, b), NEVER)
            if across < a_until and across <= b_until and across < NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of all distinct words, 4 bytes each. In sorted order, each word shares the longest
        beginning with the one before it, which is the order of a depth-first walk."""
        encoded, before, last, apart = {}, "", [""], self.known_apart
        for word in sorted(set(words)):
            # ``last[n]`` is the last token of the first n characters; what both words share stays.
            shared, most = 0, min(len(last), len(word)) - 1
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                tokens, start = (self.inner if end < len(word) else self.final), end - 1
                while (token := tokens.get(word[start:end])) is None or start and not apart[last[start], token]:
                    start -= 1
                last.append(token)
            ids, end = [self.ids[last.pop()]], start
            while end:
                ids.append(self.ids[last[end]])
                end -= len(last[end])
            encoded[word], before = np.array(ids[::-1], np.int32).tobytes(), word
        return encoded

    def split_by_library(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def split_marked(self, run: str) -> list[str]:
        """The words of a run that may hold added tokens, which stay whole."""
        found = []
        while run:
            at, marker = min(((at, m) for m in self.added if (at := run.find(m)) >= 0), default=(len(run), ""))
            found += self.split_by_library(run[:at]) + ([marker] if marker else [])
            run = run[at + len(marker):]
        return found

    def split_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The words of all runs by number, where each run's words start and end, and the distinct
        words. Runs are split together, with a border between them; the vocabulary's own
        pattern splits plain ASCII, which is faster."""
        kind = np.array([2 if "<|" in run or BORDER in run else 0 if run.isascii() and run.isprintable() else 1 for run in runs])
        order = np.argsort(kind, kind="stable")
        plain, other, marked = ([runs[i] for i in order[kind[order] == k]] for k in range(3))
        words = self.pattern.findall("".join(f"{run} {BORDER} " for run in plain).lower())
        words += [BORDER if word == BORDER_BYTE else word for word in self.split_by_library("".join(f"{run} {BORDER} " for run in other))]
        words += chain.from_iterable([*self.split_marked(run), BORDER] for run in marked)
        coded = pa.array(words, pa.string()).dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        borders = np.flatnonzero(codes == distinct.index(BORDER))
        ranges = np.empty((2, len(runs)), np.int64)
        ranges[:, order] = np.r_[0, borders[:-1] + 1], borders
        return codes, ranges, distinct

    def encode(self, text: pa.Array) -> pa.ListArray:
        """Token ids of every text. Runs between white space don't affect each other, so each
        distinct run is split once, and each distinct word is encoded once."""
        runs = pc.ascii_split_whitespace(text.cast(pa.string()).fill_null(""))
        coded = runs.flatten().dictionary_encode()
        if not len(coded):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(text) + 1), pa.int32()), pa.array([], pa.int32()))
        words, (start, end), distinct = self.split_runs(coded.dictionary.to_pylist())
        if len(self.known_words) >= KEPT:
            self.known_words = dict(self.special)
        if len(self.known_apart) >= KEPT:
            self.known_apart.clear()
        self.known_words.update(self.encode_words(w for w in distinct if w not in self.known_words))
        ids = [self.known_words[word] for word in distinct]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first, flat = np.cumsum(size) - size, np.frombuffer(b"".join(ids), np.int32)
        used = coded.indices.to_numpy()
        words = words[spread(start[used], end[used] - start[used])]
        # Ends of the ids after each word, of the words after each run, and of the runs after each text.
        id_ends, word_ends = (np.r_[0, np.cumsum(n)] for n in (size[words], (end - start)[used]))
        run_ends = np.r_[0, np.cumsum(pc.list_value_length(runs).to_numpy())]
        return pa.ListArray.from_arrays(pa.array(id_ends[word_ends[run_ends]], pa.int32()),
                                        pa.array(flat[spread(first[words], size[words])]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of every list as written in the vocabulary, joined by a space."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values))
        return pc.binary_join(tokens, " ")


def spread(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The ``n`` numbers from each ``start`` on, one range after the other."""
    ends = np.cumsum(n)
    return np.repeat(start - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)


@cache
def vocabulary(path: str) -> WordVocabulary:
    """The vocabulary in a file, loaded once per process."""
    return WordVocabulary(path)


def with_word_tokens(documents: DataFrame, path: str) -> DataFrame:
    """``documents(text, ...)`` with ``token_ids`` and ``decoded``, the text that these ids give.

    Null and empty texts have no ids and decode to an empty text. Columns that are already called
    so are replaced; all others are kept.
    """
    kept = [c for c in documents.columns if c.lower() not in ("token_ids", "decoded")]
    base = documents.select(*kept)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in parts(batches, "text", PART_BYTES):
            ids = words.encode(batch["text"])
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, words.decode(ids)], [*batch.schema.names, "token_ids", "decoded"])

    schema = F.lit(None)  # the new columns' types are named by an empty example
    return base.mapInArrow(encode, base.withColumns({"token_ids": schema.cast("array<int>"), "decoded": schema.cast("string")}).schema)


def word_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of every document's token ids and of what they decode to, by the
    vocabulary in TOKENIZER_DIR."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return with_word_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
