"""Byte-pair encoding with a backtracking encoder, and decoding by an offset table.

An Aho-Corasick automaton over the vocabulary finds every token inside a word in
one pass.  The encoder takes the longest token at each place and steps back to a
shorter one when two neighbours are incompatible, which means that merging by rank
would not have produced them side by side.  A row of tokens whose neighbours are all
compatible is exactly the result of the merges.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import keep_in_worker, read_table

#: Words in each of the two halves of a worker's memory, and pairs of tokens it remembers; more would take memory from Spark.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 100_000, 200_000

#: The last byte of a word is a symbol of its own: its code plus this.
_END = 256


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file whose tokens carry a word-end suffix."""

    def __init__(self, definition: dict):
        model = definition["model"]
        suffix = model["end_of_word_suffix"]
        byte_of = {c: b for b, c in enumerate(_byte_characters())}

        def symbols(token: str) -> str:
            ends = token.endswith(suffix)
            codes = [byte_of[c] for c in (token[:-len(suffix)] if ends else token)]
            if ends:
                codes[-1] += _END
            return "".join(map(chr, codes))

        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.text_of = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.ids = {symbols(t): i for t, i in model["vocab"].items()}
        self.symbols = {i: s for s, i in self.ids.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(symbols(a), symbols(b)): k for k, (a, b) in enumerate(pairs)}
        self.automaton = ahocorasick.Automaton()
        for s, i in self.ids.items():
            self.automaton.add_word(s, (len(s), i))
        self.automaton.make_automaton()
        split = next(p["pattern"]["Regex"] for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        size = max(self.text_of) + 1
        self.token_table = _offset_table([self.text_of.get(i, "").encode() for i in range(size)])
        self.number_table = _offset_table([str(i).encode() for i in range(size)])

    def _merged(self, text: str) -> list[str]:
        """Plain merging by rank, for strings as short as two tokens."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(self.rank.get(pair, len(self.rank)), k) for k, pair in enumerate(zip(parts, parts[1:]))]
            best, k = min(ranked)
            if best == len(self.rank):
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens side by side; the table fills as pairs turn up."""
        found = self.compatible.get((left, right))
        if found is None:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            a, b = self.symbols[left], self.symbols[right]
            found = self.compatible[left, right] = self._merged(a + b) == [a, b]
        return found

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one normalised word."""
        data = word.encode("utf-8", "surrogatepass")
        text = data[:-1].decode("latin-1") + chr(data[-1] + _END)
        whole = self.ids.get(text)
        if whole is not None and self._merged(text) == [text]:
            return [whole]
        starting: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, (length, token) in self.automaton.iter(text):
            starting[end - length + 1].append((length, token))  # shorter ones come first, as their ends do
        tokens: list[int] = []
        places = [0]
        choices = [len(starting[0])]
        dead = bytearray(len(text) + 1)
        while places[-1] < len(text):
            at = places[-1]
            while choices[-1]:
                choices[-1] -= 1
                length, token = starting[at][choices[-1]]
                if not dead[at + length] and (not tokens or self._fits(tokens[-1], token)):
                    tokens.append(token)
                    places.append(at + length)
                    choices.append(len(starting[at + length]) if at + length < len(text) else 0)
                    break
            else:
                dead[at] = 1
                places.pop()
                choices.pop()
                tokens.pop()
        return tokens

    def _remember(self, word: str) -> bytes:
        """Token ids of a word that is not in the newer half; a full half becomes the older one, and words unused since are forgotten."""
        ids = self.older.get(word) or np.array(self.encode_word(word), dtype=np.int32).tobytes()
        if len(self.known) >= REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the names of special tokens in it count as those tokens."""
        out: list[bytes] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            for word in self.words.findall(normalise(part)):
                out.append(self.known.get(word) or self._remember(word))
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' own texts with single spaces between them, in UTF-8."""
        return _spell(ids, *self.token_table)

    def spell_ids(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers with single spaces between them."""
        return _spell(ids, *self.number_table)


def normalise(text: str) -> str:
    """Composed characters in lower case, each on its own: a final sigma is a sigma.

    Characters that Unicode assigned only lately may count as letters or not,
    depending on the version of the installed libraries.
    """
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _offset_table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All entries with a space behind each, and where each starts."""
    joined = b"".join(e + b" " for e in entries)
    return np.frombuffer(joined, dtype=np.uint8), np.cumsum([0, *[len(e) + 1 for e in entries]], dtype=np.int64)


def _spell(ids: np.ndarray, table: np.ndarray, offsets: np.ndarray) -> bytes:
    starts, lengths = offsets[ids], offsets[ids + 1] - offsets[ids]
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    return table[places].tobytes()[:-1]


def encode_documents(docs: DataFrame, vocabulary: str, digests: bool = False) -> DataFrame:
    """Tokens of every whole text: doc_id, n_tokens and ``token_ids``.

    ``vocabulary`` is the path of a tokenizer definition that the driver can read;
    executors get its content.  With ``digests`` the hashes of the ids (in decimal, one
    space between) and of the decoded text replace the ids.  A null text counts as
    empty and has no tokens.  Rows are handled one by one, repeated ones too.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    result = [("ids_sha256", pa.string()), ("decoded_sha256", pa.string())] if digests else [("token_ids", pa.list_(pa.int32()))]
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), *result])
    spark_types = "ids_sha256 string, decoded_sha256 string" if digests else "token_ids array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = keep_in_worker(definition.value, lambda: WordBpe(json.loads(definition.value)))
        for batch in batches:
            columns: list[list] = [[] for _ in schema]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = bpe.encode(text.as_py() or "")
                found = [hashlib.sha256(f(ids)).hexdigest() for f in (bpe.spell_ids, bpe.decode)] if digests else [ids]
                for column, value in zip(columns, [doc_id, len(ids), *found]):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id bigint, n_tokens bigint, {spark_types}")


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the encoding of every document of the corpus."""
    return encode_documents(read_table(spark, tables_dir, "documents"), default_vocabulary(), digests=True)
