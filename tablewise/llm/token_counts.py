"""Count a tokenizer's tokens with a finite-state transducer compiled from its pieces.

The transducer reads characters and emits, on each transition, by how much the
token count of the text so far changes.  A state holds what later merges can
still touch: every start from which the characters read are the beginning of
some piece, with the token before that start and the tokens counted since.  A
token ends the text so far exactly when merging leaves it and the token before
it as they are, which fixes each transition.  States are compiled when a text
first reaches them.

No piece continues over a blank that follows another character, so whatever the
state before it, the blank leads to the same one.  A chunk that starts there has
a constant state map: its count is worked out once, kept, and maps compose by
adding, which is how chunk counts are scanned into document counts.

Defined cases: a null text is an empty one, without tokens; repeated rows each
get their count; an empty table gives an empty result; only ``doc_id`` and
``text`` are read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
BLANK = "▁"
#: Compiled states, and chunk counts, kept by a worker before it starts anew.
MOST_STATES = 300_000
MOST_CHUNKS = 1_000_000
NEVER = float("-inf")
#: Characters of a chunk read before the number of states is looked at again.
STRETCH = 1 << 14
CHUNK = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class TokenTransducer:
    """Token counts under byte-pair merging with ``scores`` (piece to merge score)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.beginnings = {p[:k] for p in scores for k in range(1, len(p))}
        self.whole: dict[tuple[str | None, str], bool] = {}
        self._restart()

    def _restart(self, *states: tuple) -> None:
        """Forget all compiled states but the start and the given ones."""
        self.states = [(None, "", ()), *states]
        self.number = {state: i for i, state in enumerate(self.states)}
        self.moves: list[dict[str, tuple[int, int]]] = [{} for _ in self.states]

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are merged again and again."""
        score = lambda a, b: self.scores.get(a + b, NEVER)
        parts = list(text)
        pairs = list(map(score, parts, parts[1:]))
        while pairs and (best := max(pairs)) != NEVER:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1], parts[i])
            if i < len(pairs):
                pairs[i] = score(parts[i], parts[i + 1])
        return parts

    def _stays(self, before: str | None, token: str) -> bool:
        key = (before, token)
        if key not in self.whole:
            if len(self.whole) >= MOST_CHUNKS:
                self.whole.clear()
            self.whole[key] = self.merged((before or "") + token) == [x for x in key if x]
        return self.whole[key]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        last, read, starts = self.states[state]
        starts = (*starts, (0, last, 0))
        token = emitted = None
        for length, before, since in starts:
            tail = read[len(read) - length :] + char
            if (tail in self.scores or not length) and self._stays(before, tail):
                # A character that is no piece is written as its bytes.
                token, emitted = tail, (1 if tail in self.scores else len(char.encode())) - since
                break
        open_ = [s for s in starts if read[len(read) - s[0] :] + char in self.beginnings]
        text = read[len(read) - open_[0][0] :] + char if open_ else ""
        new = (token, text, tuple((k + 1, before, since + emitted) for k, before, since in open_))
        if new not in self.number:
            self.number[new] = len(self.states)
            self.states.append(new)
            self.moves.append({})
        move = self.moves[state][char] = self.number[new], emitted
        return move

    def count(self, chunk: str) -> int:
        state = total = 0
        for at in range(0, len(chunk), STRETCH):
            if len(self.states) > MOST_STATES:
                self._restart(*([self.states[state]] if state else []))
                state = len(self.states) - 1
            for char in chunk[at : at + STRETCH]:
                state, emitted = self.moves[state].get(char) or self._compile(state, char)
                total += emitted
        return total


class ChunkCounts(dict):
    """Token count of each chunk met so far; the blank in front of a chunk is left out."""

    def __init__(self, transducer: TokenTransducer):
        self.transducer = transducer

    def __missing__(self, chunk: str) -> int:
        if len(self) >= MOST_CHUNKS:
            self.clear()
        found = self.transducer.count(BLANK + chunk)
        if len(chunk) < 64:
            self[chunk] = found
        return found

    def of_text(self, text: str) -> int:
        if not text:
            return 0
        if BLANK not in text and "  " not in text and text[0] != " " != text[-1]:
            return sum(map(self.__getitem__, text.split(" ")))
        chunks = CHUNK.findall(BLANK + text.replace(" ", BLANK))
        return sum(self[chunk[1:]] for chunk in chunks)


@lru_cache(maxsize=2)
def chunk_counts(model_file: str) -> ChunkCounts:
    """The transducer of a piece model, shared by a worker's tasks."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    return ChunkCounts(TokenTransducer({model.id_to_piece(i): model.get_score(i) for i in ids}))


def token_counts(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = chunk_counts(model_file)
        for batch in batches:
            found = [counts.of_text(x.as_py() or "") for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), size, "text")
        .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def token_counts_job(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Token counts of all documents of a source folder; ``tokenizers`` is the folder of model files."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_counts(spark.read.parquet(f"{source}/documents.parquet"), f"{folder}/{MODEL}")
