"""Token counts by greedy longest match, from a linear automaton that never builds the tokens."""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.shingles import text_chunks, word_bounds, word_hashes


@dataclass(frozen=True)
class Automaton:
    """The trie of a vocabulary, with failure links.

    A state stands for a prefix of a token. Where no longer token fits, its failure link leads to the state for
    what is left after the longest tokens are taken off its front, and `popped` says how many these are.
    `ending` is the number of tokens in a word that ends in the state.
    """

    edges: np.ndarray  # state * 256 + byte, ascending
    targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    ending: np.ndarray

    @classmethod
    def of(cls, vocabulary: set[bytes]) -> Automaton:
        """Build it from a vocabulary that holds every single byte, so that each word can be split."""
        if missing := [b for b in range(256) if bytes([b]) not in vocabulary]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        steps: list[dict[int, int]] = [{}]
        is_token = [False]
        for token in vocabulary:
            at = 0
            for byte in token:
                if byte not in steps[at]:
                    steps[at][byte] = len(steps)
                    steps.append({})
                    is_token.append(False)
                at = steps[at][byte]
            is_token[at] = at > 0
        failure, popped, ending = ([0] * len(steps) for _ in range(3))
        queue = deque([0])
        while queue:  # shorter prefixes first
            parent = queue.popleft()
            for byte, at in steps[parent].items():
                queue.append(at)
                if is_token[at]:
                    popped[at] = 1
                else:
                    count, rest = popped[parent], failure[parent]
                    while byte not in steps[rest]:
                        count, rest = count + popped[rest], failure[rest]
                    popped[at], failure[at] = count, steps[rest][byte]
                ending[at] = popped[at] + ending[failure[at]]
        edges = sorted((at * 256 + byte, to) for at, step in enumerate(steps) for byte, to in step.items())
        return cls(*(np.array(x, np.int64) for x in zip(*edges)), *(np.array(x, np.int64) for x in (failure, popped, ending)))

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of tokens in each word, read with one space before it. All words advance together."""
        state = np.full(len(starts), self._step(np.array([0]), np.array([32]))[1][0])
        counts = np.zeros(len(starts), np.int64)
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for at, n in enumerate(active.tolist()):
            left = order[:n]
            while len(left):
                known, to = self._step(state[left], data[starts[left] + at])
                state[left[known]] = to[known]
                left = left[~known]
                counts[left] += self.popped[state[left]]
                state[left] = self.failure[state[left]]
        return counts + self.ending[state]

    def _step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = state * 256 + byte
        at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        return self.edges[at] == wanted, self.targets[at]


def read_vocabulary(path: str) -> set[bytes]:
    """The tokens of a file with one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(line.split()[0]) for line in file if line.strip()}


def count_tokens(docs: DataFrame, vocabulary: set[bytes]) -> DataFrame:
    """Count the words of whole texts and the vocabulary's tokens in them.

    `docs` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of `docs`:
    ``doc_id, n_words, n_tokens``. Words lie between ASCII white space. Each is split from its start into the
    longest tokens that fit, with one space before it, as vocabularies write the start of a word. Null and empty
    texts have no tokens. Every distinct word of a chunk of texts is read once, in time linear in its length.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_counter(Automaton.of(vocabulary)), f"doc_id {kind}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and token counts of all documents."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)


def _counter(automaton: Automaton) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                starts, ends, rows = word_bounds(data, offsets)
                _, sample, word = np.unique(word_hashes(data, starts, ends, cased=True), return_index=True, return_inverse=True)
                tokens = np.concatenate([[0], np.cumsum(automaton.count(data, starts[sample], ends[sample])[word])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(np.diff(rows)), pa.array(np.diff(tokens[rows]))],
                    ["doc_id", "n_words", "n_tokens"])
    return count
