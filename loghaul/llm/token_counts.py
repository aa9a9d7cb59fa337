"""Count the tokens of every document under a unigram vocabulary.

A word's tokens are the pieces of its most probable split.  The distinct words of
a batch form a trie, walked depth first by sorting them: the best score of a prefix
is computed once for all words that begin with it, from the scores of shorter
prefixes, and only the path to the present word is held.  Where a word ends its
count is kept.  Documents then only add up counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaul.llm.shared import chunks

# The sign that vocabularies put before a word.
START = "▁"
# Log-probability of a byte that no piece covers.
BYTE = -25.0
# Word counts and steps between letters that a task remembers between batches.
REMEMBERED = 400_000
STEPS = 1_000_000


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model file with their log-probabilities.

    A file that only ranks its pieces (scores of whole negative numbers, as
    merge-trained files have) gets the probabilities of Zipf's law for the ranks.
    Control, unknown, unused and byte pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    if all(s == int(s) for s in pieces.values()):
        pieces = {p: -log(3 - s) - log(log(3 + len(pieces))) for p, s in pieces.items()}
    return pieces


class WordTrie:
    """Best splits of words, found along the trie that they form.

    Which pieces end at a letter follows from the longest end of the prefix that
    begins a piece.  That step from letter to letter is worked out when first taken.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.beginnings = {""}.union(piece[:i] for piece in pieces for i in range(1, len(piece) + 1))
        self.steps: dict[str, tuple] = {}

    def _step(self, text: str) -> tuple:
        """Longest end of `text` that begins a piece, last letter's bytes and their score, pieces that end there."""
        if len(self.steps) >= STEPS:
            self.steps.clear()
        end = text
        while end not in self.beginnings:
            end = end[1:]
        size = len(text[-1].encode())
        ending = tuple((-i, self.pieces[end[-i:]]) for i in range(1, len(end) + 1) if end[-i:] in self.pieces)
        step = self.steps[text] = (end, size, BYTE * size, ending)
        return step

    def token_counts(self, words: list[str]) -> list[int]:
        """Number of tokens of each word; `words` are sorted, so that those with one beginning are neighbours."""
        steps, counts, before = self.steps, [], ""
        # Score and tokens of the best split of each prefix, and the prefix's end that begins a piece.
        path = [(0.0, 0, "")]
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            best, tokens, end = path[shared]
            for letter in word[shared:]:
                text = end + letter
                end, size, score, ending = steps.get(text) or self._step(text)
                best, tokens = best + score, tokens + size
                for start, piece in ending:
                    prefix = path[start]
                    score = prefix[0] + piece
                    if score > best:
                        best, tokens = score, prefix[1] + 1
                path.append((best, tokens, end))
            counts.append(tokens)
            before = word
        return counts


def token_counts(docs: DataFrame, pieces: dict[str, float], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Count words and tokens of every document.

    Returns one row per row of `docs`: the id, `n_words` and `n_tokens`.  Words are
    runs without ASCII white space; each starts with a word sign.  What no piece
    covers counts one token a byte.  Null and empty texts have none.  Of equally
    probable splits the one with the shortest last piece counts.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)  # one file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        trie = WordTrie(vocabulary.value)
        for batch in chunks(batches):
            texts = [text.encode("utf-8").split() for text in batch.column("text").to_pylist()]
            met = set().union(*texts)
            new = sorted(met.difference(known))  # UTF-8 sorts as its letters do
            known.update(zip(new, trie.token_counts([START + word.decode("utf-8") for word in new])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([sum(map(known.__getitem__, t)) for t in texts], pa.int64())],
                ["id", "n_words", "n_tokens"])
            if len(known) > REMEMBERED:  # words met just now are likely to come again
                known = {word: known[word] for word in met}

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("id", id_column)
