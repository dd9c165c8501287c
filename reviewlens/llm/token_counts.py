"""Token counts of texts under a unigram vocabulary.

A text's words are its pre-tokens, each with the word mark in front. The
best segmentation of a pre-token maximises the sum of its pieces' log
probabilities. Distinct pre-tokens are visited in the order of their trie:
forward scores belong to a prefix, so those of a prefix that several
pre-tokens share are computed once, and each pre-token's count is read at
its last node. Texts then add up the counts of their words.

Each batch of documents has its own trie, so no text is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.frames import map_batches

MARK = "▁"
# Score of one byte of a character that no piece covers.
BYTE_SCORE = -20.0


def load_vocabulary(path: str | None = None) -> dict[str, float]:
    """Pieces of a SentencePiece model and their log probabilities.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder named by
    ``TOKENIZER_DIR``. A model that stores merge ranks in place of
    probabilities gets Zipf's law: the piece of rank r weighs 1 / (r + 3).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    usable = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    scores = {model.id_to_piece(k): model.get_score(k) for k in usable}
    if min(scores.values()) > -100:
        return scores
    ranked = sorted(scores, key=lambda piece: (-scores[piece], piece))
    total = log(sum(1 / (rank + 3) for rank in range(len(ranked))))
    return {piece: -log(rank + 3) - total for rank, piece in enumerate(ranked)}


def piece_counts(words: Iterable[str], vocabulary: Mapping[str, float]) -> dict[str, int]:
    """Number of tokens of each distinct word in its best segmentation.

    Of equally good segmentations the one with fewer tokens counts. A
    character outside the vocabulary takes one token for each UTF-8 byte.
    """
    longest = max(map(len, vocabulary), default=1)
    get = vocabulary.get
    counts: dict[str, int] = {}
    previous = ""
    best, tokens = [0.0], [0]  # of each prefix of the last pre-token
    for word in sorted(words):
        token = MARK + word
        shared, most = 0, min(len(token), len(previous))
        while shared < most and token[shared] == previous[shared]:
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(token) + 1):
            letter = token[end - 1]
            size = 1 if letter < "\x80" else 2 if letter < "\u0800" else 3 if letter < "\U00010000" else 4
            top, count = best[end - 1] + BYTE_SCORE * size, tokens[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = get(token[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or (score == top and tokens[start] + 1 < count):
                        top, count = score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        counts[word] = tokens[-1]
        previous = token
    return counts


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are separated by white space of any kind. Null and empty texts have
    no words and no tokens.
    """
    vocabulary = dict(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct: set[str] = set()
            for text in batch.column("text"):
                distinct.update((text.as_py() or "").split())
            counts = piece_counts(distinct, vocabulary)
            words, tokens = [], []
            for text in batch.column("text"):
                own = (text.as_py() or "").split()
                words.append(len(own))
                tokens.append(sum(map(counts.__getitem__, own)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(map_batches, count, f"doc_id {id_type}, n_words long, n_tokens long")
