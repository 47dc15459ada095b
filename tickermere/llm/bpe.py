"""Byte-pair encoding as a streaming transducer with bounded lookahead (Berglund and van der Merwe, 2023).

Later input can affect earlier tokens only through a chain of merges of increasing rank. The merge list therefore
determines a maximum lookahead beyond which tokens are final, so a word of any length is encoded in constant memory.
Normalization and pre-tokenization use the tokenizers library; merging and decoding are implemented here.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.llm.arrays import flatten, to_list_array
from tickermere.llm.stretches import SLICE_BYTES, SegmentMapper, load_tokenizer
from tickermere.llm.tasks import share, text_bytes, with_arrow_columns

IDS_PER_CHUNK = 1 << 16
# Unsupported tokenizer options: enabling any of them would change the token IDs.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def compute_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Return the maximum number of trailing symbols whose tokenization can be changed by unread input.

    Consider the boundary before which all tokens are final. A merge moves it back over ``left`` only if the next token
    is ``right``. ``lookahead[token]`` is the furthest the boundary can have moved by the time ``token`` follows it.
    """
    lookahead: dict[str, int] = defaultdict(int)
    merge_inputs = set()
    for left, right in merges:
        if left + right in merge_inputs:
            raise ValueError(
                f"The token {left + right!r} is merged before the last rule that makes it"
            )
        merge_inputs.update((left, right))
        lookahead[left] = max(lookahead[left], lookahead[right] + len(left))
        lookahead[left + right] = max(lookahead[left + right], lookahead[left])
    return max(lookahead.values(), default=0)


class MergeTransducer:
    """Tokenizes the symbol stream of a single word, buffering at most ``capacity`` symbols."""

    def __init__(self, merges: Sequence[tuple[str, str]], word_end: str = "") -> None:
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.word_end = word_end
        self.lookahead = compute_lookahead(merges)
        self.capacity = 2 * self.lookahead + max(
            (len(left + right) for left, right in merges), default=1
        )

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Yield tokens as they become final."""
        pending: list[str] = []
        for symbol in symbols:
            if len(pending) == self.capacity:
                emitted = 0
                for token in self.merge(pending):
                    if emitted + len(token) > self.capacity - self.lookahead:
                        break
                    emitted += len(token)
                    yield token
                del pending[:emitted]
            pending.append(symbol)
        if pending:
            pending[-1] += self.word_end
            yield from self.merge(pending)

    def merge(self, symbols: Sequence[str]) -> list[str]:
        """Apply merges to a buffer in ascending rank order, breaking ties from left to right."""
        tokens = [None, *symbols, None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        get_rank = self.ranks.get
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(tokens, tokens[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) != rank:
                continue
            tokens[pos], tokens[right] = tokens[pos] + tokens[right], None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    rank := get_rank((tokens[left], tokens[next_pos[left]]))
                ) is not None:
                    heapq.heappush(heap, (rank, left))
        return list(filter(None, tokens))


class Encoder:
    """Encodes text using a byte-level BPE file from the tokenizers library, without adding special tokens."""

    def __init__(self, path: str) -> None:
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added = config["added_tokens"]
        options = [
            *map(model.get, _MODEL_OPTIONS),
            *(token[name] for token in added for name in _ADDED_TOKEN_OPTIONS),
        ]
        if (
            model["type"] != "BPE"
            or any(options)
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.vocabulary = tokenizer.get_vocab()
        self.transducer = MergeTransducer(
            list(map(tuple, model["merges"])), model["end_of_word_suffix"] or ""
        )
        literals = sorted((token["content"] for token in added), key=len, reverse=True)
        self.added_tokens = re.compile(
            f"({'|'.join(map(re.escape, literals)) or '(?!)'})"
        )

    def ids(self, text: str) -> Iterator[int]:
        """Yield the token IDs of ``text``. Added tokens that appear in the text map directly to their own IDs."""
        for index, part in enumerate(self.added_tokens.split(text)):
            if index % 2:
                yield self.vocabulary[part]
                continue
            normalized = (
                self.normalizer.normalize_str(part) if self.normalizer else part
            )
            for word, _ in self.splitter.pre_tokenize_str(normalized):
                yield from map(
                    self.vocabulary.__getitem__, self.transducer.tokens(word)
                )

    def for_batches(self) -> SegmentMapper:
        """Return a callable that encodes a batch of texts into token IDs and offsets."""
        return SegmentMapper(partial(map, self.ids))


def _byte_alphabet() -> Mapping[str, int]:
    """Map byte-level symbols to bytes. Printable bytes keep their code point; the rest are numbered from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }


class Decoder:
    """Decodes token IDs at the byte level, or as space-separated tokens if the tokenizer defines no decoder."""

    def __init__(self, path: str) -> None:
        tokenizer = load_tokenizer(path)
        decoder_type = type(tokenizer.decoder).__name__ if tokenizer.decoder else None
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"{path} needs the decoder {decoder_type}")
        alphabet = _byte_alphabet() if decoder_type else {}
        self.separator = b"" if decoder_type else b" "
        vocabulary = tokenizer.get_vocab()
        bytes_by_id = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes = (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= set(token)
                else token.encode()
            )
            bytes_by_id[token_id] = self.separator + token_bytes
        self.spellings = pa.array(bytes_by_id, pa.large_binary())

    def stream(self, chunks: Iterable[pa.Array]) -> Iterator[str]:
        """Incrementally decode chunks of token IDs, skipping unknown or null IDs. Invalid UTF-8 becomes U+FFFD.

        The only state between chunks is whether a token has been seen and up to three bytes of a partial character.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        bytes_to_skip = len(self.separator)
        for chunk in chunks:
            ids = (
                pc.fill_null(chunk, -1).to_numpy()
                if chunk.null_count
                else chunk.to_numpy()
            )
            data, _ = flatten(
                self.spellings.take(ids[(ids >= 0) & (ids < len(self.spellings))])
            )
            yield utf8_decoder.decode(data[bytes_to_skip:].tobytes())
            if len(data):
                bytes_to_skip = 0
        yield utf8_decoder.decode(b"", final=True)

    def texts(self, rows: pa.ListArray) -> list[str]:
        """Decode each row of token IDs."""
        return [
            "".join(self.stream(_iter_id_chunks(row.values))) if row.is_valid else ""
            for row in rows
        ]


def _iter_id_chunks(ids: pa.Array) -> Iterator[pa.Array]:
    return (
        ids.slice(start, IDS_PER_CHUNK) for start in range(0, len(ids), IDS_PER_CHUNK)
    )


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each text into an ``ids`` column, without a shuffle. Null or empty text yields an empty array."""
    encoder = share(documents.sparkSession, Encoder(tokenizer_path).for_batches())

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*encoder.value(texts))]

    return with_arrow_columns(
        documents, [text_bytes()], encode_batch, "ids array<int>", SLICE_BYTES
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, including special tokens. Null ``ids`` yield an empty string."""
    decoder = share(df.sparkSession, Decoder(tokenizer_path))
    ids = F.col("ids").cast("array<bigint>")
    return with_arrow_columns(
        df, [ids], lambda id_lists: [decoder.value.texts(id_lists)], "decoded string"
    )


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode each text in the same Python worker, to show the text as a model will receive it."""
    codec_broadcast = share(
        documents.sparkSession,
        (Encoder(tokenizer_path).for_batches(), Decoder(tokenizer_path)),
    )

    def encode_decode(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        encoder, decoder = codec_broadcast.value
        ids = to_list_array(*encoder(texts))
        return ids, decoder.texts(ids)

    return with_arrow_columns(
        documents,
        [text_bytes()],
        encode_decode,
        "ids array<int>, decoded string",
        SLICE_BYTES,
    )
