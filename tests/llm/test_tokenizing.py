"""Test token encoding, counting and storage against the tokenizers library."""

import cProfile
import hashlib
import pstats
import random
import struct
import zlib
from itertools import count, cycle, islice, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_TEXTS, create_text_df, random_text
from tests.support.compare import assert_rows, read_rows, collect_dicts, collect_tuples
from tickermere.llm import bpe, queries
from tickermere.llm.arrays import to_list_array
from tickermere.llm.stretches import (
    SegmentMapper,
    make_library_encoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tickermere.llm.token_counts import PieceCounter, count_tokens, load_word_pieces
from tickermere.llm.token_store import (
    OrcLayout,
    read_tokens,
    with_checksums,
    write_tokens,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*"aZé'.,!|<> \n\t\xa0\u2003\u0301Σ7", "'s", "'ll", "the", "<|endoftext|>"]
    )
    | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module", params=[queries.BPE_FILE, "byte_bpe_50k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def coders(path):
    tokenizer = Tokenizer.from_file(path)
    return (
        tokenizer,
        [bpe.Encoder(path).for_batches(), make_library_encoder(tokenizer)],
        bpe.Decoder(path),
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_encoders_match_reference_tokenizer(coders, texts):
    tokenizer, encoders, _ = coders
    for encoder in encoders:
        assert to_list_array(*encoder(pa.array(texts))).to_pylist() == [
            reference_token_ids(tokenizer, text) for text in texts
        ]


@settings(max_examples=200, deadline=None)
@given(
    ids=st.lists(st.integers(0, 300) | st.integers(0, 60_000)), step=st.integers(1, 4)
)
def test_streaming_decoder_matches_reference_for_any_chunk_size(coders, ids, step):
    tokenizer, _, decoder = coders
    chunks = (pa.array(ids[start : start + step]) for start in range(0, len(ids), step))
    assert "".join(decoder.stream(chunks)) == tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_last_symbol_can_affect_merges_across_full_lookahead():
    letters = "abcdefgh"
    transducer = bpe.MergeTransducer(list(zip(letters, letters[1:]))[::-1])
    assert transducer.lookahead == len(letters) - 1
    assert transducer.merge(letters)[0] != transducer.merge(letters[:-1])[0]


@pytest.mark.parametrize("seed", range(20))
def test_streaming_merges_match_whole_word_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 12:
        left = rng.choice(tokens)
        right = rng.choice([*tokens, "a$", "b$"])
        if left + right not in map("".join, merges):
            merges.append((left, right))
            tokens += [] if right.endswith("$") else [left + right]
    word = "".join(rng.choices(tokens, k=400))
    expected = " " + "  ".join(word) + "$ "
    for left, right in merges:
        expected = expected.replace(f" {left}  {right} ", f" {left}{right} ")
    assert list(bpe.MergeTransducer(merges, "$").tokens(word)) == expected.split()


def test_encodes_unbounded_word_in_constant_memory():
    transducer = bpe.Encoder(resolve_tokenizer_path(queries.BPE_FILE)).transducer
    read_counter = count()
    tokens = list(
        islice(
            transducer.tokens(
                symbol for symbol, _ in zip(cycle("nation"), read_counter)
            ),
            5000,
        )
    )
    assert next(read_counter) - len("".join(tokens)) <= transducer.capacity + 1


def test_rejects_out_of_order_merges_and_cross_word_tokens(tmp_path):
    with pytest.raises(ValueError, match="before the last rule"):
        bpe.compute_lookahead([("ab", "c"), ("a", "b")])
    Tokenizer(models.BPE({"b": 0, " ": 1, "b ": 2}, [("b", " ")])).save(
        str(tmp_path / "joined.json")
    )
    with pytest.raises(ValueError, match="reach across"):
        load_tokenizer(str(tmp_path / "joined.json"))


def test_segment_cache_eviction_preserves_results(monkeypatch):
    monkeypatch.setattr("tickermere.llm.stretches.REMEMBERED_STRETCHES", 4000)
    length_mapper = SegmentMapper(
        lambda segments: ([len(segment)] for segment in segments)
    )
    text = random_text(0, 30_000)
    assert [length_mapper(pa.array([text]))[0].sum() for _ in range(2)] == [
        len(text)
    ] * 2
    assert len(length_mapper.remembered) <= 4000


def test_cache_misses_avoid_offset_tracking_and_per_word_python_calls():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_FILE))
    tokenizer_spy = Mock(wraps=tokenizer, model=tokenizer.model)
    encoder = make_library_encoder(tokenizer_spy)
    words = list(map("".join, product(" \n", *["aBéж日st"] * 5)))
    texts = pa.array(["".join(words)])
    with cProfile.Profile() as profile:
        ids, _ = encoder(texts)
    assert ids.tolist() == reference_token_ids(tokenizer, "".join(words))
    assert not tokenizer_spy.encode.called
    assert pstats.Stats(profile).total_calls < len(words) // 4


def test_ids_stay_aligned_when_normalization_resizes_or_splits_words(path):
    tokenizer = Tokenizer.from_file(path)
    words = [
        " \u023ab",
        " \u1e9e",
        " ab",
        "\n\u0958x",
        " \u1100\u1161",
        " İz",
        " \u212a",
        " " + "long" * 20,
        "\nend",
    ]
    encoder = make_library_encoder(tokenizer)
    for text in ("".join(words), "".join(reversed(words))):
        assert encoder(pa.array([text]))[0].tolist() == reference_token_ids(
            tokenizer, text
        )


def test_segment_mapper_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        "tickermere.llm.stretches.stretch_hashes",
        lambda cells: np.zeros(len(cells), np.uint64),
    )
    byte_mapper = SegmentMapper(lambda segments: map(str.encode, segments))
    text = random_text(0, 300)
    assert [byte_mapper(pa.array([text]))[0].tolist() for _ in range(2)] == [
        list(text.encode())
    ] * 2


def test_encodes_and_decodes_edge_case_rows(spark, path):
    tokenizer = Tokenizer.from_file(path)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(1, 40_000),
                "".join(random_text(2, 9000).split()),
            ]
        ),
        (None, "x"),
        *[(7, "y")] * 2,
    ]
    expected = [
        (
            doc_id,
            ids := reference_token_ids(tokenizer, text),
            tokenizer.decode(ids, False),
        )
        for doc_id, text in rows
    ]
    documents_df = create_text_df(spark, rows).withColumns(
        {"ids": F.lit("clash"), "decoded": F.lit(1)}
    )
    for result_df in (
        bpe.round_trip(documents_df, path),
        bpe.decode(bpe.encode(documents_df, path), path),
    ):
        assert_rows(result_df.select("doc_id", "ids", "decoded"), expected)


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.sql("VALUES (NULL), (array(NULL, -1, 0, 99999999999, 1)) AS t(ids)")
    assert_rows(
        bpe.decode(ids_df, resolve_tokenizer_path(queries.BPE_FILE)).select("decoded"),
        [("",), ('! "',)],
    )


def test_round_trip_query_matches_reference_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_FILE))
    encoded = [
        (row["doc_id"], reference_token_ids(tokenizer, row["text"]))
        for row in read_rows(corpus, "documents")
    ]
    assert_rows(
        queries.bpe_round_trip(spark, corpus),
        [
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(tokenizer.decode(ids, False)),
            )
            for doc_id, ids in encoded
        ],
    )


def count_greedy_pieces(word, vocabulary, prefix=""):
    for end in range(len(word), 0, -1):
        if prefix + word[:end] in vocabulary:
            remaining_count = count_greedy_pieces(word[end:], vocabulary, "##")
            return None if remaining_count is None else remaining_count + 1
    return None if word else 0


@settings(max_examples=500, deadline=None)
@given(
    st.sets(
        st.tuples(
            st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=4)
        ).map("".join)
    ),
    st.text("ab", max_size=14),
)
def test_failure_link_piece_count_matches_greedy_reference(vocabulary, word):
    assert PieceCounter(vocabulary).pieces(word) == count_greedy_pieces(
        word, vocabulary
    )


def test_count_query_matches_reference_tokenizer(spark, corpus):
    pieces = ["[UNK]", *load_word_pieces(resolve_tokenizer_path(queries.PIECE_FILE))]
    tokenizer = Tokenizer(
        models.WordPiece(
            dict(zip(pieces, count())), unk_token="[UNK]", max_input_chars_per_word=999
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    counts_by_doc_id = {
        doc_id: counts
        for doc_id, *counts in collect_tuples(queries.word_piece_counts(spark, corpus))
    }
    rows = read_rows(corpus, "documents")
    assert len(counts_by_doc_id) == len(rows)
    # Skip long words, which take cubic time in the reference tokenizer. The next test covers them.
    for row in (row for row in rows if "a" * 999 not in (row["text"] or "")):
        encoding = tokenizer.encode(row["text"] or "")
        assert counts_by_doc_id[row["doc_id"]] == [
            len(set(encoding.word_ids)),
            len(encoding),
            encoding.ids.count(0),
        ]


def test_counts_tokens_in_long_words_and_edge_case_rows(spark):
    rows = [(1, "a" * 300_001), (2, None), (None, "aab, x"), *[(3, "aa aa")] * 2]
    counts_df = count_tokens(
        create_text_df(spark, rows).withColumn("n_tokens", F.lit("clash")),
        ["a", "##aa", "##a", "##b", ","],
    )
    expected = [(1, 1, 150_001, 0), (2, 0, 0, 0), (None, 3, 5, 1), *[(3, 2, 4, 0)] * 2]
    assert_rows(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"), expected
    )


def stored(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_FILE))
    token_offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*reference_token_ids(tokenizer, text), queries.END_ID]
        yield doc_id, token_offset, len(ids), ids, zlib.crc32(
            struct.pack(f"<{len(ids)}I", *ids)
        )
        token_offset += len(ids)


def test_store_query_matches_reference_tokenizer(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus, "documents")]
    assert_rows(
        queries.stored_token_ids(spark, corpus),
        [(*row[:3], row[4]) for row in stored(rows)],
    )


def test_write_tokens_sorts_edge_case_rows_and_rejects_overwrite(spark, tmp_path):
    rows = [
        (5, "b"),
        (None, "x"),
        (5, "a"),
        (-(2**62), None),
        (2**62, random_text(0, 20_000)),
        (5, "a"),
    ]
    write_args = str(tmp_path), resolve_tokenizer_path(queries.BPE_FILE), queries.END_ID
    write_tokens(
        create_text_df(spark, rows).withColumns(
            {"shard": F.lit("clash"), "ids": F.lit(0)}
        ),
        *write_args,
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tokens(create_text_df(spark, rows), *write_args)
    assert_rows(with_checksums(read_tokens(spark, str(tmp_path))), stored(rows))


def test_skewed_doc_id_is_split_across_shards(spark, tmp_path):
    rows = [(n if n % 2 else None, random_text(n, 12, "aéñ日z")) for n in range(1600)]
    write_tokens(
        create_text_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(queries.BPE_FILE),
        queries.END_ID,
        OrcLayout(8),
    )
    assert (
        max(
            orc.ORCFile(orc_path).nrows
            for orc_path in Path(tmp_path, "tokens").glob("*.orc")
        )
        < 300
    )
    assert_rows(with_checksums(read_tokens(spark, str(tmp_path))), stored(rows))


def count_scanned_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_lookups_skip_row_groups_by_index_and_bloom_filter(spark, tmp_path):
    documents_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    layout = OrcLayout(shards=2, stripe_bytes=1 << 16, rows_per_index_entry=1000)
    write_tokens(
        documents_df,
        str(tmp_path),
        resolve_tokenizer_path(queries.BPE_FILE),
        queries.END_ID,
        layout,
    )
    files = [
        orc.ORCFile(orc_path)
        for orc_path in sorted(Path(tmp_path, "tokens").glob("*.orc"))
    ]
    assert all(
        file.nstripes > 1
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
        for file in files
    )
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(0, 40_000, 2))

    assert (
        len(
            collect_dicts(
                lookup_df := read_tokens(spark, str(tmp_path)).where("doc_id = 5000")
            )
        )
        == 1
    )
    assert (
        "EqualTo(doc_id,5000)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
    tokens_df = spark.read.orc(f"{tmp_path}/tokens")
    assert count_scanned_rows(tokens_df.where("doc_id = 5000")) == 1000
    assert count_scanned_rows(tokens_df.where("doc_id = 5001")) == 0
