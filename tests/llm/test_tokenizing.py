"""Tests for token counts and token IDs, using the ``tokenizers`` library as the reference."""

import json
import random

import pytest
from tokenizers import Tokenizer

from skillweave.llm import queries, token_counts
from skillweave.llm.bpe import (
    decode_documents,
    encode_documents,
    split_into_leaves,
    load_byte_bpe,
)
from skillweave.llm.token_counts import count_bpe_tokens, count_tokens
from skillweave.llm.vocabulary import token_to_bytes, resolve_tokenizer_path
from skillweave.llm.word_splitting import WordSplitter
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_edge_case_text,
    make_documents_df,
    load_generated_rows,
    make_edge_case_documents_df,
    generate_text,
    sha256,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    make_df,
    collect_sorted_rows,
)

# No leaf boundary in these texts falls between words, so concatenating leaves needs a wide context.
UNSPLIT_TEXTS = [
    "a" * 3001,
    "x" + "ab" * 900,
    " " * 2500 + "x",
    "\n" * 1501 + " \n" * 300 + "x",
    "'" * 700 + "s" + "'ll" * 400,
    "=" * 20_003,
    "1234567890" * 200,
    "中文😀" * 500,
    "<|endoftext|>" * 150,
    generate_text(1, 600).replace(" ", ""),
]
EDGE_CASE_TEXTS = [
    *UNSPLIT_TEXTS,
    *(generate_edge_case_text(seed, 5 * seed) for seed in range(150)),
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def get_reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(name).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def bpe(spark):
    return load_byte_bpe(spark, resolve_tokenizer_path(queries.ENCODING_TOKENIZER))


def test_heap_based_bpe_count_matches_naive_merging():
    rng = random.Random(0)
    for _ in range(300):
        tokens, ranks = ["a", "b"], {}
        while len(ranks) < 8:
            pair = (rng.choice(tokens), rng.choice(tokens))
            ranks.setdefault(pair, len(ranks))
            tokens.append("".join(pair))
        symbols = rng.choices("ab", k=rng.randint(0, 30))
        token_count = count_bpe_tokens(list(symbols), ranks)
        while candidates := [
            (ranks[pair], index)
            for index, pair in enumerate(zip(symbols, symbols[1:]))
            if pair in ranks
        ]:
            index = min(candidates)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        assert token_count == len(symbols)


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.ENCODING_TOKENIZER]
)
def test_token_counts_match_reference_for_edge_case_texts(monkeypatch, name):
    monkeypatch.setattr(token_counts, "_MEMO_ENTRIES", 50)
    counts_df = count_tokens(
        make_documents_df(enumerate(EDGE_CASE_TEXTS)), resolve_tokenizer_path(name)
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, get_reference_token_ids(name, EDGE_CASE_TEXTS)))
    )


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.ENCODING_TOKENIZER]
)
def test_normalization_and_splitting_match_reference_for_every_character(name):
    tokenizer = load_reference_tokenizer(name)
    config = json.loads(load_reference_tokenizer(name).to_str())
    splitter = WordSplitter(config["normalizer"], config["pre_tokenizer"])
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    for char in (chr(code) for code in range(0x20100) if not 0xD800 <= code < 0xE000):
        text = f"a{char}\u0323 1{char}."
        expected = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        assert splitter.split(text) == [
            token_to_bytes(word).decode() for word, _ in expected
        ], hex(ord(char))


def test_count_tokens_handles_edge_case_rows():
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    ids = get_reference_token_ids(
        queries.COUNTING_TOKENIZER, [r[1] for r in EDGE_CASE_ROWS]
    )
    expected = [
        (row[0], len(token_ids), "theirs")
        for row, token_ids in zip(EDGE_CASE_ROWS, ids, strict=True)
    ]
    assert_same_rows(
        count_tokens(make_edge_case_documents_df(), path).select(
            "doc_id", "n_tokens", "kept"
        ),
        expected,
    )
    assert count_tokens(make_documents_df([]), path).count() == 0


@pytest.mark.parametrize("leaf_chars", [1, 5, 37, 400])
def test_concatenated_leaves_match_full_text_encoding(bpe, leaf_chars):
    texts = [text for text in EDGE_CASE_TEXTS if len(text) < 400 * leaf_chars]
    for text, ids in zip(
        texts, get_reference_token_ids(queries.ENCODING_TOKENIZER, texts), strict=True
    ):
        assert (
            bpe.concatenate(
                [bpe.encode(leaf) for leaf in split_into_leaves(text, leaf_chars)]
            ).tolist()
            == ids
        )


def test_encoding_matches_reference_for_every_token_and_character(bpe):
    characters = [chr(code) for code in range(0x32400) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"{char}'s1{char}  {char}" for char in characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    texts += [token.decode(errors="ignore") for token in bpe.ranks]
    assert [bpe.encode(text).tolist() for text in texts] == get_reference_token_ids(
        queries.ENCODING_TOKENIZER, texts
    )


def test_edge_case_texts_round_trip_on_spark(bpe):
    decoded_df = decode_documents(
        encode_documents(
            make_documents_df(enumerate(EDGE_CASE_TEXTS)), bpe, leaf_chars=300
        ),
        bpe,
    )
    assert collect_sorted_rows(decoded_df) == list(
        zip(
            range(999),
            get_reference_token_ids(queries.ENCODING_TOKENIZER, EDGE_CASE_TEXTS),
            EDGE_CASE_TEXTS,
        )
    )


@pytest.mark.parametrize("leaf_chars", [100, 32_768])
def test_encode_documents_handles_edge_case_rows(bpe, leaf_chars):
    ids = get_reference_token_ids(
        queries.ENCODING_TOKENIZER, [row[1] for row in EDGE_CASE_ROWS]
    )
    expected = [
        (row[0], token_ids, row[1] or "")
        for row, token_ids in zip(EDGE_CASE_ROWS, ids, strict=True)
    ]
    assert_same_rows(
        encode_documents(
            make_edge_case_documents_df(), bpe, leaf_chars=leaf_chars, decode=True
        ),
        expected,
    )
    assert encode_documents(make_documents_df([]), bpe).count() == 0


def test_decoding_invalid_token_ids_matches_reference(bpe):
    id_sequences = [[], [64, 999_999, 50_256], bpe.encode("😀").tolist()[:1]]
    decoded_df = decode_documents(
        make_df("n int, token_ids array<int>", enumerate([*id_sequences, None])), bpe
    )
    expected = [
        *load_reference_tokenizer(queries.ENCODING_TOKENIZER).decode_batch(
            id_sequences, skip_special_tokens=False
        ),
        "",
    ]
    assert collect_sorted_rows(decoded_df, "n", "decoded") == list(enumerate(expected))


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    with pytest.raises(ValueError, match="lossless"):
        load_byte_bpe(spark, resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    (tmp_path / "pieces.json").write_text(json.dumps({"model": {"type": "WordPiece"}}))
    with pytest.raises(ValueError, match="plain BPE"):
        count_tokens(make_documents_df([]), str(tmp_path / "pieces.json"))


def test_queries_match_reference_on_generated_corpus(spark):
    texts = [row["text"] for _, row in sorted(load_generated_rows("documents").items())]
    counts = map(len, get_reference_token_ids(queries.COUNTING_TOKENIZER, texts))
    expected = [
        (n, len(texts[n].encode()), count, count > 2048)
        for n, count in enumerate(counts)
    ]
    assert_same_rows(queries.token_counts(spark, get_data_folder("sf0.01")), expected)
    encoded = enumerate(get_reference_token_ids(queries.ENCODING_TOKENIZER, texts))
    expected = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(texts[n]))
        for n, ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, get_data_folder("sf0.01")), expected)
