import json
import os
import random
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pinmap.llm import bpe
from pinmap.llm.backtracking import WordEncoder, build_token_tables
from pinmap.llm.queries import token_round_trip, resolve_tokenizer_path
from tests.llm.corpora import corpus, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's I'LL we've  don't'd 'sam ''t",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|> <|endof",
    "ΟΔΟΣ İstanbul ǅ ẞ ﬁ e\u0301 \u0301 ² ½ ٣ 12,345.6",
    "a\u00a0b\u0085c\x1cd\u180ee\u200bf\u2028g\u3000h\ufeff \u00a0 i\0j",
    "日本語のテキスト 👩\u200d👩\u200d👧 한국어 </w> a</w>",
    " ".join(
        f"a{chr(code_point)}B, {chr(code_point)}?!  {chr(code_point)}"
        for code_point in range(0x250)
    ),
    "a" * 100_001,
    "!" * 999 + " " * 77 + "\n" * 9,
    "".join(random.Random(0).choices("etaoinshr", k=60_000)),
]


def get_tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def random_unicode_texts():
    """Generate texts of random code points (planes 0 and 1) mixed with letters and whitespace."""
    rng = random.Random(1)
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    chars = [chr(code_point) for code_point in rng.sample(code_points, 3000)] + list(
        "aeiost' \n"
    ) * 400
    return ["".join(rng.choices(chars, k=200)) for _ in range(200)]


def replay_merges(word, merges):
    symbols = list(word)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        index = min(candidates)[1]
        symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
    return symbols


@settings(max_examples=300, deadline=None)
@given(
    st.randoms(use_true_random=False),
    st.lists(st.text("abc", max_size=30), max_size=10),
)
def test_backtracking_matches_reference_bpe_for_random_merges(rng, words):
    tokens, merges = list("abc"), []
    for _ in range(25):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 9:
            tokens.append("".join(pair))
            merges.append(pair)
    encoder = WordEncoder(
        *build_token_tables({text: n for n, text in enumerate(tokens)}, merges)
    )
    for word in [*words, *tokens]:
        assert [tokens[n] for n in encoder.encode(word)] == replay_merges(word, merges)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(spark, file):
    texts = EDGE_CASE_TEXTS + random_unicode_texts()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))
    input_rows = [*enumerate(texts), (3, texts[3]), (None, "x")]
    documents = with_conflicting_columns(corpus(spark, input_rows))
    documents = documents.withColumn("token_ids", documents.doc)
    rows = bpe.decode(
        bpe.encode(documents, get_tokenizer_path(file)), get_tokenizer_path(file)
    ).collect()
    assert len(rows) == len(texts) + 2
    assert_same_rows(bpe.round_trip(documents, get_tokenizer_path(file)), rows)
    for row in rows:
        assert (
            row.token_ids
            == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded_text == tokenizer.decode(
            row.token_ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_decode_handles_arbitrary_token_ids(shuffling_spark, file):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))
    id_lists = [None, [], [None, -1, 10**6], [10**6, 7]]
    id_lists += [rng.sample(range(400), 9) for _ in range(30)]
    df = shuffling_spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    )
    for ids, text in bpe.decode(df, get_tokenizer_path(file)).collect():
        non_negative_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert text == tokenizer.decode(non_negative_ids, skip_special_tokens=False)


def test_empty_input_returns_no_rows(spark):
    encoded = bpe.encode(corpus(spark, []), resolve_tokenizer_path())
    assert bpe.decode(encoded, resolve_tokenizer_path()).collect() == []


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    (tmp_path / "other.json").write_text(json.dumps({"model": {"type": "WordPiece"}}))
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.encode(corpus(spark, []), str(tmp_path / "other.json"))


def test_sample_corpus_digests_match_reference_tokenizer(spark, small_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = []
    for row in read_table_rows(small_data, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert_same_rows(token_round_trip(spark, small_data), expected)
