import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpora import EDGE_CASE_TEXTS
from tierwise.llm.tokens import Encoding, vocabulary_file

FRAGMENTS = [*" \n\t\r.,'!1aZé́  　\x85\x1cΣ中", "  ", "'s", "the", "<|endoftext|>"]


def assert_matches_reference_tokenizer(
    encoding: Encoding, tokenizer: Tokenizer, texts
) -> None:
    token_ids, offsets = encoding.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoding.end_id]
        for text in texts
    ]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_tokenization(vocabulary):
    encoding = Encoding(vocabulary_file(vocabulary), end_id=1)
    tokenizer = Tokenizer.from_file(encoding.path)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def check_generated_texts(texts):
        assert_matches_reference_tokenizer(encoding, tokenizer, texts)

    check_generated_texts()
    assert_matches_reference_tokenizer(encoding, tokenizer, EDGE_CASE_TEXTS)


def test_supports_cross_word_merges_and_token_ids_above_uint16(tmp_path):
    tokenizer = Tokenizer(
        models.BPE({"e": 0, " ": 1, "o": 2, "e ": 70_000}, [("e", " ")])
    )
    tokenizer.save(str(tmp_path / "across.json"))
    assert_matches_reference_tokenizer(
        Encoding(str(tmp_path / "across.json"), 3), tokenizer, ["e o e", None, "e o e"]
    )
