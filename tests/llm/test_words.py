import pyarrow as pa
from hypothesis import given, settings

from chartloom.llm.arrays import iter_chunk_slices
from chartloom.llm.words import TokenizedTexts
from tests.llm.texts import WORD_PATTERN, edge_case_text_lists


@settings(deadline=None)
@given(edge_case_text_lists)
def test_tokens_match_regex_and_hash_consistently(texts):
    # The slice gives the array an offset, as in a chunk of a larger batch.
    tokenized = TokenizedTexts(pa.array(["before", *texts], pa.string())[1:])
    words = [
        tokenized.data[a:b].tobytes().decode()
        for a, b in zip(tokenized.starts, tokenized.ends)
    ]
    words_by_text = [words[a:b] for a, b in zip(tokenized.bounds, tokenized.bounds[1:])]
    assert words_by_text == [WORD_PATTERN.findall(text or "") for text in texts]

    hashes = tokenized.rolling.of(slice(0, -1), slice(1, None)).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    n_chars = tokenized.characters_before(tokenized.ends) - tokenized.characters_before(
        tokenized.starts
    )
    assert n_chars.tolist() == [len(word) for word in words]


def test_chunks_include_each_text_once_without_splitting():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "dd"])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 8)
    ]
    assert len(chunks) > 1
    assert sum(chunks, []) == texts.to_pylist()
