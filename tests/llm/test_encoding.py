"""Token ids put together from distinct pieces equal those of whole texts."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featurecraft.llm.encoding import Encoder, read_model

END = 2
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n b", "a  \nb", "\n", "it's the 's end.", "x, y. Z.\nW, 1, 2.",
       "one two  three", "́accent ́ alone", "<|endoftext|> <|startoftext|>", "a<|endoftext|>, b <|endoftext|>. <|endoftext|>\n<|endoftext|>'s",
       "tab\tand\x01mark \x01 here", "é, ß. ñ.", ".,., ,."]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    whole = Tokenizer.from_file(path)
    return Encoder(read_model(path), END), whole


def check(both, texts):
    encode, whole = both
    ids, lengths = encode(pa.array(texts, pa.string()))
    want = [whole.encode(t or "", add_special_tokens=False).ids + [END] for t in texts]
    assert lengths.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_odd_texts(both):
    check(both, ODD)
    check(both, [])
    for text in ODD:
        check(both, [text])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab.,'sT1é́ \n\t \x01")) | st.text(), max_size=6))
def test_any_text(both, texts):
    check(both, texts)


def test_the_tokenizer_gets_few_strings_at_a_time(both):
    encode = Encoder(both[0].model, END)
    whole, sizes = encode.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return whole.encode_batch_fast(texts, **options)

    encode.tokenizer = Counting()
    check((encode, both[1]), [f"text{i} of  {i} words" for i in range(1000)])
    assert max(sizes) <= 64
