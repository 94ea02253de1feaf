import os

import pytest
from tokenizers import Tokenizer

from custlytics.llm.tokens import TOKENIZER_FILE, count_tokens, token_counter
from tests.llm.helpers import no_documents, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
TEXTS = ["a <|endoftext|> b", "  x  \n\n y\t", "é😀 ½ x1y22", "it's we'LL don't\r\n ", "\x1c\x85\u3000 z"]


def test_equals_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(PATH)
    length = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
    count = token_counter(tokenizer.to_str())
    assert [count(t) for t in TEXTS] == [length(t) for t in TEXTS]
    docs = odd_documents(spark)
    got = [(repr(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, PATH).collect()]
    want = [(repr(r.doc_id), len((r.text or "").encode()), n := length(r.text), n > 1024) for r in docs.collect()]
    assert sorted(got) == sorted(want)
    assert count_tokens(no_documents(spark), PATH).count() == 0


def test_other_kinds_are_refused():
    with pytest.raises(ValueError):
        token_counter(Tokenizer.from_file(os.path.join(os.path.dirname(PATH), "word_bpe_49k.json")).to_str())
