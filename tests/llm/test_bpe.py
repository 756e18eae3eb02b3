import os
import random

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.bpe import ByteBpe, decode_documents, encode_documents


def test_same_ids_and_text_as_the_tokenizers_library(docs, document_rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = {r.doc_id: r for r in decode_documents(encode_documents(docs)).collect()}
    assert len(rows) == len(document_rows)
    for doc_id, text in document_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids
        assert rows[doc_id].text == library.decode(ids, skip_special_tokens=False)


def test_very_long_runs_and_mixed_white_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, bpe, rng = Tokenizer.from_file(path), ByteBpe(path), random.Random(4)
    texts = [c * 1_000_000 for c in " \na"] + ["a" + " " * 1_000_000 + "b", "\n " * 300_000 + "x"]
    texts += ["".join(rng.choices(" \n\t\r\u00a0\u2003\x1cab1.'", k=rng.randint(1, 30))) for _ in range(3_000)]
    for text in texts:
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_vocabulary_allows_cuts_before_white_space():
    bpe = ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert bpe.can_cut
    lone_byte = next(i for i, token in bpe.token_bytes.items() if token == b"\xc3")
    assert bpe.decode(np.array([lone_byte], "<u4").tobytes()) == "\ufffd"


def test_empty_table(no_docs):
    assert encode_documents(no_docs).count() == 0
