"""Very long texts do not stop an encoder, and their ids are those of another one."""

import hashlib

import pyarrow as pa
import pytest
import tokenizers

from cepdim.llm import byte_pairs, jobs
from cepdim.llm.byte_pairs import encode_texts
from cepdim.llm.packing import pack_documents
from cepdim.llm.vocabulary import ranked_encoding
from tests.llm.rows import documents


def word(i):
    return "".join(chr(97 + b % 26) for b in hashlib.md5(str(i).encode()).digest()[:8])


@pytest.fixture(scope="module")
def texts():
    return {
        "spaces": "a" + " " * 2_000_000 + "b \n",
        "letters": "a" * 2_000_000,
        "words": " ".join(map(word, range(1_000_000))),
    }


@pytest.mark.parametrize("name", ["spaces", "letters", "words"])
def test_packing_a_long_text(spark, texts, name):
    ranks = jobs.vocabulary("byte_bpe_50k.tiktoken")
    pieces = pack_documents(documents(spark, [texts[name]]), ranks).orderBy("start").collect()
    other = tokenizers.Tokenizer.from_file(jobs.vocabulary("byte_bpe_50k.json"))
    # The other encoder takes minutes for a very long word, so only its share of such a text is compared.
    text = texts[name] if name == "words" else texts[name][:10_000]
    expected = other.encode(text, add_special_tokens=False).ids
    ids = memoryview(b"".join(p["ids"] for p in pieces)).cast("I").tolist()
    assert ids[-1] == 1 and len(ids) == pieces[0]["doc_tokens"]
    if name == "words":
        assert ids[:-1] == expected
    elif name == "letters":
        assert ids[:2000] == expected[:2000] and len(ids) == 2_000_000 // 4 + 1
    else:
        assert ids[0] == expected[0] and ids[-4:-1] == other.encode(" b \n", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["spaces", "letters", "words"])
def test_byte_pairs_of_a_long_text(spark, texts, name):
    ranks = jobs.vocabulary("byte_bpe_multi_50k.tiktoken")
    found = encode_texts(documents(spark, [texts[name], None]), ranks).collect()
    assert bytes(found[0]["ids"]) == ranked_encoding(ranks)(texts[name]) and found[1]["n_tokens"] == 0


def test_ids_are_decoded_in_small_blocks(monkeypatch):
    sizes = []

    class Noted:
        def decode(self, texts):
            sizes.append(sum(map(len, texts)))
            return [b""] * len(texts)

    monkeypatch.setattr(byte_pairs, "_tokenizer", lambda ranks_file: Noted())
    batch = pa.record_batch([pa.array(range(1000)), pa.array([bytes(4000)] * 1000)], names=["doc_id", "ids"])
    assert sum(part.num_rows for part in byte_pairs._decode([batch], "")) == 1000
    assert sum(sizes) == 4_000_000 and max(sizes) <= 1_000_000
