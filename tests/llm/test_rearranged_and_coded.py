"""Fill-in-the-middle texts, vector codes and sentencepiece ids against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bottega.llm import fill_in_middle, sentencepieces, vector_codes


def _expected(doc_id, text):
    """The form, section lengths and output of one text, written out plainly."""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_tokens", [fill_in_middle.PIECE_TOKENS, 3])
def test_outputs_follow_the_rules_and_restore_the_text(spark, odd_documents, monkeypatch, piece_tokens):
    monkeypatch.setattr(fill_in_middle, "PIECE_TOKENS", piece_tokens)
    # Made up: some texts hold a marker, others only parts of one.
    texts = ["a <P> marker", "no < P > marker  ", " \n lead", "one", "é 東京\x0b🙂 \x0c"]
    more = spark.createDataFrame([(i, texts[i % 5]) for i in range(100, 160)], "doc_id long, text string")
    short = odd_documents.select("doc_id", F.substring("text", 1, 5000).alias("text"))
    documents = (odd_documents.select("doc_id", "text") if piece_tokens > 3 else short).unionByName(more)
    pieces = fill_in_middle.fill_in_middle(documents)
    rows = [(row.doc_id, row.text or "") for row in documents.collect()]
    expected = Counter((doc_id, *_expected(doc_id, text)) for doc_id, text in rows)
    assert Counter(map(tuple, fill_in_middle.joined_texts(pieces).collect())) == expected
    assert len({form for _, _, form, *_ in expected}) == 3
    sha = {text: hashlib.sha256(text.encode()).hexdigest() for _, text in rows} | {
        output: hashlib.sha256(output.encode()).hexdigest() for *_, output in expected}
    digests = Counter(map(tuple, fill_in_middle.digest_and_restore(pieces).collect()))
    assert digests == Counter((doc_id, *_expected(doc_id, text)[:4], sha[_expected(doc_id, text)[4]], sha[text])
                              for doc_id, text in rows)


def test_no_documents_give_no_outputs(no_documents, tokenizer_dir):
    assert fill_in_middle.digest_and_restore(fill_in_middle.fill_in_middle(no_documents)).collect() == []
    model = sentencepieces.read_model(f"{tokenizer_dir}/piece_bpe_32k.model")
    assert sentencepieces.decode_tokens(sentencepieces.encode_texts(no_documents, model), model).collect() == []


@pytest.mark.parametrize("table_words", [sentencepieces.TABLE_WORDS, 50, 0])
def test_ids_equal_the_librarys_whatever_the_table_holds(spark, odd_documents, tokenizer_dir, table_words):
    from sentencepiece import SentencePieceProcessor

    # Made up: repeated, leading and trailing white space, the marker itself, control pieces, bytes without a piece.
    texts = ["a  b ", "   ", " ", "▁x▁▁y", "<s> </s><unk>", "tab\tand\r\nline  \n", "nul\x00", "ﬁ ½", "東京 🙂🙂", "   "]
    more = spark.createDataFrame([(100 + i, text) for i, text in enumerate(texts * 2)], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").unionByName(more)
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    library, model = SentencePieceProcessor(model_file=path), sentencepieces.read_model(path)
    encoded = sentencepieces.encode_texts(documents, model, table_words=table_words)
    found = Counter((row.doc_id, row.n_tokens, tuple(np.frombuffer(row.token_ids, "<u4").tolist()), row.decoded)
                    for row in sentencepieces.decode_tokens(encoded, model).collect())
    expected = Counter()
    for row in documents.collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        expected[row.doc_id, len(ids), tuple(ids), library.decode(ids)] += 1
    assert found == expected


def test_a_model_whose_pieces_cross_white_space_is_refused(tokenizer_dir, tmp_path):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    piece = "a▁b".encode()
    crossing = bytes([1 << 3 | 2, len(piece) + 2, 1 << 3 | 2, len(piece)]) + piece
    (tmp_path / "crossing.model").write_bytes(model + crossing)
    with pytest.raises(ValueError, match="white space"):
        sentencepieces.read_model(str(tmp_path / "crossing.model"))


def _plain_codes(rows, parts, entries, rounds):
    """Codebooks, codes and errors by trying every entry, in Python's own integers."""
    vectors = [(i, [[int(np.floor(256 * float(x))) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]]
                    for p in range(parts)]) for i, v in rows]
    books = [[v[p] for _, v in sorted(vectors)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for _, vector in vectors:
                held[nearest(vector[p], book)[1]].append(vector[p])
            books[p] = [[sum(column) // len(own) for column in zip(*own)] if own else entry
                        for own, entry in zip(held, book)]
    found = [(i, [nearest(v[p], books[p]) for p in range(parts)]) for i, v in vectors]
    return books, {(i, "".join(f"{at:02x}" for _, at in near), sum(d for d, _ in near)) for i, near in found}


def test_codes_equal_those_of_trying_every_entry(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice((-0.3, 0.1, 0.11, 0.5)) * rng.choice((1, 1, 3)) for _ in range(12)], i % 3 or None)
            for i in range(400)]
    odd = [(-1, None, 1), (-2, [0.1] * 11 + [None], 1), (-3, [0.1] * 11 + [float("nan")], 1),
           (-4, [float("inf")] * 12, 1), (900, [0.5] * 3, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    codebooks, coded = vector_codes.compress(vectors, parts=4, entries=20)
    single = [(i, np.asarray(v, dtype=np.float32)) for i, v, _ in rows]
    books, expected = _plain_codes(single, 4, 20, 2)
    assert codebooks.tolist() == books
    found = vector_codes.with_group_error(coded).collect()
    assert {(row.vec_id, row.code, row.error) for row in found} == expected and len(found) == len(rows)
    errors = Counter()
    for row in found:
        errors[row.label] += row.error
    assert all(row.label_error == errors[row.label] for row in found)
    assert vector_codes.digest(codebooks) == hashlib.sha256(
        ",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int, code string, error string, _share int"
    vectors = spark.createDataFrame([(2, [1e300, -1e300, 0.0], 1, "", "", 0), (1, [0.0, 0.0, 0.0], 1, "", "", 0),
                                     (1, [0.0, 0.0, 0.0], 1, "", "", 0)], schema)
    _, coded = vector_codes.compress(vectors)
    assert [row.error for row in vector_codes.with_group_error(coded).collect()] == [0, 0, 0]
    codebooks, coded = vector_codes.compress(vectors.limit(0))
    assert vector_codes.with_group_error(coded).collect() == [] and codebooks.size == 0
