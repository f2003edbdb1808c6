"""Tokens, token files and web archives: exact round trips and comparison with the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import unicodedata
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from llm.corpus_rows import ODD, corpus, table
from tripcraft.llm import byte_pairs, token_files, warc
from tripcraft.llm.vocabulary import vocabulary_folder, vocabulary_text

TEXTS = ["", " ", "  two  spaces ", "it's 12,345 o'clock\n\n\tnow", "<|endoftext|> in a text<|endoftext|>", "naïve ﬁ 漢字 🙂🙂", "a b c\x85d\x1ce", "x" * 3000, "ab" * 900 + " end", "don't'll  's", "\r\n mixed \r\n", "a \x01 b\x01c \x01\x01", "<|ENDOFTEXT|> ΟΔΟΣ İstanbul e\u0301 ﬁ Å", "a\u2028b\u00a0c", "new \u1c89\ua7cb letters"]


def _library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(vocabulary_folder(), name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_byte_pairs_match_the_library():
    ours, theirs = byte_pairs.BytePairs(vocabulary_text(vocabulary_folder(), "byte_bpe_50k.json")), _library("byte_bpe_50k.json")
    for text in [*TEXTS, *(x or "" for _, x in corpus())]:
        ids = ours.encode(text)
        assert ids.tolist() == theirs.encode(text, add_special_tokens=False).ids, text
        assert ours.decode(ids) == text


def test_a_word_is_merged_once_whatever_stands_beside_it(monkeypatch):
    ours, merged = byte_pairs.BytePairs(vocabulary_text(vocabulary_folder(), "byte_bpe_50k.json")), []
    merge = ours.merge
    monkeypatch.setattr(ours, "merge", lambda word: merged.append(word) or merge(word))
    text = "a river, a river. (a river) a river; a river!"
    assert ours.encode(text).tolist() == _library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert merged.count(b" river") == 1


def test_long_words_merge_like_short_ones(monkeypatch):
    ours = byte_pairs.BytePairs(vocabulary_text(vocabulary_folder(), "byte_bpe_50k.json"))
    words = [b"internationalisation", b"aaaaaaaaaaaaaaaa", b"the", "grüßgott".encode()]
    short = [ours.merge(x) for x in words]
    monkeypatch.setattr(byte_pairs, "SHORT_WORD", 0)
    assert [ours.merge(x) for x in words] == short


def test_encoded_documents_decode_to_their_texts(spark):
    model = vocabulary_text(vocabulary_folder(), "byte_bpe_50k.json")
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(table(spark, ODD), model), model)
    assert Counter((row.doc_id, row.text) for row in decoded.collect()) == Counter((i, x or "") for i, x in ODD)


def test_words_match_the_library():
    ours, theirs = token_files.WordTokens(vocabulary_text(vocabulary_folder(), "word_bpe_49k.json")), _library("word_bpe_49k.json")
    for text, ids in zip(TEXTS, ours.encode(TEXTS), strict=True):
        assert ids.tolist() == theirs.encode(text, add_special_tokens=False).ids, text


def test_characters_unknown_to_python_are_noticed():
    for text, unknown in (("plain", False), ("é 漢字 🙂", False), ("new \u1c89", unicodedata.category("\u1c89") == "Cn"), ("é \U000e0fff", True), ("\u0378", True)):
        assert token_files.holds_unassigned(text) == unknown, text


def test_token_files_keep_order_and_content(spark, scratch):
    rows = corpus(4, 30)
    files = token_files.write_documents(table(spark, rows), f"{scratch}/tokens", vocabulary_text(vocabulary_folder(), "word_bpe_49k.json"), files=4).checkpoint()
    library, start, expected = _library("word_bpe_49k.json"), 0, []
    for doc_id, text in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_TEXT]
        expected.append((doc_id, start, ids))
        start += len(ids)
    found = [(row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in token_files.read_documents(files, f"{scratch}/tokens").collect()]
    assert sorted(found, key=lambda x: x[1]) == expected


def test_shuffled_reads_and_damage(scratch):
    sequences = [(i, np.arange(i, dtype=np.uint32)) for i in range(5)] + [(None, np.array([7], np.uint32))]
    written = token_files.write_file(scratch, sequences, 4)
    index = token_files.read_index(scratch, written["index"])
    assert index["n_tokens"].tolist() == [0, 1, 2, 3, 4, 1]
    found = list(token_files.read_at(scratch, written["name"], index["at"][[5, 3, 0]]))
    assert [(i, x.tolist()) for i, x in found] == [(None, [7]), (3, [0, 1, 2]), (0, [])]
    path = Path(scratch, written["name"])
    data = bytearray(path.read_bytes())
    data[int(index["at"][3]) + 25] ^= 1
    path.write_bytes(data)
    with pytest.raises(token_files.DamagedFile):
        list(token_files.read_at(scratch, written["name"], index["at"]))


PAGES = [(1, "http://a/ b", "x" * 1500), (5, None, "x" * 1500), (5, "http://c", "x" * 1500), (3, "http://d", "é" * 600), (None, "http://e", "é" * 600), (7, "u", None), (8, "u", ""), (9, "u", "short"), (10, "u", "short"), (-4, "u", "\r\n\r\n" * 400)]


def test_archives_store_equal_pages_once(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    names = warc.write_archives(warc.with_originals(pages), scratch).checkpoint()
    expected = Counter()
    for page, _, html in PAGES:
        data = (html or "").encode()
        largest = max(p for p, _, h in PAGES if h == html and p is not None)
        other = len(data) >= 1000 and page != largest
        expected[page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if other else "response", largest if other else None] += 1
    assert Counter(map(tuple, warc.read_archives(names, scratch).collect())) == expected


def test_reader_takes_any_block_size_and_reports_damage():
    archive = b"".join(warc.response(i, "http://a", f"page {i}".encode() * 50, "2024-01-01T00:00:00Z") for i in range(3))
    for size in (1, 100, 10_000):
        records = list(warc.read_records(archive[i : i + size] for i in range(0, len(archive), size)))
        assert [warc.page_of(x.fields["warc-record-id"]) for x in records] == [0, 1, 2]
        assert records[2].payload == b"page 2" * 50
    with pytest.raises(warc.DamagedRecord):
        list(warc.read_records([archive[:-20]]))
    packer = zlib.compressobj(wbits=31)
    forged = zlib.decompress(warc.response(1, "u", b"abc", "2024-01-01T00:00:00Z"), wbits=31).replace(b"abc", b"abd")
    with pytest.raises(warc.DamagedRecord, match="digest"):
        list(warc.read_records([packer.compress(forged) + packer.flush()]))
