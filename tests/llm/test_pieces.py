"""Encoding against the tokenizer library, and spans against the original bytes."""

import sentencepiece

from storelens.llm.pieces import CharacterMap, encoded, model_bytes

TEXTS = ["The été 日本 x", "  a  b ", "", None, "\U0001f984!\n\t", "▁ a", "word " * 500]


def test_ids_equal_the_library_and_spans_cover_the_text(spark):
    model = model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = encoded(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), model).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode(text)
        spans = list(zip(row.starts, row.ends))
        assert b"".join(text.encode()[a:b] for a, b in spans) == text.encode()


def test_character_map_takes_the_longest_entry():
    # A made-up trie with the entries "a" -> "x" and "ab" -> "yz".
    units = [0] * 512
    units[0] = 256 << 10
    a = 256 ^ ord("a")
    units[a] = ord("a") | 1 << 8 | (a ^ 300) << 10
    units[300] = 1 << 31 | 0
    b = 300 ^ ord("b")
    units[b] = ord("b") | 1 << 8 | (b ^ 500) << 10
    units[500] = 1 << 31 | 2
    blob = b"".join(u.to_bytes(4, "little") for u in units)
    found = CharacterMap(len(blob).to_bytes(4, "little") + blob + b"x\0yz\0")
    assert found.longest(b"abc", 0) == (2, b"yz") and found.longest(b"ac", 0) == (1, b"x") and found.longest(b"b", 0) is None
