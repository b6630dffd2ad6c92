"""A model of three tokens as ONNX and tokenizer files, for tests of encoders."""

import json
import struct

STATES = {"a": [1.0, 0.0], "b": [0.0, 2.0], "[UNK]": [0.0, 0.0]}


def _message(*fields):
    """A short protocol buffer message of (number, value) fields."""
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            out += bytes([number << 3, value])
        else:
            data = value.encode() if isinstance(value, str) else value
            out += bytes([number << 3 | 2, len(data) & 127 | 128, len(data) >> 7]) + data
    return out


def _tensor_type(name, kind, *sizes):
    shape = _message(*[(1, _message((1 if isinstance(s, int) else 2, s))) for s in sizes])
    return _message((1, name), (2, _message((1, _message((1, kind), (2, shape))))))


def write_model(folder):
    """Paths of a model that looks up two values per token, and of its tokenizer."""
    values = struct.pack("<6f", *[x for state in STATES.values() for x in state])
    graph = _message(
        (1, _message((1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather"))), (2, "tiny"),
        (5, _message((1, 3), (1, 2), (2, 1), (8, "table"), (9, values))),
        (11, _tensor_type("input_ids", 7, "rows", "tokens")),
        (12, _tensor_type("states", 1, "rows", "tokens", 2)))
    (folder / "tiny.onnx").write_bytes(
        _message((1, 8), (7, graph), (8, _message((1, ""), (2, 13)))))
    (folder / "tiny.json").write_text(json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [],
        "normalizer": None, "post_processor": None, "decoder": None,
        "pre_tokenizer": {"type": "WhitespaceSplit"},
        "model": {"type": "WordLevel", "vocab": {t: i for i, t in enumerate(STATES)},
                  "unk_token": "[UNK]"}}))
    return str(folder / "tiny.onnx"), str(folder / "tiny.json")
